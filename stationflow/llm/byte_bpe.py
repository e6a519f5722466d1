"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word, exactly one token can end its encoding.  The
table of these last tokens is filled left to right: a token that ends at a
prefix is the right one when the encoding of what precedes it ends in a token
that BPE would not have merged with it.  Reading the table backwards gives
the encoding of the word, or of any of its prefixes.  So text can be appended
without starting again, and after an edit only the words around it are
encoded anew.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.pretokens import TextEncoder, pretokens
from stationflow.sources.tables import load_table

RANK_FILE = "byte_bpe_50k.tiktoken"
_NEVER = 1 << 40
_SHIFT = 20


class PrefixEncoder:
    """BPE over ``ranks`` (token bytes to rank, which is also its id)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._length = {rank: len(token) for token, rank in ranks.items()}
        self._ending = ahocorasick.Automaton()
        # Every way to put a token together from two others.
        self._joined: dict[int, int] = {}
        # Tokens at a token's right and left edge while it is built, with the rank of the merge that ends each.
        self._right: dict[int, list[tuple[int, int]]] = {}
        self._left: dict[int, list[tuple[int, int]]] = {}
        self._apart: dict[int, bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            self._ending.add_word(token.decode("latin-1"), rank)
            self._right[rank], self._left[rank] = [(rank, _NEVER)], [(rank, _NEVER)]
            halves = [(ranks[token[:i]], ranks[token[i:]]) for i in range(1, len(token))
                      if token[:i] in ranks and token[i:] in ranks]
            halves = [(a, b) for a, b in halves if a < rank and b < rank]
            for a, b in halves:
                if self._stay_apart(a, b):
                    self._right[rank] += [(b, rank), *self._right[b][1:]]
                    self._left[rank] += [(a, rank), *self._left[a][1:]]
                    break
            self._joined.update({a << _SHIFT | b: rank for a, b in halves})
        self._ending.make_automaton()

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether no merge crosses the border between tokens ``a`` and ``b``.

        Merges run in rank order, leftmost first among equals, so a pair at
        the border merges if both of its tokens still exist at its rank.
        """
        for x, x_ends in self._right[a]:
            for y, y_ends in self._left[b]:
                rank = self._joined.get(x << _SHIFT | y)
                if rank is not None and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def last_tokens(self, word: bytes) -> list[int]:
        """For each prefix length from 1, the id of the token that ends the prefix's encoding."""
        last = [-1] * len(word)
        apart, length = self._apart, self._length
        for end, token in self._ending.iter(word.decode("latin-1")):
            if last[end] >= 0:
                continue
            before = end - length[token]
            if before < 0:
                last[end] = token
                continue
            pair = last[before] << _SHIFT | token
            fits = apart.get(pair)
            if fits is None:
                if len(apart) > 200_000:
                    apart.clear()
                fits = apart[pair] = self._stay_apart(last[before], token)
            if fits:
                last[end] = token
        return last

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, that is, one match of the split pattern."""
        last, ids, end = self.last_tokens(word), [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self._length[last[end]]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        return [i for word in pretokens(text) for i in self.encode_word(word.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text kept together with its encoding, for exact appends and edits."""

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self._encoder = encoder
        self._words: list[str] = []
        self._ids: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def text(self) -> str:
        return "".join(self._words)

    @property
    def ids(self) -> list[int]:
        return [i for ids in self._ids for i in ids]

    def append(self, more: str) -> None:
        end = sum(map(len, self._words))
        self.replace(end, end, more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``end``.

        Only the words that the change can reach are cut and encoded again:
        from two words before it, up to two words after it.
        """
        first = position = 0
        while first < len(self._words) and position + len(self._words[first]) < start:
            position += len(self._words[first])
            first += 1
        for _ in range(min(2, first)):
            first -= 1
            position -= len(self._words[first])
        last, reach = first, position
        while last < len(self._words) and reach <= end:
            reach += len(self._words[last])
            last += 1
        old = "".join(self._words[first:last])
        changed = old[:start - position] + new + old[end - position:]
        while True:
            # The cut after the change holds when one more old word leaves it in place.
            words = pretokens(changed)
            if last == len(self._words):
                break
            following = self._words[last]
            if pretokens(changed + following + "".join(self._words[last + 1:last + 2]))[:len(words) + 1] == [*words, following]:
                break
            changed += following
            last += 1
        self._words[first:last] = words
        self._ids[first:last] = [self._encoder.encode_word(w.encode()) for w in words]


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of base64 token and rank."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Tokens with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


@functools.lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> tuple[PrefixEncoder, TextEncoder]:
    encoder = PrefixEncoder(parse_ranks(rank_lines))
    return encoder, TextEncoder(lambda word: array("i", encoder.encode_word(word.encode())).tobytes(), parts=300_000, words=400_000)


@functools.lru_cache(maxsize=1)
def _tokens(rank_lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(rank_lines).items()}


def _lists(values: list[bytes], kind: type, arrow: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *(len(v) // np.dtype(kind).itemsize for v in values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(values), kind), arrow))


def encode_texts(rows: DataFrame, rank_lines: bytes, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``ids``, its token ids (array of int), in every row.

    A null or empty text has no ids.  Texts are encoded whole; strings that
    look like special tokens are ordinary text.  An ``ids`` column in the
    input is replaced.
    """
    rows = rows.drop("ids") if text != "ids" else rows
    kept = [c for c in rows.columns if c != text]
    lines = rows.sparkSession.sparkContext.broadcast(rank_lines)
    schema = rows.select(*kept, F.lit(None).cast("array<int>").alias("ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, texts = _encoder(lines.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                ids = [texts.encode(t) if t else b"" for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), _lists(ids, np.int32, pa.int32())], names=[*kept, "ids"])

    return rows.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, rank_lines: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the array column ``ids`` stands for; null ids stand for none."""
    rows = rows.drop("decoded")
    lines = rows.sparkSession.sparkContext.broadcast(rank_lines)
    schema = rows.withColumn("decoded", F.lit(None).cast("binary")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(lines.value).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                ids = part.column("ids")
                ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                tokens = list(map(token, ids.flatten().to_numpy().tolist()))
                texts = [b"".join(tokens[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return rows.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them.

    The ids' digest is over their decimal forms joined by spaces.  Comparing
    the decoded digest with that of the text shows that nothing was lost.
    """
    rank_lines = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, rank_lines), rank_lines)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
