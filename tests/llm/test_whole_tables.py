"""Jobs over whole tables of documents and embeddings, digests included, against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from stationflow.llm import language, line_dedup, neighbours, packing, quality_model, quality_rules, secret_scan, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = {"en": ["river", "bridge", "water", "stone", "light", "window"], "de": ["straße", "zeitung", "schnell", "zwölf", "jung", "apfel"]}
SHARED = "  One line that MANY of these texts repeat "


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def language_of(doc_id: int) -> str:
    """Of invented texts; the last ten are copies of earlier ones."""
    return "en" if ((doc_id if doc_id < 157 else doc_id - 137) - 7) % 3 else "de"


def held_out(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Odd texts, and invented ones with copies, shared lines, secrets and junk."""
    rng = random.Random(12)
    made: list[str | None] = [None, "", " \n", "x", "1 2 3", "a\n\nb " * 300, "É" * 3_000]
    for i in range(150):
        words = rng.choices(WORDS["en" if i % 3 else "de"], k=rng.randint(5, 250))
        text = " ".join(f"{w}{rng.randrange(9)}" if i % 5 == 4 else w for w in words)
        # The credentials are made up.
        text += rng.choice(["", "\n" + SHARED, f"\nToken: '{rng.getrandbits(80):020x}'", "\nAKIA" + "Q7" * 9, " ### |||" * 9])
        made.append(text)
    return dict(enumerate(made + made[20:30]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i < 7 else language_of(i), "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("#" not in (t or "#")), 0) for i, t in texts.items() if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + rng.normal(size=16) * (0.02, 0.2, 1.0)[i % 3]).tolist(), i % 3) for i in range(150)]
    vectors += [(150, None, 1), (151, [0.0] * 16, 1), (152, [float("nan")] * 16, None), (153, vectors[0][1], 2)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_fingerprints_and_their_groups(spark, folder, texts):
    def fingerprint(text: str | None) -> int:
        words = WORD.findall(ascii_lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in range(6):
        group = {i: min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 3) for i, p in prints.items()}
    assert by_id(simhash.documents_near_duplicates(spark, folder)) == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_packed_pieces(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{packing.TOKENIZER_FILE}")
    pieces, places = {}, {}
    for r in packing.packed_documents(spark, folder).orderBy("doc_id", "piece").collect():
        assert r["piece"] == len(pieces.setdefault(r["doc_id"], []))
        pieces[r["doc_id"]].append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = 0
    for doc_id, text in texts.items():
        ids, end = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        assert len(pieces[doc_id]) == -(-len(ids) // 1024)
        for r in pieces[doc_id]:
            assert r["start"] == end
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:end], "<u4").tobytes())
        assert end == len(ids)
        total += end
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) == -(-total // 1024)


def test_secret_counts_and_digests(spark, folder, texts):
    patterns = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    found = by_id(secret_scan.documents_secrets(spark, folder))
    for doc_id, text in texts.items():
        spans = [(m.start(), place, m.end(), kind) for place, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = tuple(sum(s[3] == kind for s in spans) for kind in patterns)
        assert found[doc_id][:4] == (*counts, hashlib.sha256(listed.encode()).hexdigest())
        assert set(filter(None, listed.split(","))) <= set(found[doc_id][4].split(","))


def test_kept_lines(spark, folder, texts):
    def key(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\f\r"))

    holders: dict[str, set[int]] = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    expected = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc_id]
        expected[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert sum(n for _, n, _ in expected.values()) > 5
    assert by_id(line_dedup.documents_without_repeated_lines(spark, folder)) == expected


def test_quality_counts(spark, folder, texts):
    found = by_id(quality_rules.documents_quality_rules(spark, folder))
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert found[doc_id][:6] == (*counts, failed)
        assert not (failed and found[doc_id][6])


def test_languages_and_quality_of_all_texts(spark, folder, texts):
    found = by_id(language.documents_language(spark, folder))
    scores = by_id(quality_model.documents_quality(spark, folder))
    assert set(found) == set(scores) == set(texts)
    right = []
    for i, text in texts.items():
        out, predicted, score = found[i]
        assert out == held_out(i, 5, 0) and 0 <= score <= 1
        assert (predicted == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert i < 7 or predicted == language_of(i)
        out, score, label = scores[i]
        assert out == held_out(i, 3, 1) and 0 <= score <= 1 and label == (score >= 0.5)
        right += [label == int("#" not in text)] if out and i >= 7 else []
    assert np.mean(right) > 0.9


def test_links_between_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    units = {r["vec_id"]: np.array(r["embedding"]) / np.linalg.norm(r["embedding"]) for r in rows if r["vec_id"] not in (150, 151, 152)}
    linked = {i: [j for j, b in units.items() if j != i and a @ b >= 0.95] for i, a in units.items()}
    group = {r["vec_id"]: r["vec_id"] for r in rows}
    for _ in range(len(rows)):
        group.update({i: min([group[i], *(group[j] for j in others)]) for i, others in linked.items()})
    found = by_id(neighbours.embeddings_near_duplicates(spark, folder))
    assert sum(map(len, linked.values())) > 50
    assert found == {i: (len(linked.get(i, [])), g, g == i) for i, g in group.items()}
