"""Cutting texts for byte-level BPE, with a bounded memory of parts already encoded."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# The split pattern that byte-level BPE vocabularies of this family are defined with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
# Where a space is followed by white space or the end, the pattern looks past the space.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_LONG = 64


class _Memory(dict):
    """Results of ``compute`` for short strings, started afresh when it holds ``limit`` of them."""

    def __init__(self, compute: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self._compute = compute
        self._limit = limit

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(key) <= _LONG:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


class TextEncoder:
    """Encodes whole texts by way of a bounded memory of their parts.

    ``encode_word`` maps one match of the split pattern to bytes.  The pattern
    always cuts before a single space that begins a word, so a text without
    runs of white space is the sequence of its space-separated parts.  These
    are remembered as a whole, and the words in them besides.
    """

    def __init__(self, encode_word: Callable[[str], bytes], parts: int = 700_000, words: int = 500_000) -> None:
        self._word = _Memory(encode_word, words).__getitem__
        self._part = _Memory(lambda part: self._encode(" " + part), parts).__getitem__

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self._word, _SPLIT.findall(text)))

    def encode(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._part, rest))


def pretokens(text: str) -> list[str]:
    """The pattern's matches, which are encoded separately."""
    return _SPLIT.findall(text)
