"""Cutting texts where a byte-level BPE vocabulary can never merge across.

The split pattern of these vocabularies gives a space to the word after it. A cut
before a space is therefore a token boundary when the character before or after
the space is not white space; only inside runs of white space may a token span it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: How these vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space on both sides of a space, or a space at the end: here a cut could part a token.
_UNSAFE = re.compile(r"\s (?!\S)")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


def words_with_space(text: str) -> list[str]:
    """``text`` cut before its spaces, where that is safe; the pieces joined give the text."""
    if _UNSAFE.search(text):
        return _SAFE_CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def long_pieces(text: str, size: int = 1 << 16) -> list[str]:
    """``text`` in pieces of at least ``size`` characters, each ending at the next safe cut."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


class Memo(dict):
    """Values of words, computed once; forgotten when there are more than ``limit``."""

    def __init__(self, compute: Callable, limit: int = 500_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value
