"""Token ids of many texts through a table of their white-space-separated pieces.

A word tokenizer never joins text across white space, so the ids of a text are
the ids of its pieces in order. Each distinct piece is encoded once; texts are
then put together by table look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np

# str.split() also cuts at these separators, which tokenizers keep as text.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_PIECES = re.compile("[^\t-\r \x85\xa0  -     　]+")
# Pieces a table keeps before it starts anew; with their ids, some 150 MB.
MOST_PIECES = 500_000

EncodePieces = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def pieces(text: str) -> list[str]:
    """The text's runs of characters other than white space."""
    return _PIECES.findall(text) if _NOT_SPACE.search(text) else text.split()


class _Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class PieceTable:
    """Ids of every piece seen so far; ``encode`` gives (ids, counts) of new pieces.

    ``most`` bounds the table: beyond it, the next call starts with an empty one.
    """

    def __init__(self, encode: EncodePieces, most: int = MOST_PIECES):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.code = _Codes()
        self.ids = np.empty(0, np.int32)
        self.counts = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's number of ids (null text: none)."""
        if len(self.code) > self.most:
            self._clear()
        parts = [pieces(t or "") for t in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        known = len(self.counts)
        codes = np.fromiter(map(self.code.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        if len(self.code) > known:
            ids, counts = self.encode(list(islice(self.code, known, None)))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids = np.concatenate([self.ids, ids])
            self.counts = np.concatenate([self.counts, counts])
        counts = self.counts[codes]
        upto = np.concatenate([[0], np.cumsum(counts)])
        return ragged(self.ids, self.starts[codes], counts), np.diff(upto[np.concatenate([[0], np.cumsum(sizes)])])


def ragged(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[start : start + count]`` of every start, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(total)]
