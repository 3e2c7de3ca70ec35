"""The words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bizdir.llm.spans import BASE, BYTE_VALUES, mixed

# Bytes whose words are hashed together; a longer word stands alone.
BLOCK = 1 << 20


@dataclass
class Words:
    """Where each word lies in ``data``, its hash, its text's number and its piece's number."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray

    def word(self, number: int) -> bytes:
        return self.data[self.starts[number] : self.ends[number]]


def byte_flags(chosen: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[np.frombuffer(chosen, np.uint8)] = True
    return flags


def read_words(texts: list[bytes], between: bytes, breaks: bytes) -> Words:
    """The words of ``texts``: the longest runs without a byte of ``between`` or ``breaks``.

    A byte of ``breaks`` also ends a piece, as does the end of a text. Both must be
    ASCII, so no character is ever cut.
    """
    data = breaks[:1].join(texts)
    codes = np.frombuffer(data, np.uint8)
    cuts = byte_flags(breaks)[codes]
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~(cuts | byte_flags(between)[codes])
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    first = np.cumsum([0, *(len(text) + 1 for text in texts)])
    rows = np.searchsorted(first, starts, side="right") - 1
    pieces = np.searchsorted(np.flatnonzero(cuts), starts)
    return Words(data, starts, ends, word_hashes(codes, starts, ends), rows, pieces)


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        lengths = ends[at:stop] - starts[at:stop]
        heads = np.cumsum(lengths) - lengths
        places = np.arange(heads[-1] + lengths[-1]) - np.repeat(heads, lengths)
        powers = np.full(int(lengths.max()), BASE, np.uint64)
        powers[0] = 1
        values = BYTE_VALUES[codes[places + np.repeat(starts[at:stop], lengths)]]
        hashes[at:stop] = np.add.reduceat(values * np.cumprod(powers)[places], heads)
        at = stop
    return mixed(hashes)


def joined(*hashes: np.ndarray) -> np.ndarray:
    """One hash of several in order."""
    total = np.zeros(len(hashes[0]), np.uint64)
    for one in hashes:
        total = mixed(total * np.uint64(BASE) + one)
    return total
