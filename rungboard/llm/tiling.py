"""Greedy string tiling of two word sequences, using Karp-Rabin rolling hashes (Wise, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rungboard.llm.words import RollingHash


class Tile(NamedTuple):
    """A run of words common to an item and a text. Positions are zero-based word offsets."""

    item_start: int
    text_start: int
    length: int


class _TilingSequence:
    """A word sequence that tracks which words are unmarked (not yet covered by a tile)."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._hashes = RollingHash(words)
        self._free_run = np.arange(len(words), 0, -1)

    def longest_free(self) -> int:
        return int(self._free_run.max(initial=0))

    def is_free(self, start: int, length: int) -> bool:
        return self._free_run[start] >= length

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all unmarked windows of the given length."""
        starts = np.flatnonzero(self._free_run >= length)
        return starts, self._hashes.windows(starts, length)

    def mark(self, start: int, length: int) -> None:
        preceding_runs = self._free_run[:start]
        np.minimum(preceding_runs, np.arange(start, 0, -1), out=preceding_runs)
        self._free_run[start : start + length] = 0


def find_greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of at least `min_length` words.

    Tiles never overlap and may occur in any order. Ties on length are broken by the earliest
    position in the item, then by the earliest unmarked position in the text.
    """
    item = _TilingSequence(item_words)
    text = _TilingSequence(text_words)
    tiles = []
    length = len(item_words) + 1
    while length := _longest_common_run_length(item, text, min_length, length - 1):
        for item_start, text_starts in _find_hash_matches(item, text, length):
            item_run = item_words[item_start : item_start + length]
            for text_start in text_starts if item.is_free(item_start, length) else ():
                text_run = text_words[text_start : text_start + length]
                if text.is_free(text_start, length) and np.array_equal(
                    item_run, text_run
                ):
                    item.mark(item_start, length)
                    text.mark(text_start, length)
                    tiles.append(Tile(int(item_start), int(text_start), length))
                    break
    return tiles


def _longest_common_run_length(
    item: _TilingSequence, text: _TilingSequence, low: int, high: int
) -> int:
    """Binary search `[low, high]` for the longest common unmarked run; return its length or 0."""
    longest = 0
    length = high = min(high, item.longest_free(), text.longest_free())
    while low <= high:
        if next(_find_hash_matches(item, text, length), None):
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _find_hash_matches(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(item_start, text_starts)` for each unmarked item window with a hash match."""
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    order = np.argsort(text_hashes, kind="stable")
    text_starts = text_starts[order]
    text_hashes = text_hashes[order]
    lows = np.searchsorted(text_hashes, item_hashes)
    highs = np.searchsorted(text_hashes, item_hashes, "right")
    for i in np.flatnonzero(lows < highs):
        yield item_starts[i], text_starts[lows[i] : highs[i]]
