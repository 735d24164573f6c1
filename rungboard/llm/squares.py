"""Detect squares (tandem repeats) in a stream of words and merge them into maximal runs.

A square is a sequence immediately followed by a copy of itself. If its period is between `2b - 1`
and `4b - 2` for a power of two `b`, its first half contains a full aligned block of `b` words. Each
completed block therefore registers a matcher (a "catcher", following Kosolobov, 2014). When the
block recurs as the suffix at such a distance, that distance becomes a candidate period, and each
new word is compared with the word one period earlier. Once a candidate has matched for a full
period it has found a square, and each further match finds another. On a mismatch, those squares
are merged into one run.

A block inside a run with a much shorter period would match at every repetition of a similar run.
Its catcher is therefore deferred until that run ends, and registered on the words that end it. Each
catcher then fires only a few times, so `n` words take `O(n log n)` steps. The trade-off is that
some squares are detected late, but always before a third copy is complete.
"""

from collections.abc import Hashable, Iterable
from typing import NamedTuple

GUARANTEED_DETECTION_REPEATS = 3

# Rolling hashes only skip comparisons that would fail, so collisions do not affect the results.
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
_BASE_POWERS = {1 << level: pow(_BASE, 1 << level, _MODULUS) for level in range(40)}


class PeriodicRun(NamedTuple):
    """A maximal span of repeating words whose smallest period is `period`."""

    start: int
    length: int
    period: int


class TandemRepeatFinder:
    """Finds runs of at least `min_words` words and `min_repeats` periods in a single pass.

    Block sizes are powers of two, so sets of sizes are stored as integer bitmasks.
    """

    def __init__(self, min_words: int, min_repeats: int):
        self._min_words = min_words
        self._min_repeats = min_repeats
        self._words, self._fingerprints = [], [0]
        # Maps a block's last word to (end offset, block size bitmask) entries.
        self._catchers: dict[Hashable, list[tuple[int, int]]] = {}
        self._postponed_sizes = 0
        # Maps each candidate period to the start of the longest suffix with that period.
        self._comparisons: dict[int, int] = {}
        self._ended: list[PeriodicRun] = []

    def extend(self, words: Iterable[Hashable]) -> None:
        """Append words in order, updating the detection state after each one."""
        text = self._words
        fingerprints = self._fingerprints
        catchers = self._catchers
        for end, word in enumerate(words, len(text) + 1):
            size_mask = end ^ (end - 1)
            if self._comparisons:
                self._advance(word)
                size_mask = self._ready_sizes(size_mask, end)
            text.append(word)
            fingerprints.append((fingerprints[-1] * _BASE + hash(word)) % _MODULUS)
            active_catchers = [(end, size_mask)]
            for block_end, block_size_mask in catchers.get(word, ()):
                size = 1 << (end - block_end + 1).bit_length() - 2
                if size <= block_size_mask:
                    active_catchers.append((block_end, block_size_mask))
                    if (
                        size & block_size_mask
                        and text[block_end - size] == text[end - size]
                    ):
                        self._catch(block_end, size)
            catchers[word] = active_catchers

    def runs(self) -> list[PeriodicRun]:
        """Return the runs found so far, sorted by start and then period."""
        all_runs = self._ended + self._merged_squares(self._comparisons)
        return sorted(all_runs, key=lambda run: (run.start, run.period))

    def _advance(self, word: Hashable) -> None:
        if mismatched := [
            period for period in self._comparisons if self._words[-period] != word
        ]:
            self._ended += self._merged_squares(mismatched)
            for period in mismatched:
                del self._comparisons[period]

    def _merged_squares(self, periods: Iterable[int]) -> list[PeriodicRun]:
        """Return the sufficiently long runs for `periods`, keeping the shortest period per start."""
        runs = {}
        for period in sorted(periods):
            start = self._comparisons[period]
            length = len(self._words) - start
            if length >= max(self._min_words, self._min_repeats * period):
                runs.setdefault(start, PeriodicRun(start, length, period))
        return list(runs.values())

    def _ready_sizes(self, completed_mask: int, end: int) -> int:
        """Return the bitmask of sizes to register now, deferring blocks of four or more periods."""
        pending_mask = completed_mask | self._postponed_sizes
        periodic_mask = 0
        for period, start in self._comparisons.items():
            if end - start >= 4 * period:
                periodic_mask |= (1 << (end - start).bit_length()) - (
                    1 << (4 * period - 1).bit_length()
                )
        self._postponed_sizes = pending_mask & periodic_mask
        return pending_mask & ~periodic_mask

    def _catch(self, block_end: int, size: int) -> None:
        """Start tracking a candidate period if the block's hash matches the current suffix."""
        text = self._words
        fingerprints = self._fingerprints
        start = block_end
        period = len(text) - block_end
        prefix_delta = (
            fingerprints[-1 - size] - fingerprints[block_end - size]
        ) * _BASE_POWERS[size]
        if (
            period in self._comparisons
            or (fingerprints[-1] - fingerprints[block_end] - prefix_delta) % _MODULUS
        ):
            return
        while start and text[start - 1] == text[start - 1 + period]:
            start -= 1
        self._comparisons[period] = start
