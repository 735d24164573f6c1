"""Seeds: word n-gram hashes used as join keys between documents and benchmark items."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rungboard.llm.batches import Ragged, concat_ranges
from rungboard.llm.words import RollingHash, tokenize_alphanumeric, mix

# Thai and Lao, Tibetan, Myanmar, Khmer, kana and Han, which are written without spaces.
UNSPACED_LETTER_PATTERN = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{323AF}]"
FULL_WIDTH_PUNCTUATION_PATTERN = (
    r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)


@dataclass(frozen=True)
class Seeds:
    """Hashed `words` for a batch of texts, with their seed `hashes` and offsets (`starts`)."""

    words: Ragged
    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, ngram_size: int, with_short_lines: bool = False
    ) -> "Seeds":
        """Hash every n-gram of `ngram_size` words, in order. A shorter text forms a single seed.

        If `with_short_lines` is set, each line shorter than `ngram_size` is appended as a seed.
        """
        texts = pc.replace_substring_regex(texts, FULL_WIDTH_PUNCTUATION_PATTERN, " ")
        spans = tokenize_alphanumeric(
            pc.replace_substring_regex(texts, UNSPACED_LETTER_PATTERN, r" \0 ")
        )
        words = spans.hashes()
        counts = np.maximum(words.lengths - ngram_size + 1, words.lengths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        widths = np.repeat(np.minimum(words.lengths, ngram_size), counts)
        if with_short_lines:
            line_breaks = spans.starts.searchsorted(
                np.flatnonzero(spans.data == ord("\n"))
            )
            lines = Ragged(words.values, np.union1d(line_breaks, words.offsets))
            short_lines = np.flatnonzero(lines.lengths < ngram_size)
            starts = np.append(starts, lines.offsets[short_lines])
            widths = np.append(widths, lines.lengths[short_lines])
        return cls(
            words, mix(RollingHash(words.values).windows(starts, widths)), starts
        )

    def by_text(self) -> Ragged:
        """Group the seed hashes by text. Requires seeds to be sorted by start offset."""
        return Ragged(self.hashes, self.starts.searchsorted(self.words.offsets))

    def grouped(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return the distinct (text index, hash) pairs of the given seeds, with their positions."""
        text_indices = (
            self.words.offsets.searchsorted(self.starts[indices], "right") - 1
        )
        order = np.lexsort((self.hashes[indices], text_indices))
        text_indices = text_indices[order]
        hashes = self.hashes[indices[order]]
        starts = self.starts[indices[order]]
        is_boundary = np.ones(len(text_indices) + 1, bool)
        is_boundary[1:-1] = (text_indices[1:] != text_indices[:-1]) | (
            hashes[1:] != hashes[:-1]
        )
        positions = Ragged(
            starts - self.words.offsets[text_indices], np.flatnonzero(is_boundary)
        )
        return text_indices[is_boundary[:-1]], hashes[is_boundary[:-1]], positions
