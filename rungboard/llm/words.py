"""Vectorized tokenization, word hashing and shingling for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rungboard.llm.batches import Ragged, lengths_to_offsets, concat_ranges, text_slices

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB

# Latin-1 symbols, general punctuation and CJK punctuation, including whitespace in those ranges.
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_class_table(separators: str, signs: str = "") -> bytes:
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in signs else 1 for b in range(256)
    )


# Byte class tables for tokenization. A token is a run of same-class bytes; class 0 is a delimiter.
SPLIT_ON_WHITESPACE = _build_byte_class_table(string.whitespace)
DROP_PUNCTUATION = _build_byte_class_table(string.whitespace + string.punctuation)
ISOLATE_PUNCTUATION = _build_byte_class_table(
    string.whitespace, signs=string.punctuation
)


def mix(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer. Each `stream` selects an independent hash function."""
    mixed = values + np.uint64((stream + 1) * GOLDEN_RATIO_64 % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(MIX_FIRST)
    mixed ^= mixed >> 27
    mixed *= np.uint64(MIX_SECOND)
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte spans. `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_class_table: bytes) -> "Words":
        """Tokenize texts using one of the byte class tables above."""
        text_bytes = Ragged.of_bytes(texts)
        byte_classes = np.frombuffer(
            text_bytes.values.tobytes().translate(byte_class_table), np.uint8
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        offsets = np.searchsorted(starts, text_bytes.offsets)
        return cls(text_bytes.values, starts, boundaries[word_runs + 1], offsets)

    def strings(self) -> pa.Array:
        """Return each text's words as a list of strings."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = Ragged(self.data, boundaries).to_bytes()
        words = gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)).view(
            pa.string()
        )
        return pa.LargeListArray.from_arrays(self.offsets, words)

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._load(self.starts, lengths) + lengths.view(np.uint64) * np.uint64(
            GOLDEN_RATIO_64
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) >> 3
        block_indices = concat_ranges(1, tail_block_counts)
        block_starts = (
            np.repeat(self.starts[long_word_indices], tail_block_counts)
            + 8 * block_indices
        )
        tail_blocks = self._load(
            block_starts,
            np.repeat(self.ends[long_word_indices], tail_block_counts) - block_starts,
        )
        tail_blocks = mix(
            tail_blocks + block_indices.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )
        hashes[long_word_indices] += Ragged(
            tail_blocks, lengths_to_offsets(tail_block_counts)
        ).sums(np.uint64)
        return Ragged(mix(hashes), self.offsets)

    def stem_hashes(self, prefix_length: int) -> Ragged:
        """Hash the first `prefix_length` bytes (at most eight) of each word."""
        prefixes = self._load(
            self.starts, np.minimum(self.ends - self.starts, prefix_length)
        )
        return Ragged(mix(prefixes, stream=-prefix_length), self.offsets)

    def _load(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        unaligned = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return unaligned[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return Words.split(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return a vocabulary of whitespace-delimited words and each text as indices into it.

    Words are ASCII-lowercased and compared by 64-bit hash. Very rarely, the vocabulary contains
    duplicates.
    """
    lowered = pc.ascii_lower(texts)
    text_bytes, batches = Ragged.of_bytes(lowered), []
    for row_slice in list(text_slices(lowered)) or [slice(0, 0)]:
        words, base_offset = (
            Words.split(lowered[row_slice], SPLIT_ON_WHITESPACE),
            text_bytes.offsets[row_slice.start],
        )
        spans = (
            (base_offset + boundaries).astype(np.int32)
            for boundaries in (words.starts, words.ends)
        )
        batches.append((words.hashes().values, np.diff(words.offsets), *spans))
    hashes, word_counts, starts, ends = map(np.concatenate, zip(*batches))
    batches.clear()
    first_indices, codes = _factorize_hashes(hashes)
    vocabulary = Words(
        text_bytes.values,
        starts[first_indices],
        ends[first_indices],
        np.array([0, len(first_indices)]),
    )
    return vocabulary.strings().flatten(), Ragged(
        codes, lengths_to_offsets(word_counts)
    )


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence index of each hash and a dictionary code for every element.

    Each element's index is packed into the low bits of its sort key, so a single sort groups equal
    hashes. This is much faster than a hash table that does not fit in the CPU cache.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint32)
    sort_keys.sort()
    sort_order = np.bitwise_and(sort_keys, index_mask, out=sort_keys).view(np.int64)
    grouped_hashes = hashes.take(sort_order)
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = grouped_hashes[1:] != grouped_hashes[:-1]
    boundaries = np.flatnonzero(is_boundary)
    first_indices, group_codes = np.unique(
        sort_order[boundaries[:-1]], return_inverse=True
    )
    codes = np.empty(len(hashes), np.int32)
    codes[sort_order] = np.repeat(group_codes.astype(np.int32), np.diff(boundaries))
    return first_indices, codes


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits in any script."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    return Words.split(texts, DROP_PUNCTUATION)


class RollingHash:
    """Rabin-Karp rolling hash over a sequence of word hashes, with constant time per window."""

    def __init__(self, words: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words), base, np.uint64))

        self._prefixes = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * compute_powers(MIX_SECOND), out=self._prefixes[1:])
        self._unshift = compute_powers(pow(MIX_SECOND, -1, 2**64))

    def windows(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """Hash the window of `width` words at each start index. Equal windows have equal hashes."""
        return (
            self._prefixes[starts + width] - self._prefixes[starts]
        ) * self._unshift[starts]


def hash_ngrams(words: Ragged, ngram_size: int) -> Ragged:
    """Hash every n-gram of `ngram_size` words in each row, preserving order."""
    ngram_counts = np.maximum(words.lengths - ngram_size + 1, 0)
    hashes = RollingHash(words.values).windows(
        concat_ranges(words.offsets[:-1], ngram_counts), ngram_size
    )
    return Ragged(mix(hashes), lengths_to_offsets(ngram_counts))


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A shingle is `shingle_size` consecutive words from `tokenize_whitespace`. Shorter texts are
    padded to a single shingle, and texts with no words produce none.
    """
    word_hashes = tokenize_whitespace(texts).hashes()
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(shingle_size - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return hash_ngrams(
        Ragged(padded, word_hashes.offsets + lengths_to_offsets(pad_lengths)),
        shingle_size,
    ).distinct()
