"""Subword encoding with a pretrained tokenizer, tokenizing each distinct word once per batch."""

import os
import string
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from rungboard.llm.batches import (
    Ragged,
    dictionary_encode_lists,
    lengths_to_offsets,
    apply_in_chunks,
    text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger chunks gain more from word deduplication; encoding this size takes about 100 MB of memory.
ENCODE_BYTES = 1 << 24

# An optional space followed by Latin or Cyrillic letters, which the pre-tokenizer does not split.
PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF
WORDS_PER_RUN = 128

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_IS_UNPRINTABLE = np.array(
    [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_UNPRINTABLE, 0xFF + _IS_UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")


def default_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in the `TOKENIZER_DIR` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"pass a tokenizer file, or let TOKENIZER_DIR hold {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Encoder backed by a `tokenizers` file, read on the driver and serialized with the tasks."""

    def __init__(self, tokenizer_file: str | None = None):
        self._definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
            "utf-8"
        )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the same token ids as tokenizing each full text, without special tokens."""
        if not self._is_byte_level_bpe:
            return self._encode_each(texts.fill_null(""))
        words, codes = dictionary_encode_lists(
            apply_in_chunks(partial(_split_at_token_boundaries, self._signs), texts)
        )
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        plain_ids = self._encode_plain(words.filter(is_plain))
        other_ids = self._encode_each(words.filter(~is_plain))
        lengths = np.concatenate([plain_ids.lengths, other_ids.lengths])
        word_tokens = Ragged(
            np.concatenate([plain_ids.values, other_ids.values]),
            lengths_to_offsets(lengths),
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return _expand_codes(codes, word_tokens.take(indices))

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Encode plain words directly with the BPE model, since they need no pre-tokenization.

        Words are concatenated into runs, delimited by a separator that is not part of any merge.
        """
        joined = Ragged.of_bytes(words).followed_by(SEPARATOR)
        chars = _BYTE_TO_UNICODE[joined.values].tobytes().decode("utf-16-le")
        boundaries = [*joined.offsets[:-1:WORDS_PER_RUN].tolist(), len(chars)]
        encode_batch = Tokenizer(self._tokenizer.model).encode_batch_fast
        runs = (
            encode_batch([chars[start:end]])[0].ids
            for start, end in pairwise(boundaries)
        )
        ids = np.fromiter(chain.from_iterable(runs), np.uint32)
        is_separator = ids == self._tokenizer.token_to_id(chr(SEPARATOR))
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator))).where(
            ~is_separator
        )

    def _encode_each(self, strings: pa.Array) -> Ragged:
        """Encode each string with the full tokenizer pipeline."""
        values, lengths = [np.empty(0, np.uint32)], []
        for row_slice in text_slices(strings, 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                strings[row_slice].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths.extend(map(len, ids))
        return Ragged(
            np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _signs(self) -> str:
        """ASCII punctuation that appears in no added token and is therefore safe to split on."""
        added_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        return "".join(char for char in string.punctuation if char not in added_chars)

    @cached_property
    def _is_byte_level_bpe(self) -> bool:
        """Whether this is standard byte-level BPE, where no token crosses a word boundary."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and isinstance(self._tokenizer.model, models.BPE)
            and [token for token in vocabulary if chr(SEPARATOR) in token]
            == [chr(SEPARATOR)]
            and not pre_tokenizer.add_prefix_space
            and all(
                str(token).split() == [str(token)] and not token.rstrip
                for token in added_tokens
            )
        )


def _expand_codes(codes: Ragged, word_tokens: Ragged) -> Ragged:
    """Replace each dictionary code with the token ids in that row of `word_tokens`."""
    chunk_size = 1 << 17
    chunks = (
        codes.values[i : i + chunk_size]
        for i in range(0, len(codes.values) + 1, chunk_size)
    )
    values = np.concatenate([word_tokens.take(chunk).values for chunk in chunks])
    lengths = codes.with_values(word_tokens.lengths[codes.values]).sums(np.int64)
    return Ragged(values, lengths_to_offsets(lengths))


def _split_at_token_boundaries(signs: str, texts: pa.Array) -> pa.Array:
    """Split each text at positions where byte-level BPE is guaranteed to start a new token.

    These are punctuation from `signs` after an ASCII letter, and whitespace after non-whitespace.
    """
    text_bytes = Ragged.of_bytes(texts)
    data = text_bytes.values

    def match_any(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = match_any(string.whitespace)[1:] & (data[:-1] > 0x20)
    # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= match_any(signs)[1:] & match_any(string.ascii_letters)[:-1]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = Ragged(data, boundaries).to_bytes().view(pa.string())
    return pa.LargeListArray.from_arrays(
        boundaries.searchsorted(text_bytes.offsets), segments
    )
