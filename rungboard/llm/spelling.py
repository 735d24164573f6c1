"""Encode words as subword token ids for the language model."""

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from rungboard.llm.batches import Ragged
from rungboard.llm.subwords import ENCODE_BYTES, default_tokenizer_file
from rungboard.llm.tasks import map_text_batches
from rungboard.llm.words import dictionary_encode_words

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Byte-level BPE only merges within these pre-tokens. Assumes one space before each word.
PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


class TiktokenEncoder:
    """Byte-level BPE encoder that loads a published vocabulary from a `tiktoken` rank file.

    The file is read on the driver and its contents are serialized with the tasks.

    Attributes:
        end_id: End-of-text token id appended to every text, one past the highest vocabulary id.
    """

    def __init__(self, rank_file: str | None = None):
        self._definition = Path(
            rank_file or default_tokenizer_file(DEFAULT_RANKS_FILE)
        ).read_bytes()
        self.end_id = max(self._ranks.values()) + 1

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "end_id": self.end_id}

    def spell(self, texts: pa.Array) -> Ragged:
        """Encode each full text as token ids, tokenizing each distinct word only once."""
        words, codes = dictionary_encode_words(texts)
        ids = self.unpack(self._spellings(words).to_bytes().take(codes.values))
        return Ragged(ids.values, ids.offsets[codes.offsets]).followed_by(self.end_id)

    def packed(self, text: Column | str) -> Column:
        """Encode a text column as a binary column of packed token ids."""
        return map_text_batches(
            lambda texts: self.spell(texts).to_bytes(), text, "binary", ENCODE_BYTES
        )

    def unpack(self, packed: pa.Array) -> Ragged:
        """Unpack binary values into token ids."""
        return Ragged.of_bytes(packed, self.id_type)

    def _spellings(self, words: pa.Array) -> Ragged:
        """Encode each word with a leading space, which marks the word boundary."""
        prefixed_words = Ragged.of_bytes(pc.binary_join_element_wise("", words, " "))
        ids = self._encoding.encode_to_numpy(prefixed_words.values.tobytes().decode())
        starts = np.flatnonzero(self._begins_word.take(ids))
        return Ragged(ids.astype(self.id_type), np.append(starts, len(ids)))

    @property
    def id_type(self) -> np.dtype:
        """The dtype of packed token ids."""
        return np.min_scalar_type(self.end_id)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._definition.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _begins_word(self) -> np.ndarray:
        word_start_ids = [
            rank for token, rank in self._ranks.items() if token.startswith(b" ")
        ]
        return np.isin(np.arange(self.end_id), word_start_ids)
