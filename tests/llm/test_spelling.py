import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rungboard.llm.spelling import TiktokenEncoder
from rungboard.llm.subwords import default_tokenizer_file
from rungboard.llm.words import _factorize_hashes, dictionary_encode_words
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def respaced(text: str | None) -> str:
    return "".join(f" {word}" for word in words_of(text))


@pytest.fixture(scope="module")
def speller() -> TiktokenEncoder:
    return pickle.loads(pickle.dumps(TiktokenEncoder()))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def test_token_ids_match_reference_tokenizer(speller, tokenizer):
    texts = [
        None,
        "",
        "It's 12:30,\n Привет  naïve 中文 🙂!",
        random_text(random.Random(1), 3000),
    ]
    token_ids = speller.spell(pa.array(texts)).to_lists().to_pylist()
    assert token_ids == [
        [*tokenizer.encode(respaced(text)).ids, speller.end_id] for text in texts
    ]


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text() | st.text("aA' \n\xa0 s1"), max_size=5))
def test_token_ids_decode_to_normalized_text(speller, tokenizer, texts):
    token_ids = speller.spell(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert [tokenizer.decode(row[:-1]) for row in token_ids] == list(
        map(respaced, texts)
    )


def test_very_long_word_is_fully_encoded_regardless_of_batch_position(
    speller, tokenizer
):
    word = "".join(random.Random(2).choices("abcdeé", k=300_000))
    single_ids = speller.spell(pa.array([word]))[0]
    batched_ids = speller.spell(pa.array(["a b", word]))[1]
    assert single_ids.tolist() == batched_ids.tolist()
    assert single_ids[:-1].tolist() == tokenizer.encode(f" {word}").ids


def test_dictionary_encoding_round_trips_across_chunks():
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(random.Random(n), 60_000) for n in range(3)),
        *EDGE_CASE_TEXTS,
    ]
    vocabulary, codes = dictionary_encode_words(pa.array(texts, pa.string()))
    decoded = [vocabulary.take(codes[row]).to_pylist() for row in range(len(codes))]
    assert decoded == list(map(words_of, texts))
    assert len(vocabulary) == len(vocabulary.unique())


def test_factorize_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([64, 65, 64, 2**63, 65, 65, 2**63], np.uint64)
    first_indices, codes = _factorize_hashes(hashes)
    assert hashes[first_indices][codes].tolist() == hashes.tolist()
