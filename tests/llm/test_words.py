import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rungboard.llm.batches import text_slices
from rungboard.llm.words import tokenize_alphanumeric, tokenize_whitespace, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, shingles_of, tokenize

PARTS = ["a", "A", "b", "é", "É", "\x00", " ", " ", "\n", " ", "abcdefgh", "a b "]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PARTS), max_size=30).map("".join), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    hashes = words.hashes()
    assert words.strings().to_pylist() == [tokenize(text) for text in texts]
    assert hashes.lengths.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    hashed = shingle_sets(pa.array(texts, pa.string()), 5)
    for i, left in enumerate(texts):
        assert len(hashed[i]) == len(shingles_of(left))
        for j, right in enumerate(texts):
            assert len({*hashed[i]} & {*hashed[j]}) == len(
                shingles_of(left) & shingles_of(right)
            )


def test_alphanumeric_tokenizer_lowercases_and_strips_punctuation():
    words = tokenize_alphanumeric(pa.array(["«ÉTÉ», it’s A-1!"]))
    assert words.strings().to_pylist() == [["été", "it", "s", "a", "1"]]


def test_slices_cover_all_rows_without_splitting_texts():
    assert list(text_slices(pa.array([*EDGE_CASE_TEXTS, "x"]), 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
        slice(6, 7),
    ]
