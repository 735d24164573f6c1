import random

import pytest
from pyspark.sql import functions as F

from rungboard.llm.fingerprints import BottomKSketcher
from rungboard.llm.neighbours import with_next_text
from rungboard.llm.queries import fingerprint_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, shingles_of, table
from tests.support import assert_same_rows, create_df, collect_tuples

WORDS = random_words(random.Random(1), 30_000)


def text(start: int, end: int) -> str:
    return " ".join(WORDS[start:end])


def estimate_overlap(
    spark, sketcher: BottomKSketcher, pairs: list[tuple]
) -> list[tuple]:
    sketches_df = create_df(spark, "a string, b string", pairs).select(
        *map(sketcher.sketch, "ab")
    )
    a, b = F.col("a"), F.col("b")
    metrics = (
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_count(a),
    )
    return collect_tuples(sketches_df.toDF("a", "b").select(*metrics))


def compute_exact_overlap(a: str, b: str) -> tuple:
    a, b = shingles_of(a), shingles_of(b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_overlap_is_exact_for_small_texts(spark):
    pairs = [
        (text(0, 100), text(30, 120)),
        ("A b", "a  B"),
        ("a b", "a b c"),
        ("a", None),
    ]
    actual = estimate_overlap(
        spark, BottomKSketcher(), [*pairs, (None, " "), ("", "a")]
    )
    assert actual == [
        *(compute_exact_overlap(*pair) for pair in pairs),
        (1, 1, 0),
        (0, 1, 0),
    ]


def test_overlap_is_within_tolerance_for_large_texts(spark):
    pairs = [
        (text(0, 9000), text(start, start + 20_000)) for start in (0, 2000, 6000, 9000)
    ]
    for actual, pair in zip(
        estimate_overlap(spark, BottomKSketcher(k=1024), pairs), pairs
    ):
        assert actual == pytest.approx(compute_exact_overlap(*pair), abs=0.06, rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    sketcher = BottomKSketcher(k=32)
    chunks = [(1, text(start, start + 104)) for start in range(0, 3000, 100)]
    chunks += [(None, text(0, 9)), (None, text(5, 20)), (2, None)]
    full_texts = [(1, text(0, 3004)), (None, text(0, 20)), (2, "")]
    merged_df = sketcher.merge_by(
        sketcher.fingerprint(table(spark, chunks * 2)), "doc_id"
    )
    assert_same_rows(
        merged_df, sketcher.fingerprint(table(spark, full_texts)).drop("n_shingles")
    )

    row = text(0, 54), text(50, 99), text(0, 99)
    halves_df = create_df(spark, "a string, b string, c string", [row])
    a, b, full_sketch = map(sketcher.sketch, "abc")
    assert halves_df.select(sketcher.merge(a, b) == full_sketch).first()[0]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    fingerprints_df = BottomKSketcher().fingerprint(table(spark, rows))
    expected = [(doc_id, float(len(shingles_of(text)))) for doc_id, text in rows]
    assert_same_rows(fingerprints_df.drop("sketch"), expected)
    assert (
        fingerprints_df.where("doc_id IS NULL OR doc_id = 3")
        .select("sketch")
        .distinct()
        .count()
        == 1
    )
    assert BottomKSketcher().fingerprint(table(spark, [])).collect() == []


def test_next_text_similarity_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, text(0, 50)),
        (1, text(20, 70)),
        (1, text(20, 70)),
        (2, None),
        (3, text(0, 30)),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS, 4)) + [(20, text(10, 50))]
    expected = []
    for (doc_id, current), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        current, others = shingles_of(current), map(
            shingles_of, (text(0, 40), next_text)
        )
        similarities = (
            len(current & other) / len(current | other) if current | other else 1.0
            for other in others
        )
        expected.append((doc_id, *similarities))
    texts_df = with_next_text(table(spark, rows)).withColumn(
        "edited", F.lit(text(0, 40))
    )
    assert_same_rows(
        fingerprint_digests(texts_df)["doc_id", "near_edited", "near_next"], expected
    )
