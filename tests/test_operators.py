"""Tests comparing generic operators with brute force, including groups and ties across partitions."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from rungboard.operators import (
    asof,
    dedupe,
    grid,
    joins,
    ranking,
    salting,
    sampling,
    sides,
)
from rungboard.operators.calendar import get_date_bounds, distinct_dates
from tests.support import assert_same_rows, day, create_df, collect_tuples


@pytest.fixture(scope="module")
def sliced_spark(spread_spark):
    """Return a session with many more shuffle partitions than the test data has groups."""
    session = spread_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    rng = random.Random(1)
    values = [None, -0.0, 0.0, 3.0, 7.5, *[5.0] * 6]
    groups = [None, "x", "hot", "hot", "hot"]
    return [(n, rng.choice(groups), rng.choice(values)) for n in range(600)]


def test_lookup_semi_and_anti_joins_are_null_safe(spark):
    df = create_df(spark, "k string", [("a",), ("b",), (None,), ("",)])
    lookup_df = create_df(spark, "k string, v int", [("a", 1), (None, 2)])
    assert_same_rows(
        joins.lookup(df, lookup_df, "k"), [("a", 1), ("b", None), (None, 2), ("", None)]
    )
    assert_same_rows(
        joins.present_in(df, lookup_df.union(lookup_df), "k"), [("a",), (None,)]
    )
    assert_same_rows(joins.absent_from(df, lookup_df, "k"), [("b",), ("",)])


def test_cardinality_check_flags_only_referenced_duplicate_keys(spark):
    lookup_df = create_df(spark, "k string", [("a",), ("a",), ("b",), ("b",), ("c",)])
    violations_df = joins.find_cardinality_violations(
        lookup_df.where("k <> 'b'"), lookup_df, "k"
    )
    assert collect_tuples(violations_df) == [("a", 2)]
    with pytest.raises(joins.CardinalityError):
        joins.require_no_violations(violations_df)
    joins.require_no_violations(
        joins.find_cardinality_violations(lookup_df.where("k = 'c'"), lookup_df, "k")
    )


def test_deduplication_preserves_nulls_and_ties(spark):
    df = create_df(
        spark, "k int, v string, row_seq int, t int", [(1, "x", 5, 2), (1, None, 3, 2)]
    )
    assert collect_tuples(dedupe.first_per_key(df, "k")) == [(1, None, 3, 2)]
    assert collect_tuples(dedupe.first_per_key(df, "k", "t, row_seq DESC")) == [
        (1, "x", 5, 2)
    ]
    numeric_df = df.withColumn("v", F.length("v"))
    assert collect_tuples(dedupe.first_per_key(numeric_df, "k")) == [(1, None, 3, 2)]
    assert_same_rows(dedupe.latest_with_ties(df, "k", "t"), df)


def test_unpivot_and_mirror_keep_players_and_scores_aligned(spark):
    schema = "t int, player_a string, player_b string, score_a int, score_b int"
    matches_df = create_df(spark, schema, [(1, "x", "y", 2, 0), (2, "z", "z", 2, 1)])
    perspective_rows = [
        (1, "a", "x", "y", 2, 0),
        (1, "b", "y", "x", 0, 2),
        (2, "a", "z", "z", 2, 1),
    ]
    assert_same_rows(sides.player_perspective(matches_df), perspective_rows)
    assert_same_rows(
        sides.unpivot_sides(matches_df), [*perspective_rows, (2, "b", "z", "z", 1, 2)]
    )
    swapped = [(1, "y", "x", 0, 2), (2, "z", "z", 1, 2)]
    assert_same_rows(
        sides.mirror_matches(matches_df), collect_tuples(matches_df) + swapped
    )
    assert sides.drop_score_and_opponent_columns(
        sides.unpivot_sides(matches_df)
    ).columns == ["t", "player"]


@pytest.mark.parametrize("by", [[], ["g"]])
def test_rank_matches_brute_force(sliced_spark, scores, by):
    def compute_rank(group, value):
        group_values = [
            v for _, g, v in scores if v is not None and (g == group or not by)
        ]
        return None if value is None else 1 + sum(v > value for v in group_values)

    df = create_df(sliced_spark, "id int, g string, v double", scores).repartition(12)
    expected = [(n, g, v, compute_rank(g, v)) for n, g, v in scores]
    assert_same_rows(ranking.with_rank(df, F.col("v"), by), expected)


def test_sort_by_rank_orders_ties_without_partition_skew(sliced_spark, scores):
    rows = [(f"p{n:04}", v) for n, _, v in scores] + [
        (f"q{n:04}", n // 3 + 0.5) for n in range(90)
    ]
    df = create_df(sliced_spark, "player string, v double", rows).repartition(12)
    ranked_df = ranking.sort_by_rank(df, "v", "player")
    values = [v for _, v in rows if v is not None]
    expected = [
        (p, v, None if v is None else 1 + sum(w > v for w in values)) for p, v in rows
    ]
    assert collect_tuples(ranked_df) == sorted(
        expected, key=lambda row: (row[2] is None, row[2], row[0])
    )
    max_partition_size = (
        ranked_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < len(rows) / 4


def test_salted_joins_match_unsalted_joins(spread_spark, scores):
    df = create_df(spread_spark, "id int, g string, v double", scores)
    lookup_df = create_df(
        spread_spark, "g string, w int", [("hot", 1), (None, 2), ("unused", 3)]
    )
    assert_same_rows(
        salting.salted_lookup(df, lookup_df, "g", "id"),
        joins.lookup(df, lookup_df, "g"),
    )
    for present, unsalted_filter in (True, joins.present_in), (
        False,
        joins.absent_from,
    ):
        assert_same_rows(
            salting.salted_filter(df, lookup_df, "g", present),
            unsalted_filter(df, lookup_df, "g"),
        )
    large_groups_df = joins.with_group_totals(df, "g", n=F.count("*")).where("n > 200")
    assert_same_rows(
        salting.salted_group_totals(df, "g", "id", "n > 200", n=F.count("*")),
        large_groups_df,
    )


def test_prefix_sum_matches_brute_force(sliced_spark, scores):
    df = create_df(sliced_spark, "id int, g string, v double", scores).drop("v")
    ids_by_group = {
        group: [n for n, g, _ in scores if g == group] for group in (None, "x", "hot")
    }
    expected = [
        (n, g, sum(m for m in ids_by_group[g] if m > n), sum(ids_by_group[g]))
        for n, g, _ in scores
    ]
    assert_same_rows(
        ranking.with_prefix_sum(df, "t", "id", [F.desc("id")], ["g"]), expected
    )


def test_sort_with_position_numbers_duplicates_without_partition_skew(
    sliced_spark, scores
):
    df = (
        create_df(sliced_spark, "id int, g string, v double", scores)
        .repartition(12)
        .select("g")
    )
    numbered_df = ranking.sort_with_position(df, [F.asc_nulls_last("g")])
    sorted_groups = sorted((g for _, g, _ in scores), key=lambda g: (g is None, g))
    assert collect_tuples(numbered_df) == [
        (g, position) for position, g in enumerate(sorted_groups, 1)
    ]
    max_partition_size = (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_size < len(scores) / 4


def test_as_of_joins_match_linear_search(spread_spark):
    rng = random.Random(2)
    dates = [day("2024-01-01") + timedelta(n) for n in range(12)]
    history_keys = rng.sample(list(product(["a", "b", None], dates[1:-1])), 12)
    history = [(key, date, rng.choice([None, 1, 2, 3])) for key, date in history_keys]
    lookup_keys = list(product(["a", "b", None, "unknown"], [*dates, None]))

    def find_as_of_values(key, date):
        key_history = sorted((d, v) for k, d, v in history if k == key and date)
        backward = next((v for d, v in reversed(key_history) if d <= date), None)
        forward = next((v for d, v in key_history if d >= date), None)
        return backward, forward, forward if backward is None else backward

    df = create_df(spread_spark, "k string, d date", lookup_keys)
    history_df = create_df(spread_spark, "k string, since date, v int", history)
    as_of_table = asof.AsOfTable(history_df, "k", "since")
    args = ("k", F.col("d"))
    df = as_of_table.forward(as_of_table.backward(df, *args, "back"), *args, "ahead")
    joined_df = as_of_table.with_fallback(df, *args, "either", "v")
    joined_df = joined_df.select("k", "d", "back.v", "ahead.v", "either.v")
    assert_same_rows(
        joined_df, [(*pair, *find_as_of_values(*pair)) for pair in lookup_keys]
    )


def test_date_bounds_and_distinct_dates(spark):
    min_date = day("2024-01-01")
    max_date = day("2024-03-01")
    df = create_df(spark, "d date", [(max_date,), (min_date,), (max_date,), (None,)])
    assert get_date_bounds(df, "d") == (min_date, max_date)
    assert collect_tuples(distinct_dates(df, "d")) == [
        (min_date, 1, 2),
        (max_date, 2, 2),
    ]


@pytest.mark.parametrize("further", [0, 2000])
def test_grid_is_complete_for_low_and_high_cardinality(spark, further):
    groups = ["g", "h", None]
    categories = ["a", "b", "it's", "d", None, *map(str, range(further))]
    grid_df = grid.complete_grid(
        create_df(spark, "g string", [(g,) for g in groups]),
        create_df(spark, "c string", [(c,) for c in categories * 2]),
    )
    assert_same_rows(grid_df, list(product(groups, categories)))


def test_stratified_split_is_exact_and_ignores_partitioning_and_order(
    sliced_spark, spark, scores
):
    def run_split(session, rows, seed):
        df = create_df(session, "id int, g string, v double", rows)
        return collect_tuples(sampling.stratified_split(df, "g", 0.29, seed))

    split_rows = run_split(sliced_spark, scores, 1)
    train_counts = Counter(g for _, g, _, split in split_rows if split == "train")
    assert train_counts == {
        g: 29 * n // 100 for g, n in Counter(g for _, g, _ in scores).items()
    }
    assert_same_rows([row[:3] for row in split_rows], scores)
    assert (
        set(run_split(spark, scores[::-1], 1))
        == set(split_rows)
        != set(run_split(spark, scores, 2))
    )
    train_ids = [n for n, _, _, split in split_rows if split == "train"]
    assert sum(train_ids) / len(train_ids) == pytest.approx(300, abs=40)


def test_folds_are_balanced_within_each_stratum(sliced_spark, scores):
    df = create_df(sliced_spark, "id int, g string, v double", scores)
    folds_df = sampling.stratified_folds(df, "g", 5, 1)
    row_counts = Counter((row.g, row.fold) for row in folds_df.collect())
    for group in None, "x", "hot":
        fold_sizes = [row_counts[group, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert row_counts.total() == len(scores)
