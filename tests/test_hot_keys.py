"""Tests for skew handling with adaptive execution disabled and one key holding a third of the rows."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import FIXED_K_RULE, UPDATE_RULE
from rungboard.ladder.accounts import apply_aliases
from rungboard.ladder.lineups import with_entries
from rungboard.ladder.rating import PeriodRater, count_pairings
from rungboard.ladder.records import attach_store
from rungboard.operators import hot_keys
from rungboard.operators.asof import AsOfTable
from rungboard.operators.joins import lookup
from rungboard.operators.salting import salted_lookup
from rungboard.operators.sides import hot_players, distinct_players
from rungboard.session import with_settings
from rungboard.sources.buckets import BucketLayout
from tests.support import assert_same_rows, get_query_plan, crash_at_call

ROWS = 30_000


@pytest.fixture(scope="module")
def matches(spark) -> DataFrame:
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    return (
        with_settings(spark, settings)
        .range(ROWS, numPartitions=16)
        .selectExpr(
            "IF(id % 3 = 0, 'online', string(id DIV 20)) AS tournament_id",
            "1 AS round_no",
            "string(id) AS player_a",
            "IF(id % 3 = 0, 'bye', string(id % 1000)) AS player_b",
            "int(id % 4) AS score_a",
            "1 AS score_b",
        )
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def make_initial_ratings(matches: DataFrame) -> DataFrame:
    return distinct_players(matches).selectExpr(
        "player", "1400D + hash(player) % 9 AS rating", "0L AS games"
    )


def _join_as_of(matches: DataFrame) -> DataFrame:
    history = make_initial_ratings(matches).withColumn(
        "version", F.expr("DATE '2025-01-06'")
    )
    as_of_date = F.expr("DATE '2025-01-05' + score_a")
    return AsOfTable(history, "player", "version").backward(
        matches, "player_b", as_of_date, "found"
    )


def _join_stores(matches: DataFrame) -> DataFrame:
    stores = distinct_players(matches).selectExpr(
        "0L row_seq", "player store", "'r' region", "'c' city"
    )
    return attach_store(matches.withColumnRenamed("player_b", "store"), stores)


def _rate_matches(method, matches: DataFrame, rule=UPDATE_RULE) -> DataFrame:
    return method(
        PeriodRater(rule), count_pairings(matches), make_initial_ratings(matches)
    )


LOOKUPS = {
    "close": partial(_rate_matches, PeriodRater.close),
    "advance": partial(_rate_matches, PeriodRater.advance),
    "as of": _join_as_of,
    "stores": _join_stores,
    "aliases": lambda matches: apply_aliases(
        matches,
        distinct_players(matches).withColumn("merged_into", F.lit("x")),
        "player_b",
    ),
}


@pytest.mark.parametrize("job", LOOKUPS)
def test_each_join_partition_holds_under_10_percent_of_rows(matches, monkeypatch, job):
    lookup_calls = crash_at_call(monkeypatch, hot_keys, "lookup", 0)
    LOOKUPS[job](matches)
    assert lookup_calls
    for args in lookup_calls:
        sizes = count_rows_per_partition(lookup(*args))
        assert sum(sizes) == ROWS and max(sizes) < ROWS / 10


def test_only_keys_above_skew_threshold_are_hot(matches):
    assert hot_players(matches) == ["bye"]
    assert hot_keys.hot_keys(
        matches.selectExpr("nullif(player_b, 'bye') AS id"), "id"
    ) == [None]
    assert (
        hot_players(matches.where("player_b <> 'bye'"))
        == hot_players(matches.limit(0))
        == []
    )


def test_grouped_hot_key_detection_uses_peak_count_not_total(matches):
    df = matches.sparkSession.range(100_000).selectExpr(
        "id DIV 10000 AS week",
        "CASE WHEN id % 50 = 0 THEN 'steady' WHEN id < 1500 THEN 'burst' "
        "WHEN id < 98000 THEN string(id) END AS player",
    )
    assert hot_keys.hot_keys_by_piece(df, "week", 10_000, "player") == [None, "burst"]
    assert hot_keys.hot_keys(df, "player") == []
    assert hot_keys.hot_keys_by_piece(df.limit(0), "week", 0, "player") == []


@pytest.mark.parametrize("hot", [["1"], [None, "2", "absent"]])
def test_skew_aware_lookup_matches_plain_lookup_for_any_hot_keys(spread_spark, hot):
    df = spread_spark.range(60).selectExpr(
        "id", "string(nullif(id % 5, 0)) AS k", "id % 2 AS j"
    )
    lookup_df = df.where("id < 8").selectExpr("k", "j", "nullif(id, 6) AS v")
    actual = hot_keys.skew_aware_lookup(df, lookup_df, ["k", "j"], hot, "id < 50")
    assert_same_rows(actual, lookup(df, lookup_df, ["k", "j"], where="id < 50"))


def test_salting_scales_with_shuffle_partitions(matches):
    session = with_settings(
        matches.sparkSession, {"spark.sql.shuffle.partitions": "100"}
    )
    df = session.range(5_000).selectExpr("id", "sign(id + 1) AS key")
    assert (
        len(
            count_rows_per_partition(
                salted_lookup(df, df[["key"]].limit(1), "key", "id")
            )
        )
        > 90
    )


def test_skewed_tournament_is_split_across_partitions_and_scanned_once(matches, capsys):
    entries = matches.selectExpr(
        "tournament_id", "explode(array(player_a, player_b)) AS player"
    )
    joined_df = with_entries(
        matches, entries.withColumn("name", F.upper("player")), "name"
    )
    sizes = count_rows_per_partition(
        joined_df.where("entry_a.name = player_a AND entry_b.name = upper(player_b)")
    )
    assert sum(sizes) == ROWS and max(sizes) < ROWS / 10
    duplicate_counts = joined_df.where("player_b = 'bye'").select("copies_b").distinct()
    assert_same_rows(duplicate_counts, [(ROWS // 3,)])
    assert len(re.findall(r"\(\d+\) Range", get_query_plan(joined_df, capsys))) == 2


@pytest.mark.parametrize(
    "rule", [UPDATE_RULE, FIXED_K_RULE], ids=["experience", "fixed"]
)
@pytest.mark.parametrize("resumed", [False, True])
def test_advance_does_not_shuffle_or_sort_bucketed_snapshot(
    matches, tmp_path, capsys, resumed, rule
):
    buckets = BucketLayout(matches.sparkSession, "player")
    folder = str(tmp_path / "it's a folder")
    buckets.count = 4
    seed = (
        buckets.spark.range(0)
        .selectExpr("''", "0D", "0L")
        .union(make_initial_ratings(matches))
    )
    snapshot = buckets.write(
        seed.toDF(*make_initial_ratings(matches).columns).repartition("player"), folder
    )
    if resumed:
        snapshot = buckets.read(folder, snapshot.schema)
    closing = PeriodRater(rule).advance(count_pairings(matches), snapshot)
    capsys.readouterr()
    closing.explain()
    operators = re.findall(r"(?m)^[ :+-]*(?:\*\(\d+\) )?(\w+)", capsys.readouterr().out)
    operators = [
        op for op in operators if op not in ("Project", "Filter", "ColumnarToRow")
    ]
    scan_parents = [
        parent for parent, op in zip(operators, operators[1:]) if op == "FileScan"
    ]
    assert len(scan_parents) == 4 and not {"Exchange", "Sort"} & set(scan_parents)
    assert_same_rows(closing, _rate_matches(PeriodRater.close, matches, rule))
    assert not buckets.spark.catalog.listTables(pattern="buckets_*")
