"""Tests for physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE
from rungboard.ladder.cleaning import (
    clean_matches,
    rows_of_tournaments,
    unseen_tournaments,
)
from rungboard.ladder.corrections import upsert_results, get_latest_reports
from rungboard.ladder.rating import PeriodRater, count_pairings
from rungboard.learning.features import league_matches, traced_match_features
from rungboard.operators import ranking
from rungboard.operators.asof import DATES_PER_BUCKET, AsOfTable
from rungboard.operators.joins import absent_from, with_group_totals
from rungboard.plans import exports, ladder, named_queries
from rungboard.sources.tables import Tables
from tests.season import match
from tests.support import get_query_plan, crash_at_call, write_tables

# Queries that build a single lazy plan, so explain() covers their entire execution.
LAZY_QUERIES = [
    "build_entries",
    "export_quality_report",
    "double_booked_players",
    "approx_busiest_ids",
    "match_rating_changes",
    "join_cardinality_violations",
    "duplicate_player_accounts",
    "rating_movers",
    "rating_drift",
    "biggest_upsets",
    "player_careers",
    "store_activity_rollup",
    "approx_players_by_region",
    "faction_score_intervals",
    "pre_match_features",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_join_python_udf_or_global_window(spark, small_folder, capsys, name):
    plan = get_query_plan(named_queries()[name](spark, small_folder), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_cleaning_uses_predicate_pushdown_and_column_pruning(
    spark, small_folder, capsys
):
    plan = get_query_plan(exports.build_players(spark, small_folder), capsys)
    assert re.search(r"PushedFilters: .*EqualTo\(status,Reportado\)", plan)
    assert not re.search("ReadSchema: .*(tournament_name|faction|store)", plan)


@pytest.mark.parametrize("name", ["build_players", "rating_movers", "biggest_upsets"])
def test_window_group_limit_applies_before_shuffle(spark, small_folder, capsys, name):
    plan = get_query_plan(named_queries()[name](spark, small_folder), capsys)
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


def test_version_filter_uses_partition_pruning(spark, small_folder, capsys):
    ratings_df = Tables(spark).publish("ratings", Tables(spark, small_folder).ratings)
    plan = get_query_plan(ratings_df.where("version = '2024-08-05'"), capsys)
    assert re.search("PartitionFilters: .*2024-08-05", plan)


def test_export_is_not_shuffled_with_many_stored_tournaments(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    stored_df = session.range(50_000).selectExpr("string(id) AS tournament_id")
    export_df = session.range(49_990, 90_000).selectExpr("string(id) AS tournament_id")
    unseen_df = unseen_tournaments(export_df, stored_df)
    assert unseen_df.count() == 40_000
    assert "hashpartitioning" not in get_query_plan(unseen_df, capsys)


HOT_KEY_JOINS = {
    "group totals": lambda df: with_group_totals(df, "player_b", n=F.count("*")),
    "anti join": lambda df: absent_from(df, df.where("id < 900"), "player_b"),
}


@pytest.mark.parametrize("join", HOT_KEY_JOINS)
def test_hot_key_triggers_aqe_skew_join(spark, capsys, join):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    matches_df = session.range(30_000, numPartitions=8).selectExpr(
        "id",
        "md5(string(id)) AS player_a",
        "IF(id % 3 = 0, 'bye', string(id % 1000)) AS player_b",
        "int(id % 4) AS score_a",
        "1 AS score_b",
        "DATE '2025-01-01' + int(id % 5) AS day",
    )
    joined_df = HOT_KEY_JOINS[join](matches_df)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df, capsys)


DUPLICATE_PRESERVING_FILTERS = {
    "update": lambda state: unseen_tournaments(
        clean_matches(state.raw_matches), state.entries
    ),
    "pending": lambda state: rows_of_tournaments(
        state.read_numbered("results"), state.results
    ),
    "upsert": lambda state: upsert_results(
        get_latest_reports(clean_matches(state.raw_matches.where("player_a = 'p1'"))),
        state.read_numbered("results"),
    ),
}


@pytest.mark.parametrize("job", DUPLICATE_PRESERVING_FILTERS)
def test_duplicate_matches_do_not_skew_partitions_without_aqe(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [match(f"T250106-{n % 500}", f"p{n}", "q") for n in range(4000)]
    rows += [match("T250107", "x", "y")] * 2000
    entries = [{"tournament_id": "T250106-1", "player": "p1"}]
    state = Tables(
        session, write_tables(tmp_path, raw_matches=rows, results=rows, entries=entries)
    )
    counts_df = (
        DUPLICATE_PRESERVING_FILTERS[job](state).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) > 5900 and max(partition_sizes) < 0.1 * sum(
        partition_sizes
    )


def test_match_features_scan_entries_once_with_at_most_nine_shuffles(
    spread_spark, small_folder, capsys
):
    state = Tables(spread_spark, small_folder)
    league_plan = get_query_plan(league_matches(state.results, state.entries), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", league_plan)) == 2
    assert len(re.findall(r"\(\d+\) \w*Aggregate", league_plan)) == 2
    features_df = traced_match_features(
        state.results, state.entries, state.ratings, state.stores
    )
    plan = get_query_plan(features_df, capsys)
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan)) <= 9
        and plan.count("entries.parquet") == 1
    )


@pytest.mark.parametrize("versions", [20, 200])
def test_as_of_join_fanout_is_bounded_regardless_of_history_length(spark, versions):
    history_df = spark.range(3 * versions).selectExpr(
        "id % 3 AS player", "DATE '2020-01-06' + int(7 * (id DIV 3)) AS version"
    )
    span_counts_df = (
        AsOfTable(history_df, "player", "version")
        .spans.groupBy("player", "_era")
        .count()
    )
    assert span_counts_df.agg(F.max("count")).first()[0] == DATES_PER_BUCKET


def test_unbucketed_snapshot_is_shuffled_once(spread_spark, small_folder, capsys):
    state = Tables(spread_spark, small_folder)
    snapshot_df = state.ratings.selectExpr("player", "rating", "row_seq AS games")
    closing_df = PeriodRater(UPDATE_RULE).advance(
        count_pairings(state.results.limit(9)), snapshot_df
    )
    closing_df.collect()
    capsys.readouterr()
    closing_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*rating#", final_plan)) == 1
    assert final_plan.count("ReusedExchange") == 2


@pytest.mark.parametrize("board", [ladder.full_leaderboard, ladder.active_leaderboard])
def test_leaderboard_is_ranked_in_one_shuffle(
    spread_spark, small_folder, capsys, monkeypatch, board
):
    checkpoint_calls = crash_at_call(monkeypatch, ranking, "checkpoint", 0)
    stage_calls = crash_at_call(monkeypatch, ladder.TableStore, "stage", 0)
    board(spread_spark, small_folder)
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_query_plan(checkpoint_calls[0][0].select("*"), capsys),
            )
        )
        == 1
    )
    publish_plan = get_query_plan(stage_calls[0][2], capsys)
    assert (
        "rangepartitioning" not in publish_plan and "SortMergeJoin" not in publish_plan
    )
