"""Tests for the partitioning and index that let incremental runs avoid scanning the full history."""

import re
from datetime import timedelta

import pytest

from rungboard.jobs import maintenance, publish, update
from rungboard.jobs.backfill import run_backfill
from rungboard.sources.store import TableStore
from rungboard.sources.tables import INDEX, Tables
from tests.season import RUN_DATE, SEASON, SUMMER_MATCHES, match
from tests.support import (
    assert_same_rows,
    day,
    get_query_plan,
    crash_at_call,
    table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def updated(spark) -> Tables:
    state = Tables(spark)
    run_backfill(table(spark, "raw_matches", SUMMER_MATCHES), state)
    update.run_update(table(spark, "raw_matches", SEASON), state, RUN_DATE)
    return state


def assert_index_matches_entries(state: Tables) -> None:
    assert state.is_indexed
    assert_same_rows(
        state.read(INDEX).distinct(), state.entries[["tournament_id"]].distinct()
    )


def test_update_prunes_index_partitions_and_does_not_scan_entries(
    spark, updated, monkeypatch, capsys
):
    state = updated.branch()
    raw_matches = table(
        spark, "raw_matches", [*SEASON[-2:], match("T241201", "x", "y")]
    )
    scan_calls = crash_at_call(monkeypatch, Tables, "scan", 0)
    filter_calls = crash_at_call(monkeypatch, update, "unseen_tournaments", 0)
    update.run_update(raw_matches, state, day("2024-12-02"))
    scanned_paths = {path for _, metadata, *_ in scan_calls for path in metadata.paths}
    assert not scanned_paths & set(updated.written("entries").paths)
    ((_, known_ids),) = filter_calls
    months = re.search(
        r"PartitionFilters: \[month#\d+ IN \((.*)\)", get_query_plan(known_ids, capsys)
    )[1]
    assert sorted(months.split(",")) == ["202411", "202412"]
    assert sorted(collect_tuples(known_ids)) == [("T20241105-2",), ("T20241118-1",)]
    assert state.results.count() == updated.results.count() + 1
    assert_index_matches_entries(state)


def test_undo_allows_reprocessing_without_rewriting_earlier_versions(spark, updated):
    state = updated.branch()
    maintenance.run_undo(state, RUN_DATE)
    assert_index_matches_entries(state)
    assert state.written("ratings").paths == updated.written("ratings").paths[:-1]
    update.run_update(table(spark, "raw_matches", SEASON), state, RUN_DATE)
    assert_same_rows(state.ratings.drop("row_seq"), updated.ratings.drop("row_seq"))


def test_update_indexes_plain_parquet_and_repair_keeps_index_consistent(
    spark, tmp_path
):
    entries = [
        {"tournament_id": id, "player": "x"} for id in ("T241101", "no date", None)
    ]
    results = [match("T241102", "x", "y")]
    state = Tables(spark, write_tables(tmp_path, entries=entries, results=results))
    assert not state.is_indexed
    update.run_update(
        table(spark, "raw_matches", [match("T241103", "x", "y")]), state, RUN_DATE
    )
    assert_index_matches_entries(state)
    maintenance.run_repair(state)
    assert_index_matches_entries(state)
    assert state.read(INDEX).count() == 5
    assert state.entries.where("event_date IS NULL").count() == 3


def test_active_leaderboard_prunes_partitions_to_91_day_window(
    updated, monkeypatch, capsys
):
    calls = crash_at_call(monkeypatch, publish, "active_players", 0)
    output_store = TableStore(updated.spark)
    publish.publish_boards(
        updated, output_store, ["active"], as_of=day("2024-09-01") + timedelta(91)
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 202409", get_query_plan(calls[0][1], capsys)
    )
    assert [row.player for row in output_store.read("active").collect()] == [
        "p2",
        "p1",
        "p6",
    ]


def test_reconciliation_flags_only_modified_ratings(spark, updated):
    state = updated.branch()
    output_store = TableStore(spark)
    backfill_date = day("2024-08-26")
    reconciled_df = maintenance.run_reconciliation(state, output_store, backfill_date)
    assert (
        reconciled_df.count() == state.ratings.count()
        and output_store.read("disagreements").isEmpty()
    )
    modified_rating = (
        "IF(player = 'p3' AND version = '2024-11-19', rating + 0.06, rating) AS rating"
    )
    state.publish(
        "ratings", state.ratings.selectExpr("version", "player", modified_rating)
    )
    maintenance.run_reconciliation(state, output_store, backfill_date)
    expected_mismatch = RUN_DATE, "p3", 1413.9872, 0, 1413.9872, 1414.0472, False
    assert_same_rows(output_store.read("disagreements"), [expected_mismatch])
    assert state.commit_no == 1
