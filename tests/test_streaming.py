"""Streaming output must match the reference SQL across multiple batches and crash recovery."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from rungboard.streaming import live_tables, matches
from rungboard.streaming.inbox import Inbox
from rungboard.streaming.keyed_table import KeyedTable
from rungboard.streaming.ladder import start_rating_updates
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    create_df,
    crash_at_call,
    collect_tuples,
)


def split_by_export_date(folder: str) -> list:
    rows = pq.read_table(f"{folder}/raw_matches.parquet")
    export_dates = sorted(set(rows["export_date"].to_pylist()))
    return [
        rows.filter(pc.field("export_date") == export_date)
        for export_date in export_dates
    ]


def split_round_robin(folder: str, table_name: str) -> list:
    rows = pq.read_table(f"{folder}/{table_name}.parquet")
    return [rows.take(list(range(start, len(rows), 3))) for start in range(3)]


@pytest.fixture
def feed_with_a_crash(tmp_path, monkeypatch):
    """Return a helper that crashes at the first batch's commit, then restarts for each later batch."""

    def feed_batches(start_stream: Callable, batches: list, after_commit: bool) -> None:
        inbox_dir = tmp_path / "inbox"
        inbox_dir.mkdir()
        inbox = Inbox(inbox_dir, files_per_batch=1)
        start_stream(inbox).awaitTermination()
        pq.write_table(batches[0], inbox_dir / "0.parquet")
        crash_at_call(monkeypatch, TableStore, "commit", 1, after_commit)
        with pytest.raises(StreamingQueryException):
            start_stream(inbox).awaitTermination()
        for batch_no, batch in enumerate(batches[1:], 1):
            pq.write_table(batch, inbox_dir / f"{batch_no}.parquet")
            start_stream(inbox).awaitTermination()

    return feed_batches


LIVE_TABLES = {
    "stream_player_registry": (
        live_tables.start_player_registry,
        live_tables.PLAYER_REGISTRY.read,
    ),
    "stream_report_delays": (
        live_tables.start_report_delays,
        live_tables.REPORT_DELAYS.read,
    ),
    "stream_activity_spells": (
        live_tables.start_activity_spells,
        live_tables.ACTIVITY_SESSIONS.read,
    ),
    "stream_weekly_faction_counts": (
        live_tables.start_faction_counts,
        lambda store: store.read("faction_counts"),
    ),
}


@pytest.mark.parametrize(
    "after_commit", [False, True], ids=["before commit", "after commit"]
)
@pytest.mark.parametrize("query", LIVE_TABLES)
def test_live_tables_handle_out_of_order_input_and_crashes(
    spark, messy_folder, tmp_path, feed_with_a_crash, query, after_commit
):
    (start_stream, read_table), output_dir = LIVE_TABLES[query], tmp_path / "out"
    batches = split_round_robin(
        messy_folder, "entries" if "spells" in query else "raw_matches"
    )
    feed_with_a_crash(
        lambda inbox: start_stream(inbox, TableStore(spark, output_dir)),
        batches,
        after_commit,
    )
    assert_matches_sql(read_table(TableStore(spark, output_dir)), query, messy_folder)
    assert "RocksDB" in (output_dir / "_stream" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_new_results_are_written_exactly_once(
    spark, messy_folder, tmp_path, feed_with_a_crash
):
    def start_stream(inbox):
        entries = Tables(spark, messy_folder).entries
        return matches.start_new_results(
            inbox, entries, TableStore(spark, tmp_path / "out")
        )

    feed_with_a_crash(
        start_stream, split_by_export_date(messy_folder), after_commit=True
    )
    output_store = TableStore(spark, tmp_path / "out")
    assert_matches_sql(
        output_store.read("new_results"), "stream_new_results", messy_folder
    )
    columns = "row_seq", "export_date", "tournament_id", "store", "reason"
    rejected = output_store.read("rejected_matches").select(*columns)
    assert_matches_sql(rejected, "rejected_matches", messy_folder)


def test_experience_counts_each_match_once(
    spark, small_folder, tmp_path, feed_with_a_crash
):
    def start_stream(inbox):
        tables = Tables(spark, small_folder)
        output_store = TableStore(spark, tmp_path / "out")
        return matches.start_player_experience(
            inbox, tables.entries, tables.results, output_store
        )

    rows = pq.read_table(f"{small_folder}/raw_matches.parquet")
    before_cutoff = pc.field("export_date") < day("2025-04-01")
    feed_with_a_crash(
        start_stream,
        [rows.filter(before_cutoff), rows.filter(~before_cutoff)],
        after_commit=True,
    )
    experience = TableStore(spark, tmp_path / "out").read("experience_by_export")
    assert_matches_sql(experience, "stream_player_experience", small_folder)


def test_forecasts_reuse_initial_ratings_after_restart(
    spark, messy_folder, tmp_path, feed_with_a_crash
):
    def start_stream(inbox):
        ratings = Tables(spark, messy_folder).ratings
        output_store = TableStore(spark, tmp_path / "out")
        input_ratings = ratings.limit(0) if output_store.commit_no else ratings
        return matches.start_match_forecasts(inbox, input_ratings, output_store)

    feed_with_a_crash(
        start_stream, split_round_robin(messy_folder, "raw_matches"), after_commit=False
    )
    forecasts = TableStore(spark, tmp_path / "out").read("forecasts")
    assert_matches_sql(forecasts, "stream_match_forecasts", messy_folder)


def test_rating_updates_resume_after_mid_batch_crash(
    spark, messy_folder, tmp_path, monkeypatch
):
    def write_export(export) -> None:
        partition_dir = Path(
            tmp_path, "inbox", f"export_date={export['export_date'][0]}"
        )
        partition_dir.mkdir(parents=True)
        for part_no, part in enumerate((export[:50], export[50:])):
            pq.write_table(
                part.drop_columns("export_date"), partition_dir / f"{part_no}.parquet"
            )

    def run_stream() -> Tables:
        state = Tables(spark, messy_folder).branch(tmp_path / "state")
        stream = start_rating_updates(
            Inbox(tmp_path / "inbox"), state, tmp_path / "stream"
        )
        stream.awaitTermination()
        return state

    for export in split_by_export_date(messy_folder):
        write_export(export)
    crash_at_call(monkeypatch, TableStore, "commit", 2, after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    state = run_stream()
    assert state.commit_no == 3
    assert collect_tuples(state.read("refused_exports").select("export_date")) == [
        (day("2025-01-21"),)
    ]
    new_ratings = state.ratings.drop("row_seq").where("version > '2025-01-21'")
    assert_matches_sql(new_ratings, "stream_rating_updates", messy_folder)


def test_keyed_table_upsert_replaces_rows_by_key_and_compacts(spark):
    store = TableStore(spark)
    keyed_table = KeyedTable("t", ("k",), max_revisions=2)
    upserts = [
        [("a", 1), ("a", 2), (None, 3)],
        [("b", 4), (None, 5)],
        [("a", 6)],
        [("b", 7)],
    ]
    for rows in upserts:
        store.commit(
            **keyed_table.upsert(store, create_df(spark, "k string, v int", rows))
        )
        assert len(store.written("t").paths) <= 2
    assert_same_rows(keyed_table.read(store), [("a", 6), ("b", 7), (None, 5)])
