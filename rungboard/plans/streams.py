"""Streaming queries that process a table's available files and return the result.

When rerun with the same `out`, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.functions.dates import date_literal
from rungboard.ladder.history import get_latest_version
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from rungboard.streaming import live_tables, matches
from rungboard.streaming.inbox import Inbox
from rungboard.streaming.ladder import start_rating_updates, start_upload_updates

_BOARD_ARCHIVE_SCHEMA = """version date, board string, rank int, name string, player string, team string,
    rating double"""


def _open_inbox(folder: str, table: str = "raw_matches") -> Inbox:
    return Inbox(f"{folder}/{table}.parquet")


def stream_rating_updates(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Process each incoming export as a separate rating period and return the new versions."""
    tables = Tables(spark, folder)
    state = tables.branch(out)
    base_version = get_latest_version(tables.ratings)
    start_rating_updates(
        _open_inbox(folder), state, f"{state.root}/_stream"
    ).awaitTermination()
    ratings = state.ratings.drop("row_seq")
    return (
        ratings.where(F.col("version") > date_literal(base_version))
        if base_version
        else ratings
    )


def stream_new_results(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Append incoming matches, taking each new tournament from the first export that reports it."""
    store = TableStore(spark, out)
    entries = Tables(spark, folder).entries
    matches.start_new_results(_open_inbox(folder), entries, store).awaitTermination()
    return store.read("new_results")


def stream_player_experience(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Track each player's game count and resulting K-factor across exports."""
    tables = Tables(spark, folder)
    store = TableStore(spark, out)
    query = matches.start_player_experience(
        _open_inbox(folder), tables.entries, tables.results, store
    )
    query.awaitTermination()
    return store.read("experience_by_export")


def stream_match_forecasts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Compute the expected score for each incoming pairing and flag upsets."""
    ratings = Tables(spark, folder).ratings
    store = TableStore(spark, out)
    matches.start_match_forecasts(
        _open_inbox(folder), ratings, store
    ).awaitTermination()
    return store.read("forecasts")


def stream_player_registry(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain a live table of players with their names and last played dates."""
    store = TableStore(spark, out)
    live_tables.start_player_registry(_open_inbox(folder), store).awaitTermination()
    return live_tables.PLAYER_REGISTRY.read(store)


def stream_weekly_faction_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain weekly play and win counts per faction, handling late and resent matches."""
    store = TableStore(spark, out)
    live_tables.start_faction_counts(_open_inbox(folder), store).awaitTermination()
    return store.read("faction_counts")


def stream_report_delays(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Track unfinished tournaments until their final report arrives."""
    store = TableStore(spark, out)
    live_tables.start_report_delays(_open_inbox(folder), store).awaitTermination()
    return live_tables.REPORT_DELAYS.read(store)


def stream_activity_spells(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update each player's activity sessions (periods of active status) as entries arrive."""
    store = TableStore(spark, out)
    live_tables.start_activity_spells(
        _open_inbox(folder, "entries"), store
    ).awaitTermination()
    return live_tables.ACTIVITY_SESSIONS.read(store)


def stream_uploads_to_leaderboards(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Process uploads end to end and return snapshots of both leaderboards after each export."""
    state = Tables(spark, folder).branch(out)
    inbox = _open_inbox(folder, "export_lines")
    board_store = TableStore(spark, f"{state.root}/boards")
    checkpoint = f"{state.root}/_stream"
    start_upload_updates(
        inbox, state, board_store, checkpoint, as_parquet=True
    ).awaitTermination()
    if "board_archive" not in board_store:
        return spark.read.schema(_BOARD_ARCHIVE_SCHEMA).parquet()
    return board_store.read("board_archive")
