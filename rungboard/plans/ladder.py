"""Queries that build, update and publish the ladder."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.config import MAX_IDLE_DAYS, UPDATE_RULE
from rungboard.functions.dates import date_literal
from rungboard.jobs import backfill, publish, update
from rungboard.jobs.ingest import ingest_lines
from rungboard.jobs.sweep import sweep_rules
from rungboard.ladder import rating, records
from rungboard.ladder.cleaning import clean_matches, get_incremental_batch
from rungboard.ladder.history import (
    get_latest_version,
    get_next_run_date,
    find_ambiguous_players,
)
from rungboard.operators.joins import union_by_name
from rungboard.sources.csv_tables import CsvLeaderboards
from rungboard.sources.exports import parse_export_lines, get_valid_matches
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables

# The ladder is updated every two weeks.
RUN_INTERVAL = timedelta(days=14)


def _get_rating_history(state: Tables) -> DataFrame:
    return state.ratings.drop("row_seq")


def _get_ratings_at_version(state: Tables, version: date | None) -> DataFrame:
    return _get_rating_history(state).where(
        F.col("version").eqNullSafe(date_literal(version))
    )


def _get_new_batch(tables: Tables) -> DataFrame:
    return get_incremental_batch(tables.raw_matches, tables.entries)


def seed_rating_list(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Initialise a ladder with every registered player at the initial rating."""
    state = Tables(spark, out)
    backfill.run_seed(Tables(spark, folder).players, state)
    return _get_rating_history(state)


def backfill_ratings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rebuild all five state tables from the export and return the weekly rating history."""
    state = Tables(spark, out)
    backfill.run_backfill(Tables(spark, folder).raw_matches, state)
    return _get_rating_history(state)


def backfill_with_experience(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Replay the export by week using `UPDATE_RULE`, which halves K for experienced players."""
    state = Tables(spark, out)
    backfill.run_replay(
        clean_matches(Tables(spark, folder).raw_matches), state, UPDATE_RULE
    )
    return _get_rating_history(state)


def backfill_by_format(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Backfill a separate ladder for each game format and return the final standings."""
    cleaned = clean_matches(Tables(spark, folder).raw_matches)
    return backfill.build_ladders_by(cleaned, "format", TableStore(spark, out)).drop(
        "last_week"
    )


def rerate_after_corrections(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Apply corrections and replay all stored and exported matches by the week they were played."""
    tables = Tables(spark, folder)
    return backfill.run_rerate(tables.raw_matches, tables.branch(out))


def rating_parameter_sweep(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Backtest twelve rating parameter combinations against the export's results."""
    return sweep_rules(
        clean_matches(Tables(spark, folder).raw_matches), TableStore(spark, out)
    )


def update_ratings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rate and store the export's new tournaments and return the new ratings version."""
    tables = Tables(spark, folder)
    state = tables.branch(out)
    run_date = get_next_run_date(tables.raw_matches, tables.ratings)
    update.run_update(tables.raw_matches, state, run_date)
    return _get_ratings_at_version(state, run_date)


def rate_pending_tournaments(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rate stored tournaments missing from the ledger and return the new ratings version."""
    tables = Tables(spark, folder)
    state = tables.branch(out)
    version = get_latest_version(tables.ratings)
    run_date = version and version + RUN_INTERVAL
    update.run_pending(state, run_date)
    return _get_ratings_at_version(state, run_date)


def player_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored game count and provisional status of each player in an update."""
    tables = Tables(spark, folder)
    return rating.player_experience(_get_new_batch(tables), tables.results)


def match_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating change for each side of every match in an update."""
    tables = Tables(spark, folder)
    return rating.match_rating_changes(
        _get_new_batch(tables), tables.results, tables.ratings
    )


def _merge(
    name: str, build_rows: Callable, tables: Tables, out: str | None
) -> DataFrame:
    return update.run_merge(
        name, build_rows, clean_matches(tables.raw_matches), tables.branch(out)
    )


def merge_players(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the players table with new players inserted and existing players unchanged."""
    tables = Tables(spark, folder)
    with job_scratch(spark):
        return update.run_merge_players(_get_new_batch(tables), tables.branch(out))


def merge_entries(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the entries table with the incremental batch merged in."""
    return _merge("entries", records.build_entries, Tables(spark, folder), out)


def merge_results(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the results table with the incremental batch merged in."""
    return _merge("results", records.build_results, Tables(spark, folder), out)


def merge_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the ledger with the incremental batch merged in."""
    tables = Tables(spark, folder)
    run_date = get_next_run_date(tables.raw_matches, tables.ratings)
    return _merge(
        "ledger", partial(records.ledger_rows, run_date=run_date), tables, out
    )


def upsert_corrected_results(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the results table with late-arriving rounds and corrected scores upserted."""
    tables = Tables(spark, folder)
    return update.run_upsert(tables.raw_matches, tables.branch(out))


def full_leaderboard(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    version: date | None = None,
) -> DataFrame:
    """Publish the leaderboard of all players in `version`, which defaults to the latest."""
    leaderboards = TableStore(spark, out)
    publish.publish_boards(Tables(spark, folder), leaderboards, ["full"], version)
    return leaderboards.read("full")


def active_leaderboard(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: date | None = None,
    max_idle_days: int = MAX_IDLE_DAYS,
) -> DataFrame:
    """Publish a leaderboard that ranks only recently active players."""
    leaderboards = TableStore(spark, out)
    publish.publish_boards(
        Tables(spark, folder), leaderboards, ["active"], None, as_of, max_idle_days
    )
    return leaderboards.read("active")


def update_and_publish_leaderboards(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the regular pipeline: ingest the upload, update ratings and publish both leaderboards."""
    tables = Tables(spark, folder)
    state = tables.branch(out)
    leaderboards = TableStore(spark, f"{state.root}/boards")
    with job_scratch(spark) as scratch:
        upload = ingest_lines(tables.export_lines, f"{scratch.path}/upload")
        run_date = get_next_run_date(upload.raw_matches, tables.ratings)
        publish.update_and_publish(upload, state, leaderboards, run_date)
    labelled_dfs = (
        leaderboards.read(name).select(F.lit(name).alias("board"), "*")
        for name in publish.BOARDS
    )
    return union_by_name(*labelled_dfs)


def export_leaderboards_csv(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish both leaderboards as CSV files for spreadsheets and return the rows read back."""
    leaderboards = CsvLeaderboards(spark, out)
    publish.publish_boards(Tables(spark, folder), leaderboards)
    named_dfs = zip(publish.BOARDS, map(leaderboards.read_in_order, publish.BOARDS))
    return union_by_name(
        *(df.select(F.lit(name).alias("board"), "*") for name, df in named_dfs)
    )


def validate_regular_run(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded players with multiple names or latest ratings, which fail a strict run."""
    tables = Tables(spark, folder)
    valid_matches = get_valid_matches(parse_export_lines(tables.export_lines))
    return find_ambiguous_players(
        get_incremental_batch(valid_matches, tables.entries), tables.ratings
    )
