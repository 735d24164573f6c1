"""Jobs that publish leaderboards, ladder state and CSV exports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.config import (
    MAX_IDLE_DAYS,
    DEFAULT_ELIGIBILITY,
    UPDATE_RULE,
    Eligibility,
    RatingRule,
)
from rungboard.functions.dates import date_literal
from rungboard.jobs.ingest import run_ingest
from rungboard.jobs.update import commit_period, get_stored_version
from rungboard.ladder.cleaning import clean_matches, undated_matches
from rungboard.ladder.history import get_snapshot
from rungboard.ladder.leaderboards import active_players, build_leaderboard
from rungboard.ladder.rating import PeriodRater
from rungboard.operators.joins import union_by_name
from rungboard.operators.ranking import sort_with_position
from rungboard.session import run_in_parallel
from rungboard.sources.csv_tables import CsvTableStore
from rungboard.sources.schemas import STATE_TABLES, STORED_TABLES
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import TableStore, Written
from rungboard.sources.tables import Tables

BOARDS = ("full", "active")

# Floating-point sums depend on summation order, so equal ratings can differ in their last bits.
# Rounding newly computed ratings to this many decimals preserves such ties.
TIE_DECIMALS = 9

# The leading sort keys of each exported table; True means ascending.
_EXPORT_ORDER = {
    "players": {"name": True},
    "entries": {"event_date": False},
    "results": {"tournament_id": True},
    "ratings": {"version": False, "rating": False},
    "ledger": {"computed_on": False},
}


def publish_boards(
    state: Tables,
    out: TableStore,
    boards: Sequence[str] = BOARDS,
    version: date | None = None,
    as_of: date | None = None,
    max_idle_days: int = MAX_IDLE_DAYS,
    tie_decimals: int | None = None,
    archive: bool = False,
) -> None:
    """Atomically overwrite the 'full' and/or 'active' leaderboard tables, sorted by rank.

    Args:
        state: The ladder state.
        out: The output store; use `CsvLeaderboards` for human-readable files.
        boards: The leaderboards to overwrite.
        version: The rating version to rank. Defaults to the latest.
        as_of: The reference date for measuring inactivity. Defaults to the version date.
        max_idle_days: The maximum days of inactivity for a player to count as active.
        tie_decimals: If set, ratings are rounded to this many decimals before ranking.
        archive: Also append the leaderboards, with their version and name, to `board_archive`.
    """
    version = version or get_stored_version(state)
    snapshot = get_snapshot(state.ratings, version)
    if tie_decimals is not None:
        snapshot = snapshot.withColumn("rating", F.round("rating", tie_decimals))

    def stage_board(board: str) -> Written:
        ratings = snapshot
        if board == "active":
            recent_entries = state.entries_since(
                F.date_sub(date_literal(as_of or version), max_idle_days)
            )
            ratings = active_players(
                snapshot, recent_entries, as_of or version, max_idle_days
            )
        return out.stage(board, build_leaderboard(ratings, state.players))

    if unknown := set(boards) - set(BOARDS):
        raise ValueError(f"unknown boards {sorted(unknown)}")
    with job_scratch(state.spark):
        staged = run_in_parallel(
            state.spark, (partial(stage_board, board) for board in boards)
        )
    board_dfs = (
        out.scan(table).select(F.lit(b).alias("board"), "*")
        for b, table in zip(boards, staged)
    )
    append = {}
    if archive:
        version_col = date_literal(version).alias("version")
        append["board_archive"] = union_by_name(*board_dfs).select(version_col, "*")
    out.commit(dict(zip(boards, staged)), append, notes={"version": str(version or "")})


def run_update_and_publish(
    spark: SparkSession,
    csv_folder: str,
    state_folder: str,
    board_folder: str,
    run_date: date,
    header_names: Mapping[str, str] | None = None,
    rule: RatingRule = UPDATE_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
    strict: bool = False,
    board_store: type[TableStore] = TableStore,
    export_date: date | None = None,
) -> None:
    """Run the standard pipeline: ingest uploads, update the ladder and publish both leaderboards.

    See `run_update` for `strict`. Pass `CsvLeaderboards` as `board_store` to publish CSV files.
    Files with no date in their path are rejected unless `export_date` is set. Every file is
    recorded in the state's `uploads` table, with a reason if it was skipped.

    Raises:
        ValueError: If files exist but none is usable. Failing keeps the run date available.
    """
    state = Tables(spark, state_folder)
    out = board_store(spark, board_folder)
    with job_scratch(spark) as scratch:
        upload = run_ingest(
            spark, csv_folder, f"{scratch.path}/upload", header_names, export_date
        )
        reason_counts = dict(upload.read("uploads").groupBy("reason").count().collect())
        if reason_counts and None not in reason_counts:
            raise ValueError(f"no file in {csv_folder} can be used: {reason_counts}")
        update_and_publish(upload, state, out, run_date, rule, eligibility, strict)


def update_and_publish(
    upload: Tables,
    state: Tables,
    out: TableStore,
    run_date: date,
    rule: RatingRule = UPDATE_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
    strict: bool = False,
) -> None:
    """Update the ladder from an ingested upload, saving its ingest reports, then publish.

    If a run fails between the two steps, a retry finds the state up to date and only publishes.
    """
    export = upload.raw_matches
    quarantine = {
        name: upload.read(name)
        for name in ("broken_lines", "uploads")
        if name in upload
    }
    quarantine["undated_matches"] = undated_matches(export, eligibility)
    clean = clean_matches(export, eligibility)
    commit_period(clean, state, run_date, PeriodRater(rule), quarantine, strict=strict)
    publish_boards(state, out, tie_decimals=TIE_DECIMALS)


def publish_state(source: Tables, target: Tables) -> None:
    """Validate the stored tables' schemas, then copy the tables in one self-contained commit.

    Using the source as the target compacts the folders appended by previous runs.
    """
    names = _list_stored_tables(source)
    run_in_parallel(source.spark, (partial(source.check_files, name) for name in names))
    target.commit(replace={name: source.read(name) for name in names})


def _list_stored_tables(state: Tables) -> Sequence[str]:
    """Return the state's table names, including the optional `stores` table if present."""
    return STORED_TABLES if "stores" in state else STATE_TABLES


def describe_state(state: Tables) -> DataFrame:
    """Return total and distinct row counts for each stored table, per version for `ratings`."""

    def describe_table(name: str) -> DataFrame:
        df = state.read(name).drop("row_seq")
        row_frequencies = df.groupBy(df.columns).count()
        counts = row_frequencies.groupBy(["version"] if name == "ratings" else []).agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.count("*").alias("distinct_rows"),
        )
        return counts.withColumn("table_name", F.lit(name))

    summary = union_by_name(*map(describe_table, _list_stored_tables(state)))
    return summary.select("table_name", "version", "row_count", "distinct_rows")


def get_export_sort_order(name: str, columns: Sequence[str]) -> list[Column]:
    """Return a deterministic export order: leading keys, then all other columns, nulls last."""
    leading_keys = _EXPORT_ORDER[name]
    directions = {
        **leading_keys,
        **{column: True for column in columns if column not in leading_keys},
    }
    return [
        F.asc_nulls_last(column) if ascending else F.desc_nulls_last(column)
        for column, ascending in directions.items()
    ]


def export_csv(state: Tables, out: CsvTableStore) -> dict[str, DataFrame]:
    """Overwrite the CSV export of the five state tables; return each with a `position` column."""

    def export_table(name: str) -> tuple[DataFrame, Written]:
        df = state.read(name).drop("row_seq")
        sorted_df = sort_with_position(df, get_export_sort_order(name, df.columns))
        return sorted_df, out.stage(name, sorted_df.drop("position"))

    sorted_dfs, staged = zip(
        *run_in_parallel(state.spark, (partial(export_table, n) for n in STATE_TABLES))
    )
    out.commit(replace=dict(zip(STATE_TABLES, staged)))
    return dict(zip(STATE_TABLES, sorted_dfs))
