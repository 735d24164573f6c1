"""Queries that publish, export and audit the state tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.config import BACKFILL_DATE
from rungboard.jobs import maintenance
from rungboard.jobs.publish import describe_state, export_csv, publish_state
from rungboard.ladder.cleaning import clean_matches
from rungboard.ladder.history import get_latest_version
from rungboard.operators.joins import union_by_name, require_no_violations
from rungboard.reports import audits
from rungboard.sources.csv_tables import CsvTableStore
from rungboard.sources.schemas import LISTING_COLUMN_ALIASES
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


def publish_state_tables(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the six stored tables as a committed state and return counts visible to readers."""
    state = Tables(spark, out)
    publish_state(Tables(spark, folder), state)
    return describe_state(state)


def export_state_csv(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the five state tables as sorted CSV files and return each row's table and position."""
    exported = export_csv(Tables(spark, folder), CsvTableStore(spark, out))
    listings = (
        df.withColumnsRenamed(LISTING_COLUMN_ALIASES).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in exported.items()
    )
    columns = "table_name", "position", "tournament_id", "player", "row_date", "rating"
    return union_by_name(*listings).select(*columns)


def state_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find inconsistencies between the state tables, such as those caused by manual edits."""
    tables = Tables(spark, folder)
    return audits.find_state_inconsistencies(
        tables.players, tables.entries, tables.results, tables.ratings, tables.ledger
    )


def join_cardinality_violations(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find duplicate join keys matched by lookups. If `strict`, raise `CardinalityError` on any."""
    tables = Tables(spark, folder)
    state_dfs = (
        tables.players,
        tables.entries,
        tables.results,
        tables.ratings,
        tables.stores,
    )
    violations = audits.find_lookup_violations(
        clean_matches(tables.raw_matches), *state_dfs
    )
    if strict:
        require_no_violations(violations)
    return violations


def duplicate_player_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find registered IDs that share a name and may split one person's rating across accounts."""
    return audits.duplicate_accounts(Tables(spark, folder).players)


def reconcile_rating_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Reconcile each stored rating with the previous rating and the matches rated in between."""
    state = Tables(spark, folder)
    report_store = TableStore(spark, out)
    return maintenance.run_reconciliation(state, report_store, BACKFILL_DATE)


def undo_last_update(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Roll back the latest update so that a corrected export can be rated instead."""
    tables = Tables(spark, folder)
    return maintenance.run_undo(tables.branch(out), get_latest_version(tables.ratings))


def repair_state_tables(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Repair duplicate keys, missing entries and players, and history gaps; return the changes."""
    return maintenance.run_repair(Tables(spark, folder).branch(out))


def merge_player_accounts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge accounts that were split when an ID lost its leading zeros, and rebuild the ratings."""
    return maintenance.run_merge_accounts(Tables(spark, folder).branch(out))
