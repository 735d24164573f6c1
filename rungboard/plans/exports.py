"""Queries that ingest, clean, normalise and validate a match export."""

from pyspark.sql import DataFrame, SparkSession

from rungboard.jobs.ingest import ingest_lines
from rungboard.ladder import cleaning, corrections, records
from rungboard.reports import audits, estimates, tournaments
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


def ingest_export_files(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines into typed columns by header, quarantining malformed lines."""
    return ingest_lines(Tables(spark, folder).export_lines, out).raw_matches


def clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete, final and eligible matches, with dates parsed from the tournament id."""
    return cleaning.clean_matches(Tables(spark, folder).raw_matches)


def rejected_matches(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine rows that cannot be rated and return their rejection reasons for organisers."""
    rejected = cleaning.rejected_matches(Tables(spark, folder).raw_matches)
    quarantine = TableStore(spark, out).publish("rejected_matches", rejected)
    return quarantine.select(
        "row_seq", "export_date", "tournament_id", "store", "reason"
    )


def build_players(spark: SparkSession, folder: str) -> DataFrame:
    """Build the players table, keeping the name that appears first in the export for each id."""
    return records.build_players(clean_matches(spark, folder))


def build_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the entries table: the players in each exported tournament and their factions."""
    return records.build_entries(clean_matches(spark, folder))


def build_results(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the export's matches to the results table schema."""
    return records.build_results(clean_matches(spark, folder))


def backfill_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the backfill ledger, marking each tournament as rated on the Monday after its week."""
    return records.build_backfill_ledger(clean_matches(spark, folder))


def weekly_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly periods that a backfill would rate, with the size of each."""
    return tournaments.period_summary(clean_matches(spark, folder))


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each export delivery is valid, late, already stored or duplicated."""
    tables = Tables(spark, folder)
    return audits.export_quality(tables.raw_matches, tables.entries)


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find late rounds and score changes an update skips because their tournament is stored."""
    tables = Tables(spark, folder)
    cleaned = cleaning.clean_matches(tables.raw_matches)
    return corrections.ignored_corrections(cleaned, tables.entries, tables.results)


def double_booked_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find players with multiple opponents in one round, which suggests a data entry error."""
    return audits.double_booked_players(clean_matches(spark, folder))


def player_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find player ids with conflicting names in the export and show which name is registered."""
    return audits.name_conflicts(
        clean_matches(spark, folder), Tables(spark, folder).players
    )


def approx_busiest_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent ids and stores, such as placeholders and shared accounts."""
    return estimates.find_heavy_hitters(Tables(spark, folder).raw_matches)
