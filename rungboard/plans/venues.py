"""Queries on tournaments and the stores that host them."""

from pyspark.sql import DataFrame, SparkSession

from rungboard.jobs.summaries import update_rolling_players
from rungboard.ladder.cleaning import clean_matches
from rungboard.reports import estimates, tournaments
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


def tournament_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final standings of each stored tournament, breaking ties by opponents' points."""
    return tournaments.tournament_standings(Tables(spark, folder).results)


def tournament_field_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize entrants' ratings as of the start of each tournament."""
    tables = Tables(spark, folder)
    return tournaments.field_strength(tables.entries, tables.ratings)


def store_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up attendance, tournament and player counts by store, city, region and overall."""
    tables = Tables(spark, folder)
    return tournaments.store_activity(tables.entries, tables.stores)


def approx_players_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct players in the export by region and month, with totals."""
    tables = Tables(spark, folder)
    return estimates.players_by_region(clean_matches(tables.raw_matches), tables.stores)


def approx_rolling_active_players(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save weekly player sketches per store and estimate rolling 13-week distinct counts."""
    return update_rolling_players(Tables(spark, folder).entries, TableStore(spark, out))
