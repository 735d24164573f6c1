"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from rungboard.learning.features import forecastable_matches, league_matches
from rungboard.sources.tables import Tables


def read_league_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored league matches, deduplicated, with their factions, date and store."""
    tables = Tables(spark, folder)
    return league_matches(tables.results, tables.entries)


def read_rated_league_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the contested league matches in which both players had a pre-match rating."""
    tables = Tables(spark, folder)
    return forecastable_matches(tables.results, tables.entries, tables.ratings)
