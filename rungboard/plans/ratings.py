"""Queries on rating history and the predictive accuracy of ratings."""

from pyspark.sql import DataFrame, SparkSession

from rungboard.ladder import history
from rungboard.learning import strengths
from rungboard.plans.inputs import read_rated_league_matches
from rungboard.reports import estimates, ratings
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's latest rating rows, showing ties and absence from the latest version."""
    return history.latest_ratings(Tables(spark, folder).ratings)


def rating_history_intervals(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the history as validity intervals, with one row per period of unchanged rating."""
    intervals = ratings.rating_intervals(Tables(spark, folder).ratings)
    return TableStore(spark, out).publish("rating_intervals", intervals)


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings for every version, with each player's rank change."""
    return ratings.rank_history(Tables(spark, folder).ratings)


def rating_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest rating gains and losses in each version."""
    return ratings.rating_movers(Tables(spark, folder).ratings)


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version's rating mean and spread to detect inflation from mixed K factors."""
    return ratings.rating_drift(Tables(spark, folder).ratings)


def approx_rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rating percentiles per version, for use as tier and invitation thresholds."""
    return estimates.rating_percentiles(Tables(spark, folder).ratings)


def city_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players in each city."""
    tables = Tables(spark, folder)
    return ratings.city_leaderboards(tables.ratings, tables.entries, tables.stores)


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams by the mean rating of their members."""
    tables = Tables(spark, folder)
    return ratings.team_standings(tables.players, tables.ratings)


def rating_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare league favourites' actual scores with those expected from their rating advantage."""
    return ratings.rating_calibration(read_rated_league_matches(spark, folder))


def biggest_upsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten league wins with the lowest expected score in each month."""
    return ratings.biggest_upsets(read_rated_league_matches(spark, folder))


def fit_rating_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the rating scale constant to league results and compare it with the current value."""
    return strengths.fit_rating_scale(read_rated_league_matches(spark, folder))


def order_independent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ratings jointly to all stored matches, independent of match order."""
    return strengths.fit_order_independent_ratings(Tables(spark, folder).results)
