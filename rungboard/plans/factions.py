"""Queries on the factions played in the league."""

from pyspark.sql import DataFrame, SparkSession

from rungboard.jobs.models import run_store_clusters
from rungboard.learning import strengths
from rungboard.operators.hot_keys import hot_keys
from rungboard.plans.inputs import read_league_matches, read_rated_league_matches
from rungboard.reports import factions
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


def faction_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return faction shares per store, with zeros for factions not played there."""
    return factions.faction_share_by_store(read_league_matches(spark, folder))


def faction_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return faction shares per city, with zeros for factions not played there."""
    tables = Tables(spark, folder)
    hot_stores = hot_keys(tables.entries, "store")
    return factions.faction_share_by_city(
        read_league_matches(spark, folder), tables.stores, hot_stores
    )


def faction_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return faction shares per week to show popularity trends."""
    return factions.faction_share_by_week(read_league_matches(spark, folder))


def faction_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return head-to-head results for each pair of factions."""
    return factions.faction_matchups(read_league_matches(spark, folder))


def best_faction_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Find the faction with the best expected score against each store's faction distribution."""
    return factions.best_faction_by_store(read_league_matches(spark, folder))


def faction_score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return faction score rates with 95% intervals that account for within-event correlation."""
    return factions.faction_score_intervals(read_league_matches(spark, folder))


def faction_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare faction results with player ratings to separate deck strength from player skill."""
    return factions.faction_performance(read_rated_league_matches(spark, folder))


def fit_faction_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each faction's strength in rating points."""
    return strengths.fit_faction_strength(read_rated_league_matches(spark, folder))


def store_faction_clusters(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Group stores into five clusters by faction share and write the cluster centroids."""
    return run_store_clusters(
        faction_share_by_store(spark, folder), TableStore(spark, out)
    )
