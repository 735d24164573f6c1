"""Queries on player records, activity and the opponent graph."""

from pyspark.sql import DataFrame, SparkSession

from rungboard.reports import activity, network, players
from rungboard.sources.tables import Tables


def player_match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored match from each player's perspective."""
    tables = Tables(spark, folder)
    return players.match_history(tables.results, tables.entries)


def player_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each player's career: record, reach, favourite faction and peak rating."""
    tables = Tables(spark, folder)
    return players.player_careers(tables.results, tables.entries, tables.ratings)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head-to-head record for each pair of players who have played each other."""
    return players.head_to_head(Tables(spark, folder).results)


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's longest and current win streaks."""
    tables = Tables(spark, folder)
    return players.win_streaks(tables.results, tables.entries)


def entry_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's published rating before and after every tournament they entered."""
    tables = Tables(spark, folder)
    return players.entry_rating_changes(tables.entries, tables.ratings)


def last_played(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date each player last played and whether they are still active."""
    return activity.last_played(Tables(spark, folder).entries)


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention by month for each monthly cohort of new players."""
    return activity.player_retention(Tables(spark, folder).entries)


def weekly_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly counts of active, newly active and churned players."""
    return activity.weekly_active_players(Tables(spark, folder).entries)


def player_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Find the opponent graph's connected components; ratings are only comparable within one."""
    return network.player_pools(Tables(spark, folder).results)


def play_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities that mostly play among themselves; ratings may drift between them."""
    return network.play_communities(Tables(spark, folder).results)


def win_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score players by the opponents they have beaten, to cross-check the rating order."""
    return network.win_graph_rank(Tables(spark, folder).results)


def approx_opponent_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each player's three-hop neighbourhood size to show how widely a rating is tested."""
    return network.opponent_reach(Tables(spark, folder).results)
