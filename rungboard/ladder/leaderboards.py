"""Build the published leaderboards."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import MAX_IDLE_DAYS
from rungboard.functions.dates import is_active
from rungboard.functions.text import format_name, format_rating
from rungboard.ladder.records import register
from rungboard.operators.joins import lookup, present_in
from rungboard.operators.ranking import sort_by_rank


def build_leaderboard(snapshot: DataFrame, players: DataFrame) -> DataFrame:
    """Rank a snapshot by its unrounded ratings, then sort and format it for publication."""
    ranked = sort_by_rank(
        lookup(snapshot, register(players), "player"), "rating", "player"
    )
    return ranked.select(
        "rank",
        format_name("name").alias("name"),
        "player",
        format_name(F.coalesce("team", F.lit(""))).alias("team"),
        format_rating("rating").alias("rating"),
    )


def active_players(
    snapshot: DataFrame,
    entries: DataFrame,
    as_of: date,
    max_idle_days: int = MAX_IDLE_DAYS,
) -> DataFrame:
    """Filter a snapshot to players who last played at most `max_idle_days` before `as_of`."""
    recent_entries = entries.where(is_active(F.col("event_date"), as_of, max_idle_days))
    return present_in(snapshot, recent_entries, "player")
