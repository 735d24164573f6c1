"""Tournament reports: weekly summaries, standings, field strength and store activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE, RatingRule
from rungboard.functions.rating import match_score, rating_or_initial
from rungboard.ladder.history import (
    with_rating_before_week,
    rating_history,
    rating_timeline,
)
from rungboard.ladder.records import attach_store
from rungboard.operators.calendar import distinct_dates
from rungboard.operators.hot_keys import hot_keys
from rungboard.operators.joins import lookup
from rungboard.operators.ranking import with_rank, with_prefix_sum
from rungboard.operators.sides import exclude_byes, unpivot_sides
from rungboard.sources.schemas import ENTRY_KEY
from rungboard.sources.scratch import materialize


def period_summary(clean_matches: DataFrame) -> DataFrame:
    """Return the index and the player, tournament and match counts of each week with matches."""
    stacked_ids = clean_matches.selectExpr(
        "week",
        "stack(3, true, player_a, true, player_b, false, tournament_id) AS (is_player, id)",
    )
    weekly_counts = (
        stacked_ids.groupBy("week", "is_player", "id")
        .count()
        .groupBy("week")
        .agg(
            F.expr("count_if(is_player) AS players"),
            F.expr("count_if(NOT is_player) AS tournaments"),
            F.expr("sum(IF(is_player, 0, count)) AS matches"),
        )
    )
    weekly_counts = materialize(weekly_counts)
    return lookup(
        weekly_counts, distinct_dates(weekly_counts, "week"), "week"
    ).selectExpr(
        "week",
        "date_index AS week_index",
        "date_count AS week_count",
        "players",
        "tournaments",
        "matches",
    )


def tournament_standings(results: DataFrame) -> DataFrame:
    """Rank each tournament's players by points, breaking ties on their opponents' total points."""
    matches = results.where(
        "tournament_id IS NOT NULL AND player_a <> player_b"
    ).distinct()
    match_points = match_score(F.col("score"), F.col("opponent_score"))
    sides = exclude_byes(unpivot_sides(matches)).withColumn("earned", match_points)
    totals = sides.groupBy("tournament_id", F.col("player").alias("opponent"))
    totals = totals.agg(F.sum("earned").alias("opponent_total"))
    standings = (
        lookup(sides, totals, ["tournament_id", "opponent"])
        .groupBy(ENTRY_KEY)
        .agg(
            F.count("*").alias("matches"),
            F.sum("earned").alias("points"),
            F.expr("sum(coalesce(opponent_total, 0)) AS opponent_points"),
        )
    )
    return with_rank(
        standings, F.struct("points", "opponent_points"), ["tournament_id"]
    )


def field_strength(
    entries: DataFrame, ratings: DataFrame, rule: RatingRule = UPDATE_RULE
) -> DataFrame:
    """Return the mean, median and top rating of each tournament's entrants before its week.

    The median is exact. It is derived from running counts because `median` would buffer all of a
    tournament's ratings in a single task.
    """
    entrants = (
        exclude_byes(entries).select(*ENTRY_KEY, "event_date").dropna().distinct()
    )
    hot_players = hot_keys(exclude_byes(entries), "player")
    entrant_ratings = with_rating_before_week(
        entrants, rating_timeline(rating_history(ratings)), hot=hot_players
    ).select(
        "tournament_id",
        rating_or_initial("rating", rule).alias("rating"),
        F.isnull("rating").alias("unrated"),
    )
    ranked = with_prefix_sum(
        entrant_ratings, "below", F.lit(1), ["rating"], ["tournament_id"]
    )
    is_median_row = F.expr("abs(2 * below + 1 - group_total) <= 1")
    return ranked.groupBy("tournament_id").agg(
        F.count("*").alias("players"),
        F.count_if("unrated").alias("unrated"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(is_median_row, F.col("rating"))).alias("median_rating"),
        F.max("rating").alias("top_rating"),
    )


def store_activity(entries: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up attendance, tournament and player counts by store, city, region and overall."""
    location_cols = ["region", "city", "store"]
    visits = exclude_byes(entries).select(*ENTRY_KEY, "store").distinct()
    stacked_ids = visits.selectExpr(
        "store", "stack(2, true, player, false, tournament_id) AS (is_player, id)"
    )
    # Pre-aggregate to one row per store and id before the grouping sets multiply the rows.
    id_counts = stacked_ids.groupBy("store", "is_player", "id").count()
    per_store = attach_store(id_counts, stores, hot_keys(entries, "store"))
    levels = {
        "all": [],
        "region": location_cols[:1],
        "city": location_cols[:2],
        "store": location_cols,
    }
    level = (
        F.when(F.grouping("region") == 1, "all")
        .when(F.grouping("city") == 1, "region")
        .when(F.grouping("store") == 1, "city")
        .otherwise("store")
    )
    per_level = per_store.groupingSets(
        [[*columns, "is_player", "id"] for columns in levels.values()],
        *location_cols,
        "is_player",
        "id"
    ).agg(level.alias("level"), F.sum("count").alias("visits"))
    return per_level.groupBy("level", *location_cols).agg(
        F.expr("sum(IF(is_player, visits, 0)) AS attendance"),
        F.expr("count_if(NOT is_player AND id IS NOT NULL) AS tournaments"),
        F.expr("count_if(is_player) AS players"),
    )
