"""Approximate dashboard metrics computed from bounded-size sketches.

Distinct counts use theta sketches, which are exact up to their capacity and then retain the
smallest hashes, so estimates are unaffected by duplicates or row order.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.functions.dates import month_start, shift_weeks, week_start
from rungboard.ladder.history import filter_valid_ratings
from rungboard.ladder.records import attach_store, get_attendance
from rungboard.operators.sides import exclude_byes, unpivot_sides

# A sketch keeps at most 2^14 hashes, for a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def players_by_region(valid_matches: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct players over a region/month cube by merging per-store sketches."""
    sides = exclude_byes(unpivot_sides(valid_matches))
    sketches = sides.groupBy(
        "store", month_start("event_date").alias("month_start")
    ).agg(F.theta_sketch_agg("player", SKETCH_BITS).alias("sketch"))
    levels = F.lit(["region_month", "region", "month", "all"])
    player_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    totals = (
        attach_store(sketches, stores, hot=())
        .cube("region", "month_start")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            player_count.alias("players"),
        )
    )
    return totals.select("level", "region", "month_start", "players")


def weekly_store_sketches(entries: DataFrame) -> DataFrame:
    """Build a theta `sketch` of the entrants for each store and week."""
    attendance = get_attendance(entries).where("store IS NOT NULL")
    return attendance.groupBy("store", week_start("event_date").alias("week")).agg(
        F.theta_sketch_agg("player", SKETCH_BITS).alias("sketch")
    )


def rolling_distinct_players(sketches: DataFrame, window_weeks: int = 13) -> DataFrame:
    """Estimate distinct players over the trailing `window_weeks` for each store-week with activity.

    A store-week may have multiple sketches, for example after late-arriving entries.
    """
    lagged = sketches.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(window_weeks - 1)))
    )
    windows = lagged.groupBy(
        "store", shift_weeks("week", F.col("lag")).alias("week")
    ).agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
            "players"
        ),
        F.min("lag").alias("nearest"),
    )
    return windows.where("nearest = 0").drop("nearest")


def rating_percentiles(ratings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate rating percentiles per version, with relative rank error at most `rank_error`."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    history = filter_valid_ratings(ratings)
    stats = history.groupBy("version").agg(
        F.count("*").alias("players"),
        F.percentile_approx("rating", fractions, math.ceil(1 / rank_error)).alias(
            "cut_offs"
        ),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "cut_offs"))
    exploded = stats.select(
        "version", "players", by_percentile.alias("percentile", "rating")
    )
    return exploded.select("version", "percentile", "players", "rating")


def find_heavy_hitters(raw_matches: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find player and store IDs that account for at least `min_share` of their type's occurrences.

    Counts are accurate to a tenth of that share, so an ID just below it may also be returned.
    """
    threshold = 0.9 * min_share
    # A frequent-items sketch tracking m items has an error below 3.5 / m of the total count.
    max_items_tracked = math.ceil(35 / min_share)
    occurrences = raw_matches.selectExpr(
        "stack(3, 'player', player_a, 'player', player_b, 'store', store) AS (kind, id)"
    ).where("id IS NOT NULL")
    top_by_kind = occurrences.groupBy("kind").agg(
        F.count("*").alias("total"),
        F.expr(
            f"approx_top_k(id, {math.ceil(2 / threshold)}, {max_items_tracked}) AS top"
        ),
    )
    candidates = top_by_kind.select(
        "kind", "total", F.inline("top").alias("id", "occurrences")
    )
    return candidates.where(F.col("occurrences") >= threshold * F.col("total")).drop(
        "total"
    )
