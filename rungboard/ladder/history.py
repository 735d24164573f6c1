"""Query the rating history, where each version is a full snapshot of the players known so far."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.functions.dates import date_literal, to_date_key, week_start
from rungboard.operators.asof import AsOfTable
from rungboard.operators.calendar import get_max_date
from rungboard.operators.dedupe import first_per_key
from rungboard.operators.hot_keys import HotKeys
from rungboard.operators.joins import lookup, present_in
from rungboard.operators.sides import exclude_byes, unpivot_sides


def get_latest_version(ratings: DataFrame) -> date | None:
    """Return the latest stored version, or None if the history is empty."""
    return get_max_date(ratings, "version")


def get_next_run_date(export: DataFrame, ratings: DataFrame) -> date | None:
    """Return the day after the latest export date or stored version, whichever is later."""
    max_date = get_max_date(
        export.select("export_date").union(ratings.select("version")), "export_date"
    )
    return max_date and max_date + timedelta(days=1)


def rating_history(ratings: DataFrame) -> DataFrame:
    """Return one rating per version and player."""
    return first_per_key(ratings, ["version", "player"]).select(
        "version", "player", "rating"
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the deduplicated history, excluding byes and null ratings."""
    return rating_history(exclude_byes(ratings)).where("rating IS NOT NULL")


def get_snapshot(ratings: DataFrame, version: date | None = None) -> DataFrame:
    """Return each player's rating in the given version, which defaults to the latest."""
    in_version = F.col("version") == date_literal(
        version or get_latest_version(ratings)
    )
    return first_per_key(ratings.where(in_version), "player").select("player", "rating")


def _get_latest_row_per_player(ratings: DataFrame) -> DataFrame:
    return first_per_key(ratings, "player", "version DESC, row_seq")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each player's latest rating, including players missing from the latest version."""
    return _get_latest_row_per_player(ratings).select("player", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each player's latest-version rows, flagging the one `get_latest_ratings` selects."""
    chosen = _get_latest_row_per_player(ratings).selectExpr(
        "player", "version", "row_seq AS chosen_seq"
    )
    candidates = lookup(ratings, chosen, ["player", "version"], "inner")
    return candidates.select(
        "row_seq",
        "player",
        "version",
        "rating",
        F.expr("row_seq = chosen_seq AS chosen"),
        (F.col("version") == date_literal(get_latest_version(ratings))).alias(
            "is_current"
        ),
        to_date_key("version").alias("version_stamp"),
    )


def rating_timeline(history: DataFrame) -> AsOfTable:
    """Prepare a history for as-of joins. It must have one row per player and version."""
    return AsOfTable(history, "player", "version")


def with_rating_before_week(
    df: DataFrame,
    ratings: AsOfTable,
    player_col: str = "player",
    output_col: str = "rating",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each player's rating from their latest version before the week of `event_date`."""
    joined = ratings.backward(
        df, player_col, F.date_sub(week_start("event_date"), 1), output_col, hot
    )
    return joined.withColumn(output_col, F.col(f"{output_col}.rating"))


def count_rows_per_player_version(ratings: DataFrame) -> DataFrame:
    """Count the rows for each player and version as `copies`."""
    return ratings.groupBy("player", "version").agg(F.count("*").alias("copies"))


def ambiguous_ratings(players: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find which of the given players have multiple rows in their latest version."""
    latest = first_per_key(
        count_rows_per_player_version(ratings), "player", "version DESC"
    )
    return present_in(latest.where("copies > 1"), players, "player")


def find_ambiguous_players(batch: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find a batch's rated players with multiple names in the batch or multiple latest ratings."""
    player_names = unpivot_sides(batch).select("player", "name").distinct()
    name_counts = player_names.groupBy("player").agg(F.count("*").alias("names"))
    latest = first_per_key(
        count_rows_per_player_version(ratings), "player", "version DESC"
    )
    latest = latest.toDF("player", "newest_version", "newest_rows")
    return lookup(name_counts, latest, "player", "inner").where(
        "names > 1 OR newest_rows > 1"
    )
