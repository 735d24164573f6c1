"""Player match history and career statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.functions.rating import outcome_label, outcome_counts
from rungboard.ladder.history import rating_history
from rungboard.ladder.records import deduplicate_entries
from rungboard.operators.asof import AsOfTable
from rungboard.operators.hot_keys import hot_keys
from rungboard.operators.joins import lookup
from rungboard.operators.ranking import with_prefix_sum
from rungboard.operators.sides import (
    filter_contested,
    exclude_byes,
    player_perspective,
    unpivot_sides,
)
from rungboard.sources.schemas import ENTRY_KEY, RESULT_COLUMNS


def match_history(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each distinct match from each player's perspective, dated by that player's entry."""
    matches = results.groupBy(RESULT_COLUMNS).agg(F.count("*").alias("copies"))
    sides = player_perspective(matches).select(
        "tournament_id",
        "round_no",
        "side",
        "player",
        "opponent",
        F.col("score").alias("games_for"),
        F.col("opponent_score").alias("games_against"),
        outcome_label(F.col("score"), F.col("opponent_score")).alias("outcome"),
        "copies",
    )
    return _with_player_entry(sides, entries)


def _with_player_entry(df: DataFrame, entries: DataFrame) -> DataFrame:
    return lookup(
        df,
        deduplicate_entries(entries, "event_date", "faction").drop("copies"),
        ENTRY_KEY,
    )


def opponent_pairs(results: DataFrame) -> DataFrame:
    """Return distinct pairs of opponents, with the smaller ID as `player_a`."""
    pair_exprs = (
        "least(player_a, player_b) AS player_a",
        "greatest(player_a, player_b) AS player_b",
    )
    return filter_contested(results).selectExpr(*pair_exprs).distinct()


def head_to_head(results: DataFrame) -> DataFrame:
    """Compute each opponent pair's head-to-head record from the perspective of the smaller ID."""
    sides = unpivot_sides(filter_contested(results).distinct()).where(
        "player < opponent"
    )
    return sides.groupBy("player", "opponent").agg(
        F.count("*").alias("matches"),
        *outcome_counts(),
        F.sum("score").alias("games_for"),
        F.sum("opponent_score").alias("games_against"),
    )


def player_careers(
    results: DataFrame, entries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Summarize each player's contested matches, opponent count, main faction and peak rating."""
    sum_aggs = [
        F.sum(name).alias(name) for name in ("wins", "draws", "losses", "tournaments")
    ]
    date_aggs = [
        F.min("first_played").alias("first_played"),
        F.max("last_played").alias("last_played"),
    ]
    sides = unpivot_sides(filter_contested(results).distinct())
    by_entry = _with_player_entry(
        sides.groupBy(ENTRY_KEY).agg(*outcome_counts()), entries
    ).selectExpr(
        "*",
        "int(tournament_id IS NOT NULL) AS tournaments",
        "event_date AS first_played",
        "event_date AS last_played",
    )
    by_faction = by_entry.groupBy("player", "faction").agg(*sum_aggs, *date_aggs)
    faction_sort_key = (
        "IF(faction IS NULL, NULL, struct(-(wins + draws + losses), faction))"
    )
    player_stats = by_faction.groupBy("player").agg(
        *sum_aggs,
        *date_aggs,
        F.expr(f"min_by(faction, {faction_sort_key}) AS main_faction"),
    )
    opponents = unpivot_sides(opponent_pairs(results))
    opponent_counts = opponents.groupBy("player").agg(F.count("*").alias("opponents"))
    history = rating_history(ratings).where("rating IS NOT NULL")
    peak_ratings = history.groupBy("player").agg(
        F.max("rating").alias("peak_rating"),
        F.expr("min_by(version, struct(-rating, version)) AS peak_version"),
    )
    return (
        player_stats.join(opponent_counts, "player")
        .join(peak_ratings, "player", "left")
        .select(
            "player",
            "wins",
            "draws",
            "losses",
            "tournaments",
            "opponents",
            "first_played",
            "last_played",
            "main_faction",
            "peak_rating",
            "peak_version",
        )
    )


def win_streaks(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each player's longest and current win streaks in contested matches.

    Matches without a date, tournament or round cannot be ordered and are excluded. The running
    count of a player's earlier draws and losses serves as the streak ID.
    """
    time_cols = ["event_date", "tournament_id", "round_no"]
    order_cols = [*time_cols, "opponent", "games_for", "games_against"]
    history = (
        match_history(filter_contested(results), entries)
        .dropna(subset=time_cols)
        .selectExpr("player", *order_cols, "int(games_for <= games_against) AS setback")
    )
    with_streak_ids = with_prefix_sum(
        history, "streak", "setback", order_cols, ["player"]
    )
    streaks = with_streak_ids.groupBy("player", "streak").agg(
        F.expr("count_if(setback = 0) AS length"),
        F.expr("min(IF(setback = 0, event_date, NULL)) AS start"),
        F.expr("max(setback) = 0 AS unbroken"),
    )
    return streaks.groupBy("player").agg(
        F.max("length").alias("longest_streak"),
        F.expr("min_by(start, struct(-length, streak)) AS streak_start"),
        F.expr("max(IF(unbroken, length, 0)) AS current_streak"),
    )


def entry_rating_changes(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare the player's last rating before each dated entry with the first on or after it."""
    dated_entries = (
        exclude_byes(entries)
        .select(*ENTRY_KEY, "event_date")
        .dropna(subset="event_date")
    )
    history = rating_history(ratings)
    event_date = F.col("event_date")
    as_of_table = AsOfTable(history, "player", "version")
    hot_players = hot_keys(dated_entries, "player")
    joined = as_of_table.backward(
        dated_entries.distinct(), "player", event_date - 1, "before", hot_players
    )
    return as_of_table.forward(
        joined, "player", event_date, "after", hot_players
    ).selectExpr(
        *dated_entries.columns,
        "before.version AS version_before",
        "before.rating AS rating_before",
        "after.version AS version_after",
        "after.rating AS rating_after",
        "after.rating - before.rating AS change",
    )
