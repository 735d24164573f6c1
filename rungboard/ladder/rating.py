"""Compute ratings for a single period.

Ratings are fixed within a period: every match uses the period's opening ratings. All players can
therefore be rated at once, with two lookups and one aggregation.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import FIXED_K_RULE, UPDATE_RULE, RatingRule
from rungboard.functions.dates import date_literal
from rungboard.functions.rating import (
    expected_score,
    is_provisional,
    k_factor,
    margin_factor,
    match_games,
    match_score,
    rating_delta,
    rating_or_initial,
    side_a_delta_per_k,
)
from rungboard.ladder.cleaning import rows_of_tournaments
from rungboard.ladder.history import get_latest_ratings, get_snapshot
from rungboard.operators.hot_keys import HotKeys, skew_aware_lookup
from rungboard.operators.joins import absent_from, union_by_name, lookup
from rungboard.operators.sides import (
    SIDES,
    join_player_columns,
    exclude_byes,
    alias_for_side,
    hot_players,
    player_perspective,
    distinct_players,
)
from rungboard.session import run_in_parallel


def with_version(ratings: DataFrame, version: date | None) -> DataFrame:
    """Add a `version` column to per-player ratings to form a history snapshot."""
    return ratings.select(date_literal(version).alias("version"), "player", "rating")


def seed_ratings(players: DataFrame, version: date, initial_rating: float) -> DataFrame:
    """Build the first version, assigning the initial rating to every player except the bye."""
    ids = exclude_byes(players).select("player").distinct()
    return with_version(ids.withColumn("rating", F.lit(float(initial_rating))), version)


def games_per_side(matches: DataFrame, *by: str) -> DataFrame:
    """Return one row per match side with the `games` added to that `player`'s experience."""
    with_games = matches.withColumn(
        "games", match_games(F.col("score_a"), F.col("score_b"))
    )
    return with_games.selectExpr(
        *by, "explode(array(player_a, player_b)) AS player", "games"
    )


def games_played(matches: DataFrame, *by: str) -> DataFrame:
    """Return total `games` per player. Duplicates are included, and a self-match counts twice."""
    return sum_games(games_per_side(matches, *by), *by)


def sum_games(games: DataFrame, *by: str) -> DataFrame:
    """Sum `games` per player."""
    return games.groupBy(*by, "player").agg(F.sum("games").alias("games"))


def player_experience(
    batch: DataFrame, results: DataFrame, rule: RatingRule = UPDATE_RULE
) -> DataFrame:
    """Return the stored game count and resulting K-factor for each player in the batch."""
    games = F.col("games")
    return lookup(distinct_players(batch), games_played(results), "player").select(
        "player",
        F.coalesce(games, F.lit(0)).alias("games"),
        is_provisional(games, rule).alias("provisional"),
        k_factor(games, rule).alias("k_factor"),
    )


def attach_ratings(
    matches: DataFrame,
    opening_ratings: DataFrame,
    rule: RatingRule,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `rating_a` and `rating_b`. Missing or null ratings default to the initial rating."""
    rated = join_player_columns(
        matches, opening_ratings.select("player", "rating"), hot=hot
    )
    return rated.withColumns(
        {f"rating_{s}": rating_or_initial(f"rating_{s}", rule) for s in SIDES}
    )


def count_pairings(matches: DataFrame, *by: str) -> DataFrame:
    """Group matches by players and scores, with the row count as `copies`.

    Duplicates must be aggregated before the ratings lookup. They compress so well that Spark's
    size-based skew detection would leave any number of them in a single task.
    """
    pairings = matches.groupBy(*by, "player_a", "player_b", "score_a", "score_b")
    return pairings.agg(F.count("*").alias("copies"))


class PeriodRater:
    """Applies a rating rule to periods, building its expressions once and reusing them.

    A period's matches are passed as `pairings`, the output of `count_pairings`. The ratings of
    `hot` players are broadcast; if `hot` is omitted, they are detected by counting the pairings.

    Args:
        rule: The rating constants.
        by: Low-cardinality columns that split the inputs of `surpluses` and `close` into periods.
    """

    def __init__(self, rule: RatingRule, by: Sequence[str] = ()):
        self._by = by
        ratings = (rating_or_initial(f"rating_{side}", rule) for side in SIDES)
        self._match_terms = {
            "surplus": F.col("copies") * side_a_delta_per_k(*ratings, rule),
            "new_games": F.col("copies")
            * match_games(F.col("score_a"), F.col("score_b")),
        }
        old_rating = F.max("rating")
        new_rating = rating_or_initial(old_rating, rule) + k_factor(
            F.sum("games"), rule
        ) * F.sum("surplus")
        self._closing = [
            F.coalesce(new_rating, old_rating).alias("rating"),
            F.expr("sum(coalesce(games, new_games, 0)) AS games"),
            F.expr("bool_or(listed) AS listed"),
        ]
        self._unused = [] if rule.uses_experience else ["games"]
        side_games = (
            F.lit(0) if self._unused else F.col(f"games_{side}") for side in SIDES
        )
        self._stakes = {
            f"k_{side}": k_factor(games, rule) for side, games in zip(SIDES, side_games)
        }
        self._gains = F.expr("sum(gain) AS gain"), F.expr("sum(new_games) AS new_games")

    def surpluses(
        self,
        pairings: DataFrame,
        opening_ratings: DataFrame,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Return one row per side of each pairing with `surplus`, the rating change per unit of K.

        A self-match is rated once, as side a.
        """
        ratings = opening_ratings.selectExpr(*self._by, "player", "rating")
        rated = join_player_columns(pairings, ratings, self._by, hot)
        return rated.withColumns(self._match_terms).selectExpr(
            *self._by,
            "new_games",
            """stack(2, player_a, player_b, surplus,
                        player_b, player_a, IF(player_a = player_b, 0, -surplus))
               AS (player, opponent, surplus)""",
        )

    def close(
        self,
        pairings: DataFrame,
        opening_ratings: DataFrame,
        experience: DataFrame | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Compute each player's `rating` and `games` at the end of a period.

        Players without matches keep their rating, even if it is null.

        Args:
            pairings: The period's matches.
            opening_ratings: One `rating` per `player`; new players may be absent.
            experience: Prior `games` per `player`, including unrated players. If omitted,
                `opening_ratings` must contain `games`, as the output of this method does.
        """
        keys = *self._by, "player"
        # Union the inputs and aggregate once to avoid outer joins between them.
        combined = union_by_name(
            opening_ratings, self.surpluses(pairings, opening_ratings, hot)
        )
        combined = combined.selectExpr("*", "true AS listed")
        if experience is not None:
            combined = union_by_name(combined, experience)
        return (
            combined.groupBy(*keys).agg(*self._closing).where("listed").drop("listed")
        )

    def advance(
        self, pairings: DataFrame, snapshot: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Like `close`, but for a snapshot that has `rating` and `games` for every participant.

        All three joins use the snapshot's unmodified `player` column as the join key. If it is
        bucketed and sorted by that column, only the period's matches are shuffled and sorted,
        regardless of how many players are inactive.
        """
        opening_ratings = snapshot.where("player IS NOT NULL").select(
            "player", "rating", "games"
        )
        # Joins on the same projection reuse its broadcast and any shuffle exchange.
        rated = join_player_columns(
            pairings, opening_ratings.drop(*self._unused), hot=hot, nulls_match=False
        )
        sides = rated.withColumns(self._match_terms | self._stakes).selectExpr(
            "new_games",
            """stack(2, player_a, k_a * surplus,
                        player_b, IF(player_a = player_b, 0, -k_b * surplus)) AS (player, gain)""",
        )
        gains = sides.groupBy("player").agg(*self._gains).hint("merge")
        aliased = alias_for_side(opening_ratings, "own", "player", "rating", "games")
        return aliased.join(gains, F.expr("player_own = player"), "left").selectExpr(
            "player_own AS player",
            "rating_own + coalesce(gain, 0) AS rating",
            "games_own + coalesce(new_games, 0) AS games",
        )


def with_favourite_perspective(matches: DataFrame) -> DataFrame:
    """Add the higher-rated side's `gap` and `actual` score, using side a if ratings are equal."""
    actual_a = match_score(F.col("score_a"), F.col("score_b"))
    actual = F.when(F.expr("rating_a >= rating_b"), actual_a).otherwise(1 - actual_a)
    return matches.withColumns(
        {"gap": F.expr("abs(rating_a - rating_b)"), "actual": actual}
    )


def match_rating_changes(
    batch: DataFrame,
    results: DataFrame,
    ratings: DataFrame,
    rule: RatingRule = UPDATE_RULE,
) -> DataFrame:
    """Return the rating delta and its components for each side of each match in a batch."""
    hot = hot_players(batch)
    rated = attach_ratings(batch, get_latest_ratings(ratings), rule, hot)
    sides = skew_aware_lookup(
        player_perspective(rated), games_played(results), "player", hot
    )
    scores = F.col("score"), F.col("opponent_score")
    terms = sides.select(
        "row_seq",
        "side",
        "player",
        "opponent",
        "rating",
        "opponent_rating",
        expected_score(F.col("rating"), F.col("opponent_rating"), rule.scale).alias(
            "expected"
        ),
        match_score(*scores).alias("actual"),
        margin_factor(*scores, rule.close_margin).alias("margin"),
        k_factor(F.col("games"), rule).alias("k_factor"),
    )
    delta = rating_delta(terms.actual, terms.expected, terms.k_factor, terms.margin)
    return terms.withColumn("delta", delta)


def rate_pending(
    tournaments: DataFrame,
    entries: DataFrame,
    results: DataFrame,
    ratings: DataFrame,
    version: date | None = None,
    rule: RatingRule = FIXED_K_RULE,
) -> DataFrame:
    """Rate the given stored tournaments as one period, with a fixed K-factor and excluding byes.

    Entrants start from their rating in `version`, which defaults to the latest. Only entrants are
    updated; all other players in the history keep their own latest rating.
    """
    opening_ratings = get_snapshot(ratings, version)
    filter_tasks = (
        partial(rows_of_tournaments, df, tournaments) for df in (results, entries)
    )
    results, entries = run_in_parallel(results.sparkSession, filter_tasks)
    pairings = count_pairings(results)
    sides = PeriodRater(rule).surpluses(pairings, opening_ratings, hot_players(results))
    sides = exclude_byes(sides, "opponent")
    gains = sides.groupBy("player").agg(
        (rule.k_factor * F.sum("surplus")).alias("gain")
    )
    entrants = entries.select("player").distinct()
    new_rating = rating_or_initial("rating", rule) + F.coalesce("gain", F.lit(0.0))
    rated = entrants.join(opening_ratings, "player", "left").join(
        gains, "player", "left"
    )
    unchanged = absent_from(get_latest_ratings(ratings), entrants, "player")
    return rated.select("player", new_rating.alias("rating")).unionByName(unchanged)
