"""Elo rating expressions. A match changes a player's rating by K * margin * (actual - expected)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rungboard.config import RatingRule

OUTCOMES = ("win", "draw", "lose")


def expected_score(
    rating: Column, opponent_rating: Column, scale: Column | float
) -> Column:
    """Compute the Elo expected score. Extreme rating differences saturate at 0 or 1, never NaN."""
    return 1 / (1 + F.pow(10.0, (opponent_rating - rating) / scale))


def log_odds_per_point(scale: float) -> float:
    """Return the change in natural log-odds per rating point."""
    return math.log(10) / scale


def match_score(games_for: Column, games_against: Column) -> Column:
    """Return 1 for a win, 0.5 for a draw and 0 for a loss."""
    return _map_outcome(games_for, games_against, 1.0, 0.5, 0.0)


def outcome_label(games_for: Column, games_against: Column) -> Column:
    """Label a match outcome as 'win', 'draw' or 'lose'."""
    return _map_outcome(games_for, games_against, *OUTCOMES)


def _map_outcome(games_for: Column, games_against: Column, win, draw, lose) -> Column:
    return (
        F.when(games_for > games_against, win)
        .when(games_for == games_against, draw)
        .when(games_for < games_against, lose)
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions counting `wins`, `draws` and `losses` over player-match rows."""
    return [
        F.expr("count_if(score > opponent_score) AS wins"),
        F.expr("count_if(score = opponent_score) AS draws"),
        F.expr("count_if(score < opponent_score) AS losses"),
    ]


def margin_factor(
    games_for: Column, games_against: Column, close_margin: Column | float
) -> Column:
    """Return `close_margin` for close results such as 2-1, otherwise 1 (including 1-0 and 2-0)."""
    is_one_game_margin = F.abs(games_for.cast("long") - games_against) == 1
    both_scored = F.least(games_for, games_against) > 0
    return F.when(is_one_game_margin & both_scored, close_margin).otherwise(1.0)


def match_games(games_for: Column, games_against: Column) -> Column:
    """Count the games that a match adds to each player's experience. A 0-0 match counts as 1."""
    total_games = games_for.cast("long") + games_against
    return F.when(total_games == 0, 1).otherwise(total_games)


def is_provisional(prior_games: Column, rule: RatingRule) -> Column:
    """Check whether a player has fewer than `rule.seasoned_games` games, treating null as 0."""
    return F.coalesce(prior_games, F.lit(0)) < rule.seasoned_games


def k_factor(prior_games: Column, rule: RatingRule) -> Column:
    """Return the K-factor for a player with the given number of prior games."""
    return F.when(is_provisional(prior_games, rule), rule.k_factor).otherwise(
        rule.seasoned_k_factor
    )


def rating_delta(
    actual: Column, expected: Column, k: Column | float, margin: Column
) -> Column:
    """Compute a player's rating change for a single match."""
    return (actual - expected) * k * margin


def side_a_delta_per_k(rating_a: Column, rating_b: Column, rule: RatingRule) -> Column:
    """Compute side A's rating change per unit of K. Negate it to get side B's."""
    score_a = F.col("score_a")
    score_b = F.col("score_b")
    residual = match_score(score_a, score_b) - expected_score(
        rating_a, rating_b, rule.scale
    )
    return residual * margin_factor(score_a, score_b, rule.close_margin)


def rating_or_initial(rating: Column | str, rule: RatingRule) -> Column:
    """Return a player's rating, defaulting to the initial rating if it is missing or null."""
    return F.coalesce(rating, F.lit(float(rule.initial)))
