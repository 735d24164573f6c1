"""Fit the rating scale, faction strengths and order-independent ratings to match results."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.config import FIXED_K_RULE, RatingRule
from rungboard.functions.rating import (
    expected_score,
    log_odds_per_point,
    margin_factor,
    match_score,
)
from rungboard.ladder.rating import with_favourite_perspective
from rungboard.operators.arcs import BucketedArcs
from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.operators.sides import filter_contested, unpivot_sides
from rungboard.sources.scratch import ConvergenceError, Scratch, materialize

MAX_PASSES = 500

# Standard deviation, in rating points, of the zero-mean prior on faction bonuses.
FACTION_PRIOR_SPREAD = 100.0

# Up to this many factions, the matrix of pairwise sums is small enough to solve on the driver.
MAX_JOINT_FACTIONS = 300


def _log_loss(log_odds: Column, actual: Column) -> Column:
    """Compute the log loss for non-negative log-odds in a form that cannot overflow."""
    return F.log1p(F.exp(-log_odds)) + (1 - actual) * log_odds


def fit_rating_scale(matches: DataFrame, rule: RatingRule = FIXED_K_RULE) -> DataFrame:
    """Return the scale that minimises log loss on rated matches, its loss and the rule's loss.

    The scale is null if favourites never drop a point or do no better than even, as there is no
    optimum in either case.
    """
    gaps = materialize(with_favourite_perspective(matches).select("gap", "actual"))
    gap, actual = F.col("gap"), F.col("actual")
    slope = _fit_log_odds_per_point(gaps)
    slope_col = F.lit(slope).cast("double")
    return gaps.agg(
        F.count("*").alias("matches"),
        (math.log(10) / slope_col).alias("scale"),
        F.avg(_log_loss(slope_col * gap, actual)).alias("fitted_loss"),
        F.avg(_log_loss(log_odds_per_point(rule.scale) * gap, actual)).alias(
            "current_loss"
        ),
    )


def _fit_log_odds_per_point(gaps: DataFrame) -> float | None:
    """Fit the slope by Newton's method from 0, where the concave gradient prevents overshoot."""
    gap, actual = F.col("gap"), F.col("actual")
    slope = 0.0
    for _ in range(MAX_PASSES):
        upset_prob = 1 / (1 + F.exp(slope * gap))
        gradient, curvature, weighted_upsets = gaps.agg(
            F.sum(gap * (upset_prob - (1 - actual))),
            F.sum(gap * gap * upset_prob * (1 - upset_prob)),
            F.sum(gap * (1 - actual)),
        ).first()
        if slope == 0 and not (weighted_upsets and gradient > 0):
            return None
        step = gradient / curvature
        slope += step
        # Convergence is quadratic, so the remaining error is about the square of this tolerance.
        if abs(step) <= 1e-6 * slope:
            return slope
    raise ConvergenceError("rating scale")


def fit_order_independent_ratings(
    results: DataFrame, rule: RatingRule = FIXED_K_RULE, tolerance: float = 0.04
) -> DataFrame:
    """Solve for the fixed point of the rating update over all distinct contested matches.

    Each player's equation, rating = initial + gains, holds to within `tolerance` points.
    """
    scores = F.col("score"), F.col("opponent_score")
    stake = rule.k_factor * margin_factor(*scores, rule.close_margin)
    pairs = (
        unpivot_sides(filter_contested(results).distinct())
        .where("player < opponent")
        .groupBy(F.col("player").alias("player_a"), F.col("opponent").alias("player_b"))
        .agg(
            F.count("*").alias("matches"),
            F.sum(stake).alias("stake"),
            F.sum(stake * match_score(*scores)).alias("earned"),
        )
    )
    with Scratch(results.sparkSession) as scratch:
        matchups = scratch.keep(pairs).withColumn("lead", F.lit(0.0))
        solution = solve_bonuses(matchups, rule.scale, tolerance)
    return solution.select(
        "player", (rule.initial + F.col("bonus")).alias("rating"), "matches"
    )


def solve_bonuses(matchups: DataFrame, scale: float, tolerance: float) -> DataFrame:
    """Solve for each competitor's `bonus`, equal to its earned points minus its expected points.

    In each row, `player_a` won `earned` of `stake` points against `player_b` over `matches`
    matches. Its expected score depends on `lead` plus the difference between their bonuses.

    Each iteration takes a diagonal Newton step, scaled by a shared Barzilai-Borwein step size
    computed from metrics observed during the write. This keeps the iteration count low even when
    two competitors mostly play each other.
    """
    sides = unpivot_sides(matchups)
    # Each arc stores its destination's values, so an iteration only has to propagate the bonuses.
    dst_exprs = (
        "IF(side = 'b', lead, -lead) lead",
        "IF(side = 'b', earned, stake - earned) earned",
    )
    expected = expected_score(F.expr("lead + bonus"), F.col("opposed"), scale)
    agg_exprs = (
        F.expr("sum(earned - stake * chance) AS surplus"),
        F.expr(
            f"1 + {log_odds_per_point(scale)}D * sum(stake * chance * (1 - chance)) stiffness"
        ),
    )
    with Scratch(matchups.sparkSession) as scratch:
        arcs = BucketedArcs(
            sides.selectExpr("player", "opponent", "stake", *dst_exprs), scratch
        )
        iterations = scratch.iterate(
            worst="coalesce(max(abs(pull)), 0)",
            along="sum(moved * (pull_before - pull))",
            eased="sum(pow(pull_before - pull, 2) / stiffness)",
        )
        players = scratch.keep(
            sides.groupBy("player").agg(F.sum("matches").alias("matches"))
        )
        estimate = players.selectExpr(
            "*", "0D AS bonus", "0D AS moved", "0D AS pull_before"
        )
        for _ in range(MAX_PASSES):
            messages = arcs.leaving(estimate.selectExpr("player", "bonus AS opposed"))
            messages = messages.drop("player").withColumnRenamed("opponent", "player")
            bonuses = estimate.select("player", "bonus")
            joined = skew_aware_lookup(
                messages, bonuses, "player", arcs.hubs, nulls_match=False
            )
            totals = (
                joined.withColumn("chance", expected).groupBy("player").agg(*agg_exprs)
            )
            residuals = totals.join(estimate, "player").withColumn(
                "pull", F.expr("surplus - bonus")
            )
            state, metrics = iterations.advance(residuals.drop("surplus"), arcs.buckets)
            if metrics["worst"] <= tolerance:
                solution = state.select("player", "bonus", "matches")
                return materialize(solution, matchups.sparkSession)
            step_size = (
                metrics["along"] / metrics["eased"] if metrics["along"] > 0 else 1.0
            )
            # Clip the step to half the scale, beyond which the linear approximation is unreliable.
            step = f"greatest(least({step_size}D * pull / stiffness, {scale / 2}D), {-scale / 2}D)"
            estimate = state.selectExpr(
                "player",
                "matches",
                f"bonus + {step} bonus",
                f"{step} moved",
                "pull pull_before",
            )
    raise ConvergenceError("bonuses")


def fit_faction_strength(
    matches: DataFrame, rule: RatingRule = FIXED_K_RULE
) -> DataFrame:
    """Estimate faction strengths, controlling for both ratings and the opposing faction.

    Strength is a new player's effective rating with the faction: the initial rating plus a bonus.
    The bonuses minimise the matches' log loss, regularised by a zero-mean normal prior.
    """
    stake = FACTION_PRIOR_SPREAD**2 * log_odds_per_point(rule.scale)
    matchups = matches.dropna(subset=["faction_a", "faction_b"]).select(
        F.col("faction_a").alias("player_a"),
        F.col("faction_b").alias("player_b"),
        F.expr("rating_a - rating_b AS lead"),
        (stake * match_score(F.col("score_a"), F.col("score_b"))).alias("earned"),
    )
    with Scratch(matches.sparkSession) as scratch:
        matchups = scratch.keep(matchups).withColumns(
            {"stake": F.lit(stake), "matches": F.lit(1)}
        )
        counts = (
            unpivot_sides(matchups)
            .groupBy("player")
            .agg(F.sum("matches").alias("matches"))
        )
        factions = materialize(counts)
        names = sorted(row.player for row in factions.take(MAX_JOINT_FACTIONS + 1))
        if 0 < len(names) <= MAX_JOINT_FACTIONS:
            index_columns = {
                col: _category_index(names, col) for col in ("player_a", "player_b")
            }
            indexed = scratch.keep(matchups.withColumns(index_columns))
            bonuses = _solve_jointly(indexed, len(names), rule.scale, tolerance=1e-6)
            solution = factions.withColumn(
                "bonus", F.lit(bonuses)[_category_index(names, "player")]
            )
        else:
            solution = solve_bonuses(matchups, rule.scale, tolerance=1e-6)
    return solution.select(
        F.col("player").alias("faction"),
        F.col("matches").alias("sides"),
        (rule.initial + F.col("bonus")).alias("strength"),
    )


def _category_index(categories: list[str], column: str) -> Column:
    return F.array_position(F.lit(categories), F.col(column)).cast("int") - 1


def _solve_jointly(
    matchups: DataFrame, size: int, scale: float, tolerance: float
) -> list[float]:
    """Solve for the bonuses of a few zero-indexed competitors using full Newton steps.

    Unlike the diagonal steps in `solve_bonuses`, these do not need more iterations as the data
    outweighs the prior.
    """
    bonuses = np.zeros(size)
    residual, hessian = _pull_and_stiffness(matchups, bonuses, scale)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        step = np.linalg.solve(hessian, residual)
        max_step = np.abs(step).max()
        if max_step <= tolerance:
            return (bonuses + step).tolist()
        candidate = bonuses + step * step_size * min(1.0, scale / 2 / max_step)
        new_residual, new_hessian = _pull_and_stiffness(matchups, candidate, scale)
        if np.linalg.norm(np.linalg.solve(hessian, new_residual)) < np.linalg.norm(
            step
        ):
            bonuses = candidate
            residual = new_residual
            hessian = new_hessian
            step_size = 1.0
        else:
            step_size /= 2
    raise ConvergenceError("bonuses")


def _pull_and_stiffness(
    matchups: DataFrame, bonuses: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each competitor's residual (the negative gradient) and the Hessian at `bonuses`."""
    bonus_a, bonus_b = (
        F.lit(bonuses.tolist())[F.col(col)] for col in ("player_a", "player_b")
    )
    expected = expected_score(F.col("lead") + bonus_a, bonus_b, scale)
    pairs = (
        matchups.withColumn("chance", expected)
        .groupBy("player_a", "player_b")
        .agg(
            F.expr("sum(earned - stake * chance)"),
            F.expr("sum(stake * chance * (1 - chance))"),
        )
    )
    surplus, variance = np.zeros((2, len(bonuses), len(bonuses)))
    for a, b, pair_surplus, pair_variance in pairs.fillna(0).collect():
        surplus[a, b], variance[a, b] = pair_surplus, pair_variance
    coupling = log_odds_per_point(scale) * (variance + variance.T)
    return (surplus - surplus.T).sum(1) - bonuses, np.diag(
        1 + coupling.sum(1)
    ) - coupling
