"""Reconcile the stored rating history against the match results it was computed from."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE, RatingRule
from rungboard.functions.dates import date_literal, shift_weeks
from rungboard.functions.rating import k_factor, match_games
from rungboard.ladder.rating import PeriodRater, count_pairings
from rungboard.operators.joins import union_by_name, lookup
from rungboard.operators.salting import salted_lookup
from rungboard.operators.sides import unpivot_sides
from rungboard.sources.scratch import materialize

# Half of the 0.1 precision that leaderboards display.
TOLERANCE = 0.05

_PRIOR_VERSIONS_WINDOW = """OVER (
    PARTITION BY player ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def reconcile_history(
    ratings: DataFrame,
    results: DataFrame,
    ledger: DataFrame,
    backfill_date: date | None,
    rule: RatingRule = UPDATE_RULE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Recompute each version from the previous stored version and compare the ratings.

    No version depends on a recomputed one, so all are checked in a single pass. A lost update or
    manual edit is flagged where it occurred instead of propagating to every later version.

    Returns one row per version and player with a rating or a match in that version: the `opening`
    rating, the number of `matches`, the `recomputed` and `stored` ratings, and an `agrees` flag.

    Args:
        results: Match results. If they include `row_seq`, as from `TableStore.read_numbered`,
            salting also distributes duplicate rows.
        backfill_date: Date of the backfill, if any. The backfill used a fixed K-factor and
            recorded each tournament in the ledger one week after its version.
    """
    versions = _tournament_versions(ledger, ratings, backfill_date)
    rated_results = salted_lookup(
        results, versions, "tournament_id", results.columns, "inner"
    )
    pairings = materialize(count_pairings(rated_results, "version"))
    opening_ratings = materialize(_get_opening_ratings(ratings, pairings, rule.initial))
    sides = PeriodRater(rule, ["version"]).surpluses(pairings, opening_ratings)
    surpluses = sides.groupBy("version", "player").agg(
        F.sum("surplus").alias("surplus")
    )

    in_backfill = F.col("version") <= date_literal(backfill_date)
    effective_k = F.when(in_backfill, rule.k_factor).otherwise(
        k_factor(F.col("games"), rule)
    )
    recomputed = F.col("rating") + effective_k * F.coalesce("surplus", F.lit(0.0))
    within_tolerance = F.coalesce(
        F.abs(F.col("stored") - recomputed) <= tolerance, F.lit(False)
    )
    return lookup(opening_ratings, surpluses, ["version", "player"]).select(
        "version",
        "player",
        F.col("rating").alias("opening"),
        "matches",
        recomputed.alias("recomputed"),
        "stored",
        within_tolerance.alias("agrees"),
    )


def _tournament_versions(
    ledger: DataFrame, ratings: DataFrame, backfill_date: date | None
) -> DataFrame:
    """Return the stored version in which each tournament was first rated."""
    first_run = F.min("computed_on")
    version = F.when(
        first_run <= date_literal(backfill_date), shift_weeks(first_run, -1)
    )
    versions = ledger.groupBy("tournament_id").agg(
        version.otherwise(first_run).alias("version")
    )
    # Safe to broadcast: versions are dates, so their cardinality is low.
    return versions.join(
        F.broadcast(ratings.select("version").distinct()), "version", "left_semi"
    )


def _get_opening_ratings(
    ratings: DataFrame, pairings: DataFrame, initial: float
) -> DataFrame:
    """Return `stored`, `matches`, and the prior `rating` and `games` per version and player."""
    match_counts = unpivot_sides(pairings).select(
        "version",
        "player",
        F.expr("IF(side = 'a' OR player <> opponent, copies, 0) AS matches"),
        (F.col("copies") * match_games(F.col("score"), F.col("opponent_score"))).alias(
            "games"
        ),
    )
    player_versions = (
        union_by_name(ratings, match_counts)
        .groupBy("version", "player")
        .agg(
            F.expr("min_by(rating, row_seq) AS stored"),
            F.expr("count(row_seq) > 0 AS listed"),
            F.expr("coalesce(sum(matches), 0) AS matches"),
            F.expr("sum(games) AS new_games"),
        )
    )
    prior_rating = f"last(IF(listed, coalesce(stored, {initial}D), NULL), true) {_PRIOR_VERSIONS_WINDOW}"
    opening_exprs = (
        f"coalesce({prior_rating}, {initial}D) AS rating",
        f"sum(new_games) {_PRIOR_VERSIONS_WINDOW} AS games",
    )
    return player_versions.selectExpr(
        "version", "player", "stored", "matches", *opening_exprs
    )
