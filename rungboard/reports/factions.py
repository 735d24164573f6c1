"""Faction usage and performance reports for league matches."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE, RatingRule
from rungboard.functions.dates import week_start
from rungboard.functions.rating import expected_score, match_score, outcome_counts
from rungboard.ladder.records import attach_store
from rungboard.operators.grid import share_within_group
from rungboard.operators.hot_keys import HotKeys
from rungboard.operators.joins import lookup
from rungboard.operators.salting import salted_lookup
from rungboard.operators.sides import filter_contested, exclude_byes, unpivot_sides
from rungboard.sources.scratch import materialize

# Minimum number of tournaments for a meaningful confidence interval on a score rate.
MIN_TOURNAMENTS = 30


def faction_share_by_store(matches: DataFrame) -> DataFrame:
    """Compute each faction's share of match sides per store, including zero shares."""
    return share_within_group(unpivot_sides(matches), "store", "faction").drop("n")


def faction_share_by_city(
    matches: DataFrame, stores: DataFrame, hot_stores: HotKeys | None = None
) -> DataFrame:
    """Compute faction shares per city. Stores missing from the directory fall under a null city."""
    sides = unpivot_sides(attach_store(matches, stores, hot_stores))
    return share_within_group(sides, "city", "faction").drop("n")


def faction_share_by_week(matches: DataFrame) -> DataFrame:
    """Compute each known faction's weekly share of non-bye sides and its previous week's share."""
    sides = exclude_byes(unpivot_sides(matches)).dropna(
        subset=["event_date", "faction"]
    )
    shares = share_within_group(
        sides.withColumn("week", week_start("event_date")), "week", "faction"
    )
    previous_share = F.lag("pct").over(Window.partitionBy("faction").orderBy("week"))
    return shares.withColumnRenamed("n", "sides").withColumn(
        "previous_pct", previous_share
    )


def faction_matchups(matches: DataFrame) -> DataFrame:
    """Compute wins, draws, losses and score rate for each faction pairing in contested matches."""
    sides = unpivot_sides(
        filter_contested(matches).dropna(subset=["faction_a", "faction_b"])
    )
    outcomes = sides.groupBy("faction", "opponent_faction").agg(*outcome_counts())
    return outcomes.withColumn(
        "score_rate", F.expr("(wins + draws / 2) / (wins + draws + losses)")
    )


def best_faction_by_store(matches: DataFrame) -> DataFrame:
    """Rank factions by expected score against each store's faction distribution.

    Unknown matchups default to 0.5, so only the known deviations from 0.5 need to be summed.
    """
    side_cols = [
        f"{prefix}_{side}" for prefix in ("player", "score", "faction") for side in "ab"
    ]
    matches = materialize(matches.select("store", *side_cols))
    shares = faction_share_by_store(matches).dropna()
    opponent_shares = shares.where("pct > 0").withColumnRenamed(
        "faction", "opponent_faction"
    )
    advantages = (
        salted_lookup(
            opponent_shares,
            faction_matchups(matches),
            "opponent_faction",
            "store",
            "inner",
        )
        .groupBy("store", "faction")
        .agg(F.expr("sum(pct * (score_rate - 0.5)) AS edge"))
    )
    expected = lookup(shares, advantages, ["store", "faction"]).selectExpr(
        "store", "faction", "0.5 + coalesce(edge, 0) AS expected_score"
    )
    # Each store has one row per faction, so window partitions stay small at any match volume.
    rank_window = Window.partitionBy("store").orderBy(
        F.round("expected_score", 9).desc()
    )
    return expected.withColumn("rank", F.rank().over(rank_window))


def faction_performance(
    matches: DataFrame, rule: RatingRule = UPDATE_RULE
) -> DataFrame:
    """Compare each faction's mean actual score with the score expected from player ratings."""
    expected = expected_score(F.col("rating"), F.col("opponent_rating"), rule.scale)
    return (
        unpivot_sides(matches)
        .where("faction IS NOT NULL")
        .groupBy("faction")
        .agg(
            F.count("*").alias("sides"),
            F.avg("rating").alias("mean_rating"),
            F.avg(match_score(F.col("score"), F.col("opponent_score"))).alias(
                "mean_actual"
            ),
            F.avg(expected).alias("mean_expected"),
        )
    )


def faction_score_intervals(matches: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each faction's score rate with a confidence interval clustered by tournament.

    The bounds use the cluster-robust standard error of a ratio. A tournament-level bootstrap
    converges to the same value, but this needs only one aggregation and is deterministic.
    The interval is symmetric, so it may extend below 0 or above 1 for extreme rates.
    """
    sides = unpivot_sides(filter_contested(matches)).dropna(
        subset=["faction", "tournament_id"]
    )
    actual_score = match_score(F.col("score"), F.col("opponent_score"))
    tournament_totals = sides.groupBy("faction", "tournament_id").agg(
        F.count("*").alias("n"), F.sum(actual_score).alias("earned")
    )
    # The residuals (earned - rate * n) sum to zero, so the covariances give their sum of squares.
    faction_stats = tournament_totals.groupBy("faction").agg(
        F.sum("n").alias("sides"),
        F.count("*").alias("tournaments"),
        F.expr("sum(earned) / sum(n) AS score_rate"),
        F.var_pop("earned").alias("var_earned"),
        F.covar_pop("earned", "n").alias("covar"),
        F.var_pop("n").alias("var_n"),
    )
    variance = (
        "greatest(var_earned - 2 * score_rate * covar + pow(score_rate, 2) * var_n, 0)"
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    margin = z * F.expr(f"sqrt(tournaments * {variance}) / sides")
    has_min_tournaments = F.col("tournaments") >= MIN_TOURNAMENTS
    rate = F.col("score_rate")
    return faction_stats.select(
        "faction",
        "sides",
        "tournaments",
        "score_rate",
        F.when(has_min_tournaments, rate - margin).alias("low"),
        F.when(has_min_tournaments, rate + margin).alias("high"),
    )
