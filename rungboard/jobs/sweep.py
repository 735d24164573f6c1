"""Parameter sweep for backtesting rating rules."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.config import RatingRule
from rungboard.functions.rating import expected_score, margin_factor, match_score
from rungboard.jobs.replay import stage_weekly_snapshots
from rungboard.ladder.rating import count_pairings
from rungboard.operators.hot_keys import HotKeys
from rungboard.operators.sides import join_player_columns, is_contested
from rungboard.sources.store import TableStore

CANDIDATE_RULES = tuple(
    RatingRule(k_factor=k, scale=scale, close_margin=margin).with_fixed_k()
    for k, scale, margin in product((20, 40, 60), (400.0, 1135.77), (0.75, 1.0))
)


def sweep_rules(
    matches: DataFrame,
    staging_store: TableStore,
    rules: Sequence[RatingRule] = CANDIDATE_RULES,
) -> DataFrame:
    """Return the mean squared error of each rule's forecasts, based on start-of-week ratings.

    All matches update ratings, but byes and self-matches are excluded from the metric. The rules
    share one replay: each player's `totals` array holds one rating per rule, so adding a rule needs
    no extra join. Each week also adds a row with a null player, whose `totals` array holds that
    week's sum of squared errors per rule.
    """
    if any(rule.uses_experience for rule in rules):
        raise ValueError("the sweep compares rules with a fixed K")
    exploded_rules = F.posexplode(F.array(*map(_rule_to_struct, rules))).alias(
        "index", "rule"
    )
    scores = F.col("score_a"), F.col("score_b")
    ratings = F.expr("totals_a[index]"), F.expr("totals_b[index]")
    margin = margin_factor(*scores, F.col("rule.close_margin"))
    terms = {
        "error": match_score(*scores) - expected_score(*ratings, F.col("rule.scale")),
        "stake": F.expr("copies * rule.k_factor") * margin,
        "scored": F.when(is_contested(), F.col("copies")).otherwise(0),
    }
    deltas_sql = """stack(3,
        player_a, stake * error, 0L,
        player_b, IF(player_a = player_b, 0, -stake * error), 0L,
        NULL, scored * error * error, scored) AS (player, total, scored)"""
    sums_sql = ", ".join(
        f"sum(IF(index = {index}, total, 0))" for index in range(len(rules))
    )
    agg_exprs = F.expr(f"array({sums_sql}) AS gains"), F.expr(
        "sum(IF(index = 0, scored, 0)) AS counted"
    )
    updated_totals_sql = ", ".join(
        f"totals[{index}] + gains[{index}]" for index in range(len(rules))
    )
    closing_totals_sql = f"nvl2(totals, nvl2(gains, array({updated_totals_sql}), totals), gains) AS totals"

    def build_initial_snapshot(players: DataFrame) -> DataFrame:
        initial = F.lit([float(rule.initial) for rule in rules])
        return players.withColumns({"totals": initial, "scored": F.expr("0L")})

    def advance_week(
        pairings: DataFrame, opening: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        rated = join_player_columns(
            pairings, opening.drop("scored"), hot=hot_keys, nulls_match=False
        )
        deltas = (
            rated.select("*", exploded_rules)
            .withColumns(terms)
            .selectExpr("index", deltas_sql)
        )
        joined = opening.join(
            deltas.groupBy("player").agg(*agg_exprs), "player", "full"
        )
        return joined.selectExpr(
            "player", closing_totals_sql, "coalesce(scored, counted) AS scored"
        )

    closing = stage_weekly_snapshots(
        count_pairings(matches, "week"),
        build_initial_snapshot,
        advance_week,
        staging_store,
        tuple(rules),
    ).closing
    squared_error_sums = F.array(
        *(F.sum(F.col("totals")[index]) for index in range(len(rules)))
    )
    errors = closing.where("player IS NULL")
    errors = errors.agg(squared_error_sums.alias("totals"), F.sum("scored").alias("n"))
    return errors.select("*", exploded_rules).selectExpr(
        "rule.*",
        "coalesce(n, 0) AS matches",
        "try_divide(totals[index], n) AS mean_squared_error",
    )


def _rule_to_struct(rule: RatingRule) -> Column:
    fields = f"{rule.k_factor} AS k_factor, {rule.scale}D AS scale"
    return F.expr(f"struct({fields}, {rule.close_margin}D AS close_margin)")
