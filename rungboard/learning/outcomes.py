"""Classifiers that predict whether a side wins, draws or loses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE
from rungboard.functions.rating import OUTCOMES, outcome_label
from rungboard.learning.classifier import Classifier


def _strength_sql(points_sql: str) -> str:
    """Build SQL that scales 200 rating points to about one unit, saturating to limit outliers."""
    return f"4 * tanh(({points_sql}) / 800)"


_OWN_STRENGTH = {"strength": _strength_sql(f"rating - {UPDATE_RULE.initial}")}

# Models that predict a side's outcome from its own features, simplest first.
OUTCOME_MODELS = {
    "shares": Classifier("target", OUTCOMES, {}),
    "rating": Classifier("target", OUTCOMES, _OWN_STRENGTH),
    "rating_faction": Classifier("target", OUTCOMES, _OWN_STRENGTH, ("faction",)),
}
FULL_OUTCOME_MODEL = OUTCOME_MODELS["rating_faction"]

# Predicts side a's outcome from both sides' features.
FORECAST_MODEL = Classifier(
    "target",
    OUTCOMES,
    {"lead": _strength_sql("rating_a - rating_b")},
    ("faction_a", "faction_b"),
)

PROBABILITY_COLUMNS = [f"p_{outcome}" for outcome in OUTCOMES]


def with_target(matches: DataFrame) -> DataFrame:
    """Label matches with side a's outcome."""
    return matches.withColumn(
        "target", outcome_label(F.col("score_a"), F.col("score_b"))
    )


def expand_probabilities(predictions: DataFrame) -> DataFrame:
    """Replace `probabilities` with a column per outcome and add the most likely as `predicted`."""
    probs = F.col("probabilities")
    prob_columns = {
        name: probs[index] for index, name in enumerate(PROBABILITY_COLUMNS)
    }
    argmax_position = F.array_position(probs, F.array_max(probs)).cast("int")
    predicted = F.element_at(F.lit(list(OUTCOMES)), argmax_position)
    return predictions.withColumns({**prob_columns, "predicted": predicted}).drop(
        "probabilities"
    )


def forecast_metrics() -> list[Column]:
    """Return `log_loss` and `accuracy` aggregates for labelled rows with expanded probabilities."""
    target_prob = F.coalesce(
        *(
            F.when(F.col("target") == outcome, F.col(f"p_{outcome}"))
            for outcome in OUTCOMES
        )
    )
    return [
        F.avg(-F.log(target_prob)).alias("log_loss"),
        F.expr("avg(int(predicted = target)) AS accuracy"),
    ]
