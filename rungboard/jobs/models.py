"""Jobs that train models and commit each one with its evaluation metrics."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.functions.dates import date_literal
from rungboard.learning.classifier import load_model, stage_model
from rungboard.learning.clusters import (
    compute_cluster_centroids,
    cluster_stores,
    compute_centroid_distances,
)
from rungboard.learning.lapse import LAPSE_MODEL, attendance_as_of, build_lapse_examples
from rungboard.learning.outcomes import (
    FORECAST_MODEL,
    FULL_OUTCOME_MODEL,
    OUTCOME_MODELS,
    PROBABILITY_COLUMNS,
    forecast_metrics,
    expand_probabilities,
    with_target,
)
from rungboard.operators.joins import union_by_name
from rungboard.operators.sides import mirror_matches
from rungboard.session import run_in_parallel
from rungboard.sources.schemas import RESULT_COLUMNS
from rungboard.sources.scratch import Scratch, materialize
from rungboard.sources.store import TableStore

log = logging.getLogger(__name__)


def run_outcome_classifier(split_df: DataFrame, out: TableStore) -> None:
    """Fit the outcome classifier on the train split and commit it with `predictions` for all rows.

    Log loss and accuracy on the test split are logged and saved in the commit note `test_quality`.
    """
    df = split_df.drop("fold")
    with Scratch(out.spark) as scratch:
        cells = scratch.keep(FULL_OUTCOME_MODEL.cells(df.where("split = 'train'")))
        model = FULL_OUTCOME_MODEL.fit(cells)
    scored = expand_probabilities(model.transform(df))
    predictions, notes = run_in_parallel(
        out.spark,
        [lambda: out.stage("predictions", scored), lambda: stage_model(out, model)],
    )
    metrics = (
        out.scan(predictions).where("split = 'test'").agg(*forecast_metrics()).first()
    )
    log.info("test log loss %s, accuracy %s", *metrics)
    out.commit(
        {"predictions": predictions}, notes={**notes, "test_quality": metrics.asDict()}
    )


def run_cross_validation(
    train: DataFrame, num_folds: int, out: TableStore
) -> DataFrame:
    """Cross-validate each outcome model and commit the best, refitted on the full training set.

    Returns per-fold metrics, computed from the rows saved in `held_out_predictions`.
    """
    with Scratch(out.spark) as scratch:
        cells = scratch.keep(FULL_OUTCOME_MODEL.cells(train, "fold"))
        predictions = out.stage(
            "held_out_predictions", _predict_out_of_fold(train, cells, num_folds)
        )
        by_fold = out.scan(predictions).groupBy("model", "fold")
        by_fold = by_fold.agg(F.count("*").alias("held_out"), *forecast_metrics())
        metrics = out.stage("fold_quality", by_fold)
        losses = dict(out.scan(metrics).groupBy("model").avg("log_loss").collect())
        best_model_name = min(OUTCOME_MODELS, key=lambda name: losses.get(name, 0))
        notes = stage_model(out, OUTCOME_MODELS[best_model_name].fit(cells))
    out.commit(
        replace={"held_out_predictions": predictions, "fold_quality": metrics},
        notes={**notes, "best_model": best_model_name},
    )
    return out.read("fold_quality").withColumn(
        "is_best", F.col("model") == best_model_name
    )


def _predict_out_of_fold(
    train: DataFrame, cells: DataFrame, num_folds: int
) -> DataFrame:
    """Return one out-of-fold prediction per training row and model.

    All models score a fold in a single scan.
    """
    spark = train.sparkSession
    map_entries = ", ".join(f"'{name}', _by_{name}" for name in OUTCOME_MODELS)
    unpivot_expr = f"explode(map({map_entries})) AS (model, probabilities)"

    def predict_fold(fold: int) -> DataFrame:
        held_out = train.where(f"fold = {fold}")
        train_cells = cells.where(f"fold <> {fold}")
        fit_tasks = (
            partial(model.fit, train_cells) for model in OUTCOME_MODELS.values()
        )
        for name, fitted in zip(OUTCOME_MODELS, run_in_parallel(spark, fit_tasks)):
            held_out = fitted.transform(held_out).withColumnRenamed(
                "probabilities", f"_by_{name}"
            )
        return held_out.selectExpr("*", unpivot_expr).select(
            "model", *train.columns, "probabilities"
        )

    predict_tasks = (partial(predict_fold, fold) for fold in range(num_folds))
    return expand_probabilities(union_by_name(*run_in_parallel(spark, predict_tasks)))


def run_match_forecast(
    matches: DataFrame, cutoff_date: date, out: TableStore
) -> DataFrame:
    """Train on matches before `cutoff_date`, commit the model, and forecast those on or after it.

    The training data is augmented with side-swapped matches to avoid bias towards either side.
    """
    input_columns = [
        *RESULT_COLUMNS,
        "rating_a",
        "rating_b",
        *FORECAST_MODEL.categories,
        "event_date",
    ]
    matches = materialize(matches.select(input_columns))
    is_before_cutoff = F.col("event_date") < date_literal(cutoff_date)
    with Scratch(out.spark) as scratch:
        train = with_target(mirror_matches(matches.where(is_before_cutoff)))
        model = FORECAST_MODEL.fit(scratch.keep(FORECAST_MODEL.cells(train)))
    out.commit(notes=stage_model(out, model))
    forecasts = expand_probabilities(model.transform(matches.where(~is_before_cutoff)))
    return with_target(forecasts).select(
        *RESULT_COLUMNS, "target", *PROBABILITY_COLUMNS
    )


def run_lapse_model(
    entries: DataFrame, out: TableStore, num_folds: int = 4
) -> DataFrame:
    """Train and commit the lapse (churn) model; return out-of-fold `p_lapse` for past players.

    Each player is scored by a model trained on the other folds, to avoid label leakage.
    """
    fold = F.pmod(F.xxhash64("player"), F.lit(num_folds))
    examples = materialize(build_lapse_examples(entries).withColumn("fold", fold))
    with Scratch(out.spark) as scratch:
        cells = scratch.keep(LAPSE_MODEL.cells(examples, "fold"))
        scored, notes = run_in_parallel(
            out.spark,
            [
                lambda: LAPSE_MODEL.score_held_out(examples, cells, num_folds),
                lambda: stage_model(out, LAPSE_MODEL.fit(cells)),
            ],
        )
    out.commit(notes=notes)
    return scored.selectExpr(
        "player", "tournaments", "idle_days", "lapsed", "probabilities[1] AS p_lapse"
    )


def score_lapse_risk(entries: DataFrame, model_store: TableStore) -> DataFrame:
    """Predict each player's probability of not returning within the idle limit, using a saved model."""
    scored = load_model(model_store).transform(attendance_as_of(entries))
    return scored.selectExpr(
        "player", "tournaments", "idle_days", "probabilities[1] AS p_lapse"
    )


def run_store_clusters(
    faction_shares: DataFrame, out: TableStore, num_clusters: int = 5
) -> DataFrame:
    """Cluster stores by faction share, overwrite `cluster_mixes`, and return centroid distances."""
    clustered = cluster_stores(faction_shares, num_clusters)
    return compute_centroid_distances(
        clustered, out.publish("cluster_mixes", compute_cluster_centroids(clustered))
    )
