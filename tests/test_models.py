"""Tests for model training and evaluation on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rungboard.jobs import models, training
from rungboard.learning.classifier import Classifier, load_model
from rungboard.learning.outcomes import PROBABILITY_COLUMNS, expand_probabilities
from rungboard.plans import learning
from rungboard.sources.scratch import Iterate
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from tests.support import assert_same_rows, connect_duckdb, create_df


@pytest.fixture(scope="module")
def split(spark, medium_folder):
    return learning.split_training_rows(spark, medium_folder)


def log_loss(predictions: pd.DataFrame) -> float:
    probabilities = predictions[PROBABILITY_COLUMNS].to_numpy()
    assert (probabilities > 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-9
    )
    label_indices = [
        PROBABILITY_COLUMNS.index(f"p_{target}") for target in predictions.target
    ]
    return -np.log(probabilities[np.arange(len(predictions)), label_indices]).mean()


def baseline_log_loss(train_labels: pd.Series, test_labels: pd.Series) -> float:
    return -np.log(test_labels.map(train_labels.value_counts(normalize=True))).mean()


def test_categories_support_special_characters(spark):
    categories = ["it's", "back\\slash", "${env:HOME}", "__THIS__", "Ñandú\n😀", ""]
    samples = [(category, index % 2 == 0) for index, category in enumerate(categories)]
    df = create_df(spark, "deck string, won boolean", samples * 300)
    classifier = Classifier("won", (False, True), {}, ("deck",))
    scored_df = classifier.fit(classifier.cells(df)).transform(df.distinct())
    assert all(row.probabilities[row.won] > 0.85 for row in scored_df.collect())


def test_high_cardinality_feature_gets_coefficient_per_category(spark):
    df = spark.range(60_000).selectExpr("string(id % 300) AS deck", "id % 2 = 0 AS won")
    classifier = Classifier("won", (False, True), {}, ("deck",))
    predictions = (
        classifier.fit(classifier.cells(df)).transform(df.distinct()).collect()
    )
    assert len(predictions) == 300 and all(
        row.probabilities[row.won] > 0.8 for row in predictions
    )


def test_classifier_works_after_iteration_in_same_session(spark):
    df = spark.range(99).selectExpr("*", "id > 49 AS won")
    Iterate(spark, rows="count(*)").advance(df)
    classifier = Classifier("won", (False, True), {"x": "double(id)"})
    scored_df = classifier.fit(classifier.cells(df)).transform(df)
    assert scored_df.where("id = 98").first().probabilities[1] > 0.9


def test_held_out_scoring_has_no_label_leakage(spark):
    df = create_df(spark, "fold int, won boolean", [(0, True), (1, False)] * 50)
    classifier = Classifier("won", (False, True), {})
    scored_df = classifier.score_held_out(
        df.distinct(), classifier.cells(df, "fold"), folds=2
    )
    assert [0 < row.probabilities[row.won] < 0.01 for row in scored_df.collect()] == [
        True,
        True,
    ]


def test_classifier_beats_class_prior_baseline_and_ignores_test_labels(
    spark, split, tmp_path
):
    models.run_outcome_classifier(split, TableStore(spark, tmp_path))
    store = TableStore(spark, tmp_path)
    scored_pdf = store.read("predictions").toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(scored_pdf) == split.count()
    assert log_loss(test_pdf) < 0.98 * baseline_log_loss(
        train_pdf.target, test_pdf.target
    )
    assert (
        scored_pdf[PROBABILITY_COLUMNS].idxmax(axis=1) == "p_" + scored_pdf.predicted
    ).all()
    metrics = {
        "log_loss": log_loss(test_pdf),
        "accuracy": (test_pdf.predicted == test_pdf.target).mean(),
    }
    assert store.notes["test_quality"] == pytest.approx(metrics)

    edge_cases = [
        (None, None),
        (1e12, "never seen"),
        (-1e12, "it's"),
        (1500.0, scored_pdf.faction.mode()[0]),
    ]
    edge_cases_df = create_df(
        spark, "rating double, faction string", edge_cases
    ).withColumn("target", F.lit("win"))
    before_df = expand_probabilities(load_model(store).transform(edge_cases_df))
    assert np.isfinite(log_loss(before_df.toPandas()))
    relabelled_df = split.withColumn(
        "target", F.expr("IF(split = 'test', 'draw', target)")
    )
    models.run_outcome_classifier(relabelled_df, store)
    assert_same_rows(
        expand_probabilities(load_model(store).transform(edge_cases_df)),
        before_df,
        1e-6,
    )


def test_cross_validation_metrics_match_held_out_predictions(spark, split):
    store = TableStore(spark)
    train_df = split.where("split = 'train'")
    metrics_pdf = models.run_cross_validation(
        train_df, training.DEFAULT_SPLIT.folds, store
    ).toPandas()
    scored_pdf = store.read("held_out_predictions").toPandas()
    train_pdf = train_df.toPandas()
    assert len(metrics_pdf) == 15
    for row in metrics_pdf.itertuples():
        fold_pdf = scored_pdf[
            (scored_pdf.model == row.model) & (scored_pdf.fold == row.fold)
        ]
        assert row.held_out == len(fold_pdf) == (train_pdf.fold == row.fold).sum()
        assert row.log_loss == pytest.approx(log_loss(fold_pdf))
        assert row.accuracy == pytest.approx(
            (fold_pdf.predicted == fold_pdf.target).mean()
        )
        if row.model == "shares":
            train_labels = train_pdf.target[train_pdf.fold != row.fold]
            assert row.log_loss == pytest.approx(
                baseline_log_loss(train_labels, fold_pdf.target), 1e-8
            )
    mean_losses = metrics_pdf.groupby("model").log_loss.mean()
    assert (
        set(metrics_pdf.model[metrics_pdf.is_best])
        == {mean_losses.idxmin()}
        == {store.notes["best_model"]}
    )
    assert mean_losses.min() < 0.98 * mean_losses["shares"]
    test_pdf = expand_probabilities(
        load_model(store).transform(split.where("split = 'test'"))
    ).toPandas()
    assert log_loss(test_pdf) < 0.98 * mean_losses["shares"]


def test_lapse_model_ranks_lapsed_players_higher_and_scores_current_players(
    spark, medium_folder
):
    entries_df = Tables(spark, medium_folder).entries
    store = TableStore(spark)
    backtest_df = models.run_lapse_model(entries_df, store)
    expected = (
        connect_duckdb(medium_folder, "attendance")
        .sql(
            """SELECT player, count(*) FILTER (age >= 0) AS tournaments, min(age) FILTER (age >= 0),
                  min(age) >= 0
           FROM (SELECT player, max(event_date) OVER () - 92 - event_date AS age FROM attendance)
           GROUP BY player"""
        )
        .fetchall()
    )
    assert_same_rows(
        backtest_df.drop("p_lapse"), [row for row in expected if row[1] > 0]
    )
    scored_pdf = backtest_df.toPandas()
    risks = scored_pdf.p_lapse.to_numpy()
    pairwise_diffs = np.subtract.outer(
        risks[scored_pdf.lapsed], risks[~scored_pdf.lapsed]
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 > 0.7
    assert scored_pdf.p_lapse.mean() == pytest.approx(
        scored_pdf.lapsed.mean(), abs=0.05
    )

    current_pdf = models.score_lapse_risk(entries_df, store).toPandas()
    assert sorted(current_pdf.player) == sorted(row[0] for row in expected)
    lapsed_pdf = current_pdf[current_pdf.idle_days > 91]
    active_pdf = current_pdf[current_pdf.idle_days < 7]
    assert lapsed_pdf.p_lapse.mean() > active_pdf.p_lapse.max()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_store_profiles_get_one_cluster_each(spark, kinds):
    faction_pcts = [0.0] * 40 + [1.0, 0.5, 0.501, 0.502][: kinds - 1]
    rows = [
        (f"s{n}", *share)
        for n, pct in enumerate(faction_pcts)
        for share in (("f", pct), (None, 1 - pct))
    ]
    shares_df = create_df(
        spark, "store string, faction string, pct double", [*rows, (None, "f", 1.0)]
    )
    clusters_pdf = models.run_store_clusters(shares_df, TableStore(spark)).toPandas()
    assert (
        len(clusters_pdf) == len(faction_pcts)
        and clusters_pdf.cluster.nunique() == kinds
    )
    assert np.allclose(clusters_pdf.distance, 0)


@pytest.mark.parametrize(
    "query",
    [learning.outcome_classifier, learning.match_forecast_model],
    ids=lambda q: q.__name__,
)
def test_dirty_data_yields_valid_probabilities(spark, messy_folder, query):
    assert np.isfinite(log_loss(query(spark, messy_folder).toPandas()))
