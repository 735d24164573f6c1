"""Queries that prepare labelled data and train models on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rungboard.jobs import models, training
from rungboard.learning import features
from rungboard.plans.inputs import read_rated_league_matches
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables

FIRST_FORECAST_DAY = date(2024, 12, 1)


def _store_with_training_rows(
    spark: SparkSession, folder: str, out: str | None
) -> TableStore:
    store = TableStore(spark, out)
    training.run_training_rows(Tables(spark, folder), store)
    return store


def _store_with_split(spark: SparkSession, folder: str, out: str | None) -> TableStore:
    store = _store_with_training_rows(spark, folder, out)
    training.run_split(store)
    return store


def match_features(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write league match features: both factions, both ratings as of match day, and location."""
    store = TableStore(spark, out)
    training.run_match_features(Tables(spark, folder), store)
    return store.read("match_features")


def pre_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build match features using ratings from before the match week to avoid target leakage."""
    tables = Tables(spark, folder)
    input_dfs = tables.results, tables.entries, tables.ratings, tables.stores
    return features.pre_match_features(*input_dfs)


def build_training_rows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the training set: one row per side of each league match, labelled with its outcome."""
    return _store_with_training_rows(spark, folder, out).read("training_rows")


def split_training_rows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write a deterministic train/test split with five folds, stratified by outcome."""
    return training.read_split(_store_with_split(spark, folder, out))


def outcome_classifier(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Train and save the win/draw/loss classifier, then score all train and test rows."""
    store = _store_with_split(spark, folder, out)
    models.run_outcome_classifier(training.read_split(store), store)
    return store.read("predictions")


def outcome_cross_validation(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Cross-validate three outcome models and save the best, holding out the test set."""
    store = _store_with_split(spark, folder, out)
    return models.run_cross_validation(
        store.read("train"), training.DEFAULT_SPLIT.folds, store
    )


def match_forecast_model(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
) -> DataFrame:
    """Train and save a model on league matches before `first_day`, then forecast the rest."""
    matches = read_rated_league_matches(spark, folder)
    return models.run_match_forecast(matches, first_day, TableStore(spark, out))


def player_churn_model(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Train and save a model of churn from the active list, then backtest it on past players."""
    return models.run_lapse_model(Tables(spark, folder).entries, TableStore(spark, out))


def current_churn_risk(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Score every player's current churn risk, training a model first if none is saved."""
    entries = Tables(spark, folder).entries
    store = TableStore(spark, out)
    if "model" not in store.notes:
        models.run_lapse_model(entries, store)
    return models.score_lapse_risk(entries, store)
