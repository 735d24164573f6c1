"""Logistic regression on numeric and one-hot encoded categorical features.

Rows with identical features and label are first aggregated into weighted rows ("cells"), which does
not affect the result. Every category level gets a coefficient. Imputation values and levels are
learned from the training cells. The coefficients are compiled to SQL, so scoring does not need to
build feature vectors.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.joins import union_by_name
from rungboard.session import run_in_parallel
from rungboard.sources.store import TableStore

# The precision of the normal prior on each coefficient.
_PRIOR_PRECISION = 20.0

# Minimum weight per class, so that no class gets a probability of zero.
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class Model:
    """A fitted Spark ML pipeline."""

    pipeline: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, an array with one probability per class."""
        return self.pipeline.transform(df).select(*df.columns, "probabilities")


@dataclass(frozen=True)
class Classifier:
    """A classifier defined by its label, classes and features.

    Attributes:
        label: The column to predict.
        classes: The label values, in the order in which probabilities are returned.
        numbers: Numeric features by name, as SQL expressions. Nulls are imputed with the mean.
        categories: Categorical string columns. Null is a separate level, and unseen levels
            contribute nothing to the score.
    """

    label: str
    classes: tuple
    numbers: Mapping[str, str]
    categories: tuple[str, ...] = ()

    def cells(self, df: DataFrame, *by: str) -> DataFrame:
        """Group rows by label, features and the `by` columns, with the row count as `weight`."""
        keys = *by, self.label, *self.numbers, *self.categories
        weight = F.expr("double(count(*)) AS weight")
        return df.selectExpr(*self._with_features()).groupBy(*keys).agg(weight)

    def fit(self, cells: DataFrame) -> Model:
        """Fit on the given cells only and return a model that scores raw rows."""
        stages = (
            self._regression(cells)
            if self.numbers or self.categories
            else self._shares(cells)
        )
        return Model(
            PipelineModel([_build_select_transformer(*self._with_features()), *stages])
        )

    def score_held_out(self, df: DataFrame, cells: DataFrame, folds: int) -> DataFrame:
        """Add out-of-fold `probabilities`, scoring each `fold` with a model fit on the others."""

        def score_fold(fold: int) -> DataFrame:
            return self.fit(cells.where(f"fold <> {fold}")).transform(
                df.where(f"fold = {fold}")
            )

        fold_tasks = (partial(score_fold, fold) for fold in range(folds))
        return union_by_name(*run_in_parallel(cells.sparkSession, fold_tasks))

    def _with_features(self) -> list[str]:
        return ["*", *(f"{sql} AS {name}" for name, sql in self.numbers.items())]

    def _shares(self, cells: DataFrame) -> list:
        class_counts = dict(cells.groupBy(self.label).sum("weight").collect())
        weights = [class_counts.get(value, _PRIOR_WEIGHT) for value in self.classes]
        probabilities = ", ".join(f"{weight / sum(weights)}D" for weight in weights)
        return [
            _build_select_transformer("*", f"array({probabilities}) AS probabilities")
        ]

    def _regression(self, cells: DataFrame) -> list:
        means = (
            f"sum({x} * weight) / sum(nvl2({x}, weight, NULL))" for x in self.numbers
        )
        total_weight, *means = cells.selectExpr(
            "coalesce(sum(weight), 1)", *means
        ).first()
        imputed = {
            f"_{x}": f"coalesce({x}, {mean or 0}D)"
            for x, mean in zip(self.numbers, means)
        }
        # Prefix each level because Spark ML rejects empty strings as category levels.
        levels = {
            f"_{name}": f"coalesce('=' || {name}, 'null')" for name in self.categories
        }
        classes = F.lit(list(self.classes))
        index_cols = [f"{name}_place" for name in levels]
        prior = cells.sparkSession.range(1, numPartitions=1).select(
            F.explode(classes).alias(self.label), F.lit(_PRIOR_WEIGHT).alias("weight")
        )
        stages = [
            _build_select_transformer(
                "*", *(f"{sql} AS {x}" for x, sql in (imputed | levels).items())
            )
        ]
        train_df = stages[0].transform(union_by_name(cells, prior))
        level_counts = []
        if levels:
            indexer = StringIndexer(
                inputCols=list(levels), outputCols=index_cols, handleInvalid="keep"
            )
            stages.append(indexer.setStringOrderType("alphabetAsc").fit(train_df))
            train_df = stages[1].transform(train_df)
            level_counts = list(map(len, stages[1].labelsArray))
        train_df = train_df.withColumn(
            "_label", F.array_position(classes, F.col(self.label)) - 1
        )
        model = _fit_sparse(
            train_df, list(imputed), index_cols, _PRIOR_PRECISION / total_weight
        )
        return [
            *stages,
            _build_scoring_transformer(
                model, list(imputed), dict(zip(index_cols, level_counts))
            ),
        ]


def _fit_sparse(
    train_df: DataFrame,
    numeric_cols: list[str],
    index_cols: list[str],
    reg_param: float,
) -> LogisticRegressionModel:
    one_hot_cols = [f"{index_col}_flags" for index_col in index_cols]
    if index_cols:
        encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
        train_df = encoder.fit(train_df).transform(train_df)
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="weight",
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        tol=1e-5,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="_features"
    )
    return regression.fit(assembler.transform(train_df))


def _build_scoring_transformer(
    model: LogisticRegressionModel,
    numeric_cols: list[str],
    level_counts: Mapping[str, int],
) -> SQLTransformer:
    """Build a transformer that adds `probabilities` from imputed features and category indices.

    Unseen category levels take the last index.
    """
    odds = []
    for intercept, row in zip(model.interceptVector, model.coefficientMatrix.toArray()):
        coefficients = (f"{value}D" for value in row)
        terms = [
            f"{intercept}D",
            *(f"{next(coefficients)} * {name}" for name in numeric_cols),
        ]
        for index_col, size in level_counts.items():
            terms.append(
                f"array({', '.join(islice(coefficients, size))}, 0D)[int({index_col})]"
            )
        odds.append(f"exp({' + '.join(terms)}) AS _odds_{len(odds)}")
    odds_cols = [f"_odds_{index}" for index in range(len(odds))]
    probabilities = ", ".join(
        f"{odds_col} / ({' + '.join(odds_cols)})" for odds_col in odds_cols
    )
    return _build_select_transformer(
        "*", *odds, f"array({probabilities}) AS probabilities"
    )


def _build_select_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {', '.join(columns)} FROM __THIS__")


def stage_model(store: TableStore, model: Model) -> dict[str, str]:
    """Save a model to a new directory. Commit the returned metadata to make it the active model."""
    model_dir = f"models/{uuid4().hex}"
    model.pipeline.save(f"{store.root}/{model_dir}")
    return {"model": model_dir}


def load_model(store: TableStore) -> Model:
    """Load the model most recently committed to the store."""
    return Model(PipelineModel.load(f"{store.root}/{store.notes['model']}"))
