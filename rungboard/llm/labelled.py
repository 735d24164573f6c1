"""Shared classifier utilities: bounded sampling of labelled texts and logistic regression."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.llm.tasks import select_id_and_text
from rungboard.sources.scratch import Scratch

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SAMPLED_DOC_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "draw": pa.int64(), "label": pa.int32()}
)


@dataclass(frozen=True)
class LabelledSample:
    """A training sample of labelled documents.

    Attributes:
        rows: DataFrame with `doc_id`, `label` and `text`.
        class_weights: Inverse sampling rates for classes 0 and 1.
    """

    rows: DataFrame
    class_weights: tuple[float, float]

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights, normalised to mean 1, that restore the original class balance."""
        weights = np.array(self.class_weights)[labels]
        return weights * len(weights) / max(weights.sum(), 1)


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a training sample. Each class gets up to half of each limit.

    Whole documents are sampled by a hash of id and text, so sampling is deterministic. A minority
    class that fits its budget is kept in full even when the majority class is downsampled.
    """

    max_rows: int = 40_000
    max_bytes: int = 32 << 20

    def draw(
        self, documents: DataFrame, labels: DataFrame, label_col: str
    ) -> LabelledSample:
        """Draw a stratified sample of the documents whose `label_col` in `labels` is 0 or 1.

        Labels that are null, have a null id or match no document are ignored. If an id has both
        labels, 1 takes precedence. If it has multiple rows in `documents`, only one is used.
        """
        texts = select_id_and_text(documents).withColumn(
            "draw", F.xxhash64("doc_id", "text")
        )
        doc_sizes = texts.selectExpr("doc_id", "draw", "octet_length(text) AS bytes")
        doc_labels = labels.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        candidates = (
            doc_sizes.unionByName(
                doc_labels.where("label IN (0, 1)"), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(F.min("draw"), F.max("label"), F.max("bytes"))
            .toDF("doc_id", "draw", "label", "bytes")
            .dropna()
        )
        selected = []
        weights = []
        byte_budget = self.max_bytes // 2
        with Scratch(documents.sparkSession) as scratch:
            candidates = scratch.keep(candidates)
            class_counts = dict(candidates.groupBy("label").count().collect())
            for label in (0, 1):
                eligible = candidates.where(
                    f"label = {label} AND bytes <= {byte_budget}"
                )
                sample = eligible.orderBy("draw").limit(self.max_rows // 2).toArrow()
                count = int(
                    (np.cumsum(sample["bytes"], dtype=np.int64) <= byte_budget).sum()
                )
                selected.append(
                    sample.select(_SAMPLED_DOC_SCHEMA.names).cast(_SAMPLED_DOC_SCHEMA)[
                        :count
                    ]
                )
                weights.append(class_counts.get(label, 0) / max(count, 1))
        selected = F.broadcast(
            documents.sparkSession.createDataFrame(pa.concat_tables(selected))
        )
        rows = (
            texts.join(selected, ["doc_id", "draw"])
            .select("doc_id", "label", "text")
            .distinct()
        )
        return LabelledSample(rows, tuple(weights))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def log_loss(logits: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> tuple:
    """Return the weighted cross-entropy for targets in [0, 1] and its gradient w.r.t. `logits`."""
    loss = weights @ (np.logaddexp(0, logits) - targets * logits)
    return loss, weights * (sigmoid(logits) - targets)


def minimise(
    objective: Objective, num_params: int, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimise a smooth convex objective with L-BFGS, starting from zero.

    The objective must return its value and gradient. Iteration stops once the relative improvement
    from a step falls below `tolerance`.
    """
    params, history = np.zeros(num_params), []
    loss, gradient = objective(params)
    while True:
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        params = params + step
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        loss, gradient = trial
        if not improvement > tolerance * max(loss, 1.0):
            return params
        if step @ grad_diff > 0:
            history = [*history[-9:], (step, grad_diff)]


def _newton_direction(gradient: np.ndarray, history: list) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
