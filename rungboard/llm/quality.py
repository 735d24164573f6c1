"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features for its hashed unigrams and bigrams. Features are scaled
by their log-count ratio between the two classes and L2-normalized, then a linear hinge-loss model
is fitted by dual coordinate descent (Hsieh et al., 2008). Case is preserved and runs of punctuation
are treated as tokens, because both help identify low-quality text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rungboard.llm.batches import (
    MAX_CHUNK_BYTES,
    Ragged,
    bounded_slices,
    lengths_to_offsets,
)
from rungboard.llm.labelled import (
    LabelledSample,
    SampleLimits,
    log_loss,
    minimise,
    sigmoid,
)
from rungboard.llm.tasks import map_text_batches, release_unused_memory
from rungboard.llm.words import ISOLATE_PUNCTUATION, Words, mix, hash_ngrams

FEATURE_BITS = 20
CALIBRATION_FOLDS = 3
# Convergence tolerance on the largest absolute projected gradient in a pass.
DUAL_TOLERANCE = 0.05
# Thresholds on a text's word count and on its fraction of repeated bigrams.
LENGTH_THRESHOLDS = (4, 8, 12, 16, 24, 32, 48, 64)
REPETITION_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model. `slope` and `intercept` calibrate its margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using only the full text. Null is scored as empty."""
        return map_text_batches(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Keep rows that score at least `min_score`, preserving all columns and duplicates."""
        return documents.where(self.score("text") >= min_score)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute `score` for an in-memory array of texts."""
        return sigmoid(
            self.slope * self.margins(extract_binary_features(texts)) + self.intercept
        )

    def margins(self, features: Ragged) -> np.ndarray:
        """Evaluate the SVM decision function for each row of binary features."""
        scaled = self.ratios[features.values]
        norms = np.sqrt(features.with_values(scaled * scaled).sums())
        dot_products = features.with_values(
            scaled * self.weights[features.values]
        ).sums()
        return dot_products / np.maximum(norms, 1e-12) + self.bias


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    cost: float = 10.0,
) -> QualityModel:
    """Fit on a sample of the labelled documents. See `SampleLimits.draw` for edge cases.

    Probabilities are calibrated on out-of-fold margins.
    If there are no labelled documents, every text scores 0.5.

    Args:
        cost: The SVM's C parameter, which weights the hinge loss against the L2 penalty.
    """
    sample = bound.draw(documents, labels, label)
    doc_ids, targets, features = _collect_examples(sample)
    release_unused_memory()

    rows = np.argsort(doc_ids, kind="stable")
    margins = np.zeros(len(targets))
    folds = np.arange(len(rows)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        model = fit_linear_svm(features, targets, rows[folds != fold], cost)
        held_out = rows[folds == fold]
        for chunk in bounded_slices(4 * features.lengths[held_out], MAX_CHUNK_BYTES):
            margins[held_out[chunk]] = model.margins(features.take(held_out[chunk]))
    slope, intercept = _calibrate(
        margins[rows], targets[rows], sample.weights(targets[rows])
    )
    model = fit_linear_svm(features, targets, rows, cost)
    del features
    release_unused_memory()
    return replace(model, slope=slope, intercept=intercept)


def _collect_examples(sample: LabelledSample) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Collect a sample's ids, labels and features into arrays that retain no Arrow buffers."""
    features = map_text_batches(
        lambda texts: extract_binary_features(texts).to_lists(), "text", "array<int>"
    )
    doc_ids, labels, feature_lists = (
        sample.rows.select("doc_id", "label", features).toArrow().columns
    )
    parts = [
        Ragged.of_lists(chunk)
        for chunk in feature_lists.chunks or [pa.array([], feature_lists.type)]
    ]
    values, lengths = map(
        np.concatenate, zip(*((part.values, part.lengths) for part in parts))
    )
    return (
        np.array(doc_ids),
        np.array(labels),
        Ragged(values, lengths_to_offsets(lengths)),
    )


def extract_binary_features(texts: pa.Array) -> Ragged:
    """Return the distinct feature indices of each text.

    A set of n-grams does not capture whether a text is very short or repetitive, so each length or
    repetition threshold that the text crosses adds another binary feature.
    """
    words = Words.split(texts, ISOLATE_PUNCTUATION).hashes()
    bigrams = hash_ngrams(words, 2).distinct()
    repeat_ratios = 1 - (bigrams.lengths + 1) / np.maximum(words.lengths, 1)
    threshold_masks = (
        words.lengths[:, None] < LENGTH_THRESHOLDS,
        repeat_ratios[:, None] > REPETITION_THRESHOLDS,
    )
    text_indices, threshold_indices = np.nonzero(np.hstack(threshold_masks))
    threshold_features = Ragged(
        mix(threshold_indices.astype(np.uint64)),
        text_indices.searchsorted(range(len(words) + 1)),
    )
    hashes = words.beside(bigrams, threshold_features)
    return hashes.with_values(
        (hashes.values >> (64 - FEATURE_BITS)).astype(np.int32)
    ).distinct()


def fit_linear_svm(
    features: Ragged, labels: np.ndarray, rows: np.ndarray, cost: float
) -> QualityModel:
    """Fit an uncalibrated model on the given rows. The bias is the weight of a constant feature."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for row in rows:
        counts[labels[row], features[row]] += 1
    seen = counts.any(axis=0)
    likelihoods = (counts[:, seen] + 1) / (counts[:, seen] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(len(seen), np.float32)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])

    examples = []
    for row in rows:
        norm = max(np.linalg.norm(ratios[features[row]]), 1e-12)
        examples.append((features[row], norm, 2 * int(labels[row]) - 1))
    return QualityModel(ratios, *_dual_coordinate_descent(examples, ratios, cost))


def _dual_coordinate_descent(
    examples: list, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Optimize one dual variable at a time, keeping the primal weights in sync.

    Uses shrinking: examples held at a bound are skipped until the active set converges.
    """
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(examples)
    active = range(len(examples))
    rng = np.random.default_rng(0)
    while True:
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            feature_indices, norm, sign = examples[i]
            values = ratios.take(feature_indices) / norm
            gradient = sign * (float(weights.take(feature_indices) @ values) + bias) - 1
            if duals[i] == (0.0 if gradient > 0 else cost):
                continue
            new_dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            delta, duals[i] = (new_dual - duals[i]) * sign, new_dual
            weights[feature_indices] += delta * values
            bias += delta
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(i)
        if max_gradient <= DUAL_TOLERANCE and len(active) == len(examples):
            return weights, bias
        active = next_active if max_gradient > DUAL_TOLERANCE else range(len(examples))


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling. Targets are smoothed by one pseudo-count to keep the parameters finite."""
    class_counts = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1,
        (class_counts[1] + 1) / (class_counts[1] + 2),
        1 / (class_counts[0] + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = log_loss(params[0] * margins + params[1], targets, weights)
        return loss, np.array([gradients @ margins, gradients.sum()])

    return minimise(objective, 2)
