"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names a group, so a naive classifier learns to flag any mention of that group.
To reduce this bias, each labelled text containing an identity term is paired with counterfactuals
that swap in other terms from the same category, and the loss penalizes the squared logit
difference. The model is a logistic regression on words, word prefixes and bigrams, selected by a
chi-squared test against the labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.llm.batches import Ragged, lengths_to_offsets, split_text_batches
from rungboard.llm.labelled import (
    LabelledSample,
    SampleLimits,
    log_loss,
    minimise,
    sigmoid,
)
from rungboard.llm.tasks import Batches, map_batches, map_text_batches
from rungboard.llm.words import tokenize_alphanumeric, hash_ngrams
from rungboard.sources.scratch import Scratch

HASH_BITS = 22
STEM_BYTES = (5, 7)
# Minimum chi-squared statistic for selecting a feature (a p-value of about 0.0001).
MIN_EVIDENCE = 15.0

# Neutral identity terms, grouped by category. Terms are only swapped within their own group.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("american", "chinese", "german", "indian", "mexican", "nigerian", "turkish"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_COUNTS_SCHEMA = pa.schema(
    {"feature": pa.int32(), "clean": pa.int64(), "toxic": pa.int64()}
)
_VECTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "label": pa.int32(),
        "swap": pa.int32(),
        "columns": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class SparseVectors:
    """Feature vectors in compressed sparse row (CSR) format."""

    columns: Ragged
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.columns.with_values(
            self.values * weights[self.columns.values]
        ).sums()

    def transposed_times(self, gradients: np.ndarray, n_features: int) -> np.ndarray:
        repeated_gradients = np.repeat(gradients, self.columns.lengths)
        return np.bincount(
            self.columns.values, self.values * repeated_gradients, n_features
        )


class Vocabulary:
    """A model's selected hashed features. Column 0 is the intercept and 1 is the text length."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.size = len(features) + 2
        self._listed = np.zeros(1 << HASH_BITS, bool)
        self._listed[self.features] = True

    def vectors(self, token_hashes: list[Ragged]) -> SparseVectors:
        """Convert each text's word and prefix hashes to square-root-scaled feature counts."""
        row_indices = np.arange(len(token_hashes[0]))
        flat_indices = [row_indices * self.size, row_indices * self.size + 1]
        for features in _extract_features(token_hashes):
            in_vocab = features.where(self._listed[features.values])
            flat_indices.append(
                in_vocab.owners() * self.size
                + 2
                + self.features.searchsorted(in_vocab.values)
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        offsets = np.append(
            flat_indices.searchsorted(row_indices * self.size), len(flat_indices)
        )
        values = np.sqrt(counts, dtype=np.float32)
        # Longer texts match more features by chance; the length feature compensates for this.
        values[offsets[:-1] + 1] = np.sqrt(token_hashes[0].lengths / 100)
        return SparseVectors(
            Ragged((flat_indices % self.size).astype(np.int32), offsets), values
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 using only the full text. Nulls are scored as empty."""
        return map_text_batches(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute the same probabilities as `score` for an in-memory array of texts."""
        return sigmoid(
            self.vocabulary.vectors(_hash_words_and_prefixes(texts)).times(self.weights)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    pairing: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    ridge: float = 0.1,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled documents. See `SampleLimits.draw` for edge cases.

    If there are no labelled documents, every text scores 0.5. Columns other than `doc_id`, `text`
    and the label are ignored, regardless of name.

    Args:
        pairing: Penalty weight for the squared logit difference between a text and each of its
            counterfactuals. Set to 0 to disable.
        identity_terms: Groups of interchangeable single-word terms.
        ridge: L2 regularization strength.
    """
    sample = bound.draw(documents, labels, label)
    with Scratch(documents.sparkSession) as scratch:
        examples = scratch.keep(sample.rows)
        vocabulary = _select_features(examples)
        vectorize = partial(
            _vectorize_with_counterfactuals,
            vocabulary,
            _IdentityTermSwapper(identity_terms),
        )
        table = map_batches(examples, vectorize, _VECTOR_SCHEMA).toArrow()
    table = table.sort_by([("swap", "ascending"), ("doc_id", "ascending")])
    return ToxicityModel(
        vocabulary, _fit(table, sample, vocabulary.size, pairing, ridge)
    )


def _fit(
    table: pa.Table,
    sample: LabelledSample,
    n_features: int,
    pairing: float,
    ridge: float,
) -> np.ndarray:
    columns, values = (
        Ragged.of_lists(table[name].combine_chunks()) for name in ("columns", "values")
    )
    vectors = SparseVectors(columns, values.values)
    doc_ids = table["doc_id"].to_numpy()
    n_originals = int((table["swap"].to_numpy() == 0).sum())
    labels = table["label"].to_numpy()[:n_originals]
    sample_weights = sample.weights(labels)
    original_indices = doc_ids[:n_originals].searchsorted(doc_ids[n_originals:])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = vectors.times(weights)
        loss, gradients = log_loss(logits[:n_originals], labels, sample_weights)
        logit_diffs = logits[n_originals:] - logits[original_indices]
        pair_gradients = 2 * pairing * logit_diffs
        gradients = np.concatenate(
            [
                gradients - np.bincount(original_indices, pair_gradients, n_originals),
                pair_gradients,
            ]
        )
        loss += pairing * (logit_diffs @ logit_diffs) + ridge * (weights @ weights)
        return (
            loss,
            vectors.transposed_times(gradients, n_features) + 2 * ridge * weights,
        )

    return minimise(objective, n_features)


def _hash_words_and_prefixes(texts: pa.Array) -> list[Ragged]:
    """Return the word hashes, followed by the prefix hashes for each length in `STEM_BYTES`."""
    words = tokenize_alphanumeric(texts)
    return [words.hashes(), *(words.stem_hashes(size) for size in STEM_BYTES)]


def _extract_features(token_hashes: list[Ragged]) -> list[Ragged]:
    feature_hashes = [*token_hashes, hash_ngrams(token_hashes[0], 2)]
    return [
        hashes.with_values((hashes.values >> (64 - HASH_BITS)).view(np.int64))
        for hashes in feature_hashes
    ]


def _select_features(examples: DataFrame) -> Vocabulary:
    """Select features significantly more common in toxic texts, using a chi-squared test."""
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = float(class_counts.get(0, 0))
    n_toxic = float(class_counts.get(1, 0))
    clean = F.sum("clean")
    toxic = F.sum("toxic")
    total = n_clean + n_toxic
    association = toxic * n_clean - clean * n_toxic
    denominator = (clean + toxic) * (total - clean - toxic) * n_clean * n_toxic
    chi_squared = F.when(
        association > 0, F.try_divide(total * association * association, denominator)
    )
    scores = (
        map_batches(examples, _count_features, _COUNTS_SCHEMA)
        .groupBy("feature")
        .agg(chi_squared.alias("x"))
    )
    # Safe to collect because the hash space bounds the number of features.
    selected = scores.where(F.col("x") >= MIN_EVIDENCE).select("feature").toArrow()
    return Vocabulary(selected["feature"].to_numpy())


def _count_features(batches: Batches) -> Batches:
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for chunk in split_text_batches(batches):
        unigrams, *other_features = _extract_features(
            _hash_words_and_prefixes(chunk["text"])
        )
        features = unigrams.beside(*other_features).distinct()
        labels = np.repeat(chunk["label"].to_numpy().astype(np.int64), features.lengths)
        np.add.at(counts.ravel(), labels << HASH_BITS | features.values, np.int32(1))
    observed_features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [observed_features, *counts[:, observed_features]], _COUNTS_SCHEMA
    )


class _IdentityTermSwapper:
    """Generates counterfactuals by cyclically shifting identity terms within their groups."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        term_hashes = _hash_words_and_prefixes(
            pa.array([term for group in groups for term in group], pa.string())
        )
        if (term_hashes[0].lengths != 1).any():
            raise ValueError("every identity term must be a single word")
        group_sizes = np.array([len(group) for group in groups], np.int64)
        self.swaps = range(1, group_sizes.max(initial=0))
        self._terms = [hashes.values for hashes in term_hashes]
        self._firsts = np.repeat(lengths_to_offsets(group_sizes)[:-1], group_sizes)
        self._sizes = np.repeat(group_sizes, group_sizes)

    def mentioning(self, token_hashes: list[Ragged]) -> np.ndarray:
        """Return the indices of texts that contain an identity term."""
        return np.flatnonzero(
            token_hashes[0]
            .where(np.isin(token_hashes[0].values, self._terms[0]))
            .lengths
        )

    def swapped(self, token_hashes: list[Ragged], shift: int) -> list[Ragged]:
        positions = np.flatnonzero(np.isin(token_hashes[0].values, self._terms[0]))
        order = np.argsort(self._terms[0])
        term_ids = order[
            self._terms[0][order].searchsorted(token_hashes[0].values[positions])
        ]
        replacement_ids = (
            self._firsts[term_ids]
            + (term_ids - self._firsts[term_ids] + shift) % self._sizes[term_ids]
        )
        counterfactuals = [
            hashes.with_values(hashes.values.copy()) for hashes in token_hashes
        ]
        for counterfactual, term_hashes in zip(counterfactuals, self._terms):
            counterfactual.values[positions] = term_hashes[replacement_ids]
        return counterfactuals


def _vectorize_with_counterfactuals(
    vocabulary: Vocabulary, swapper: _IdentityTermSwapper, batches: Batches
) -> Batches:
    def vectorize(
        chunk: pa.RecordBatch, token_hashes: list[Ragged], shift: int
    ) -> pa.RecordBatch:
        vectors = vocabulary.vectors(token_hashes)
        list_arrays = (
            vectors.columns.to_lists(),
            vectors.columns.with_values(vectors.values).to_lists(),
        )
        shifts = np.full(len(chunk), shift)
        return pa.record_batch(
            [chunk["doc_id"], chunk["label"], shifts, *list_arrays], _VECTOR_SCHEMA
        )

    for chunk in split_text_batches(batches):
        token_hashes = _hash_words_and_prefixes(chunk["text"])
        yield vectorize(chunk, token_hashes, 0)
        identity_rows = swapper.mentioning(token_hashes)
        chunk, token_hashes = chunk.take(identity_rows), [
            hashes.take(identity_rows) for hashes in token_hashes
        ]
        for shift in swapper.swaps if len(identity_rows) else ():
            yield vectorize(chunk, swapper.swapped(token_hashes, shift), shift)
