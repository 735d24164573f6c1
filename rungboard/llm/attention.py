"""A small causal self-attention language model with manual backpropagation in NumPy.

A single attention head with a linear distance penalty is followed by a residual connection, a
hidden layer and a softmax over the class of the next token. A token's probability within its class
comes from corpus counts. This gives a normalised distribution over the whole vocabulary and is
cheap enough to train on and score every token of a corpus.

Every token id that occurs in the corpus has its own embedding. A training step updates only the
embeddings in its batch, so its cost does not depend on the vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rungboard.llm.batches import Ragged, lengths_to_offsets, concat_ranges
from rungboard.llm.id_classes import assign_context_classes

DISTANCE_PENALTY = 0.4
BATCH_TOKENS = 3072
# Embedding updates have no momentum, so they need a higher learning rate than the layer weights.
EMBEDDING_RATE_FACTOR = 3.0
# Matrix multiplications on blocks of this size fit in the CPU cache and run about twice as fast.
BLOCK_WINDOWS = 32
# Bound the logits so that their exponentials fit in float32.
MAX_LOGIT = 64.0
# A tighter bound keeps products of attention weights out of the slow subnormal range.
MAX_ATTENTION_LOGIT = 16.0


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions.

    Attributes:
        window: Number of positions in an attention window.
        overlap: Number of positions repeated from the previous window, as context only.
        classes: Maximum number of softmax classes.
    """

    window: int = 16
    overlap: int = 4
    width: int = 16
    hidden: int = 16
    classes: int = 64

    def __post_init__(self):
        if not 0 < self.overlap < self.window:
            raise ValueError("the overlap must be positive and less than the window")
        if self.width % 2:
            raise ValueError("the width must be even")

    @property
    def stride(self) -> int:
        return self.window - self.overlap


class WindowBatch(NamedTuple):
    """A batch of windows with `targets` for their last `stride` positions.

    `counted` is the loss mask, which excludes padding so that each token counts once.
    """

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def windows(
    ids: Ragged, shape: ModelShape, rng: np.random.Generator | None = None
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows over the texts, shuffled if `rng` is given.

    Each text must end with the end-of-text id, which is also used to pad it on both sides.
    """
    if not len(ids):
        return
    counts = -(-ids.lengths // shape.stride)
    left_pad = shape.overlap + 1
    text_idx = np.repeat(np.arange(len(ids)), counts)
    offsets = shape.stride * concat_ranges(0, counts)
    pad_idx = np.repeat(ids.offsets, shape.window)
    spans = sliding_window_view(
        np.insert(ids.values, pad_idx, ids.values[-1]), shape.window + 1
    )
    starts = ids.offsets[text_idx] + shape.window * (text_idx + 1) + offsets - left_pad
    remaining = ids.lengths[text_idx] - offsets
    positions = np.arange(shape.stride)
    order = np.arange(len(text_idx)) if rng is None else rng.permutation(len(text_idx))
    batch_size = max(BATCH_TOKENS // shape.stride, 1)
    for batch_start in range(0, len(order), batch_size):
        idx = order[batch_start : batch_start + batch_size]
        tokens = spans[starts[idx]]
        yield WindowBatch(
            text_idx[idx],
            tokens[:, :-1],
            tokens[:, left_pad:],
            positions < remaining[idx, None],
        )


class Weights(NamedTuple):
    """Views into a flat vector of parameters or gradients."""

    query_key: np.ndarray
    value: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    embeddings: np.ndarray

    @property
    def from_own(self) -> np.ndarray:
        """The stacked projections from a position's embedding to its query and the hidden layer."""
        return np.concatenate([self.query_key.T, self.hidden])

    @property
    def from_context(self) -> np.ndarray:
        """The projection from the attention context vector to the hidden layer."""
        return self.hidden @ self.value.T


class Gradient(NamedTuple):
    """Gradients or updates for the layer weights and a set of distinct embedding rows."""

    layers: np.ndarray
    rows: np.ndarray
    embeddings: np.ndarray


class _Workspace:
    """Activation buffers for a batch, reused so that they stay in the CPU cache.

    Windows are processed in blocks. Most buffers have one column per token in a block, since NumPy
    reduces and scales long rows much faster than short ones.
    """

    def __init__(self, shape: ModelShape, classes: int, count: int, dtype: np.dtype):
        self.key = (count, dtype)
        self._per_block = math.gcd(count, BLOCK_WINDOWS)
        n_blocks = count // self._per_block
        n_tokens = self._per_block * shape.stride

        def allocate(height: int) -> np.ndarray:
            return _empty_aligned((n_blocks, height, n_tokens), dtype)

        self.embedded = _empty_aligned(
            (n_blocks, self._per_block, shape.window, shape.width), dtype
        )
        self.own = _empty_aligned((n_blocks, n_tokens, shape.width), dtype)
        self.projected = allocate(shape.width + shape.hidden)
        self.queries, self.residual = np.split(self.projected, [shape.width], axis=1)
        self.attention = allocate(shape.window)
        self.d_scores = allocate(shape.window)
        self.context = allocate(shape.width)
        self.hidden = allocate(shape.hidden)
        self.odds = allocate(classes)
        self.total_odds = allocate(1)
        self.mask = np.tile(_causal_mask(shape), self._per_block)
        self._first_cells = classes * n_tokens * np.arange(n_blocks)[
            :, None, None
        ] + np.arange(n_tokens)

    def by_window(self, columns: np.ndarray) -> np.ndarray:
        """Return a view of a column-per-token array with one matrix per window."""
        return columns.reshape(*columns.shape[:2], self._per_block, -1).swapaxes(1, 2)

    def rows_by_window(self, rows: np.ndarray) -> np.ndarray:
        """Return a view of a row-per-token array with one matrix per window."""
        return rows.reshape(len(rows), self._per_block, -1, rows.shape[-1])

    def cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the flat index into `odds` for each token's given class."""
        return (
            classes.reshape(self.total_odds.shape) * self.odds.shape[-1]
            + self._first_cells
        )


class AttentionModel:
    """A randomly initialised language model for a vocabulary with the given token counts.

    `counts` has one row per token id and, optionally, one column per context.

    Attributes:
        parameters: Flat vector of `layer_size` layer weights followed by the embeddings.
    """

    def __init__(
        self, counts: np.ndarray, shape: ModelShape = ModelShape(), seed: int = 0
    ):
        context_counts = counts.reshape(len(counts), -1)
        self.shape = shape
        self._class_of = assign_context_classes(context_counts, shape.classes)
        counts = context_counts.sum(axis=1)
        smoothed_counts = counts + 1.0
        class_counts = np.bincount(self._class_of, smoothed_counts)
        self._log_share = np.log(smoothed_counts / class_counts[self._class_of])
        # Unseen token ids share embedding row 0, since they have no training data.
        self._row_of = np.cumsum(counts > 0) * (counts > 0)
        square = shape.width, shape.width
        shapes = (
            square,
            square,
            (shape.hidden, shape.width),
            (len(class_counts), shape.hidden),
        )
        offsets = lengths_to_offsets(
            [rows * columns for rows, columns in shapes]
        ).tolist()
        self._layout = list(zip(offsets, offsets[1:], shapes))
        self.layer_size = offsets[-1]
        n_params = self.layer_size + (np.count_nonzero(counts) + 1) * shape.width
        self.parameters = (
            np.random.default_rng(seed).normal(0, 0.3, n_params).astype(np.float32)
        )
        self._views(self.parameters).output[:] = 0
        self._log_prior = np.log(class_counts / class_counts.max()).astype(np.float32)
        self._work: _Workspace | None = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_work": None}

    def log10_probabilities(self, ids: Ragged) -> np.ndarray:
        """Return the base-10 log probability of each text, scored with overlapping windows."""
        totals = np.zeros(len(ids))
        for batch in windows(ids, self.shape):
            log_probs = self.token_scores(batch.inputs, batch.targets)
            np.add.at(totals, batch.texts, (log_probs * batch.counted).sum(axis=1))
        return totals / np.log(10)

    def token_scores(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's natural log probability, given the inputs up to its position."""
        work = self._forward(self._row_of.take(inputs), self._views(self.parameters))
        exp_logits = work.odds.take(work.cells(self._class_of.take(targets)))
        class_log_probs = np.log(exp_logits) - np.log(work.total_odds)
        return class_log_probs.reshape(targets.shape) + self._log_share.take(targets)

    def gradient(self, batch: WindowBatch) -> Gradient:
        """Compute the gradient of the mean negative log-likelihood over the unmasked tokens."""
        weights = self._views(self.parameters)
        rows = self._row_of.take(batch.inputs)
        used_rows, inverse = _unique_with_inverse(rows.ravel(), len(weights.embeddings))
        flat_grad = np.zeros(
            self.layer_size + len(used_rows) * self.shape.width, self.parameters.dtype
        )
        work = self._forward(rows, weights)
        grads = self._views(flat_grad)
        self._back_through_softmax(work, batch, weights, grads)
        d_embedded = self._back_through_attention(work, weights, grads).reshape(
            rows.size, -1
        )
        # View column pairs as complex numbers so that each scatter-add handles two columns.
        complex_dtype = np.result_type(flat_grad, np.complex64)
        for totals, terms in zip(
            grads.embeddings.view(complex_dtype).T, d_embedded.view(complex_dtype).T
        ):
            np.add.at(totals, inverse, terms)
        return Gradient(flat_grad[: self.layer_size], used_rows, grads.embeddings)

    def move(self, update: Gradient) -> None:
        """Apply a parameter update, then clip the L1 norm of each output row.

        Hidden activations lie in [-1, 1], so this bounds the logits.
        """
        self.parameters[: self.layer_size] += update.layers
        *_, output, embeddings = self._views(self.parameters)
        embeddings[update.rows] = (
            embeddings.take(update.rows, axis=0) + update.embeddings
        )
        output /= np.maximum(abs(output).sum(axis=1, keepdims=True) / MAX_LOGIT, 1)

    def _forward(self, rows: np.ndarray, weights: Weights) -> _Workspace:
        """Run a forward pass on windows of embedding rows. The next call overwrites the result."""
        key = len(rows), self.parameters.dtype
        if self._work is None or self._work.key != key:
            self._work = _Workspace(self.shape, len(weights.output), *key)
        work = self._work
        embedded = work.embedded
        attention = work.attention
        hidden = work.hidden
        # All indices are in range; "clip" mode just lets `take` write to `out` without buffering.
        weights.embeddings.take(
            rows.reshape(embedded.shape[:-1]), 0, embedded, mode="clip"
        )
        work.rows_by_window(work.own)[:] = embedded[:, :, self.shape.overlap :]
        np.matmul(weights.from_own, work.own.mT, out=work.projected)

        np.matmul(embedded, work.by_window(work.queries), out=work.by_window(attention))
        attention.clip(-MAX_ATTENTION_LOGIT, MAX_ATTENTION_LOGIT, out=attention)
        np.exp(attention, out=attention)
        attention *= work.mask
        attention *= 1 / _column_sums(attention)
        np.matmul(
            embedded.mT, work.by_window(attention), out=work.by_window(work.context)
        )

        np.matmul(weights.from_context, work.context, out=hidden)
        hidden += work.residual
        np.tanh(hidden, out=hidden)
        # Fix unit 0 at 1 to give each class a learned bias in addition to its log prior.
        hidden[:, 0] = 1
        output = weights.output.copy()
        output[:, 0] += self._log_prior
        np.exp2(np.matmul(output / math.log(2), hidden, out=work.odds), out=work.odds)
        work.total_odds[:] = _column_sums(work.odds)
        return work

    def _back_through_softmax(
        self, work: _Workspace, batch: WindowBatch, weights: Weights, grads: Weights
    ) -> None:
        """Set the output layer's gradients and overwrite `work.residual` with its gradient."""
        mask = batch.counted.reshape(work.total_odds.shape)
        # The logit gradients are `errors * scale`, but it is cheaper to scale the hidden units.
        errors = work.odds
        scale = mask / (work.total_odds * int(np.count_nonzero(mask)))
        errors.ravel()[
            work.cells(self._class_of.take(batch.targets))
        ] -= work.total_odds
        scaled_hidden = np.multiply(work.hidden, scale, out=work.residual)
        grads.output[:] = (errors @ scaled_hidden.mT).sum(axis=0)
        scaled_hidden *= work.hidden
        np.subtract(scale, scaled_hidden, out=work.residual)
        work.residual *= np.matmul(weights.output.T, errors, out=work.hidden)

    def _back_through_attention(
        self, work: _Workspace, weights: Weights, grads: Weights
    ) -> np.ndarray:
        """Set the attention and hidden layer gradients and return the input embedding gradients.

        Activation buffers are reused for gradients once their contents are no longer needed.
        """
        by_window = work.by_window
        rows_by_window = work.rows_by_window
        embedded = work.embedded
        d_scores = work.d_scores
        d_hidden = work.residual
        from_context = weights.from_context
        d_from_context = (d_hidden @ work.context.mT).sum(axis=0)
        d_context = np.matmul(from_context.T, d_hidden, out=work.context)
        np.matmul(embedded, by_window(d_context), out=by_window(d_scores))
        d_scores -= np.einsum("bkt,bkt->bt", d_scores, work.attention)[:, None]
        d_scores *= work.attention
        np.matmul(embedded.mT, by_window(d_scores), out=by_window(work.queries))

        d_projected = work.projected
        width = self.shape.width
        d_from_own = (d_projected @ work.own).sum(axis=0)
        grads.query_key[:] = d_from_own[:width].T
        grads.hidden[:] = d_from_own[width:] + d_from_context @ weights.value
        grads.value[:] = d_from_context.T @ weights.hidden

        buffer = work.context.reshape(work.own.shape)
        queries = np.matmul(work.own, weights.query_key, out=buffer)
        d_embedded = np.matmul(
            by_window(d_scores), rows_by_window(queries), out=embedded
        )
        d_context = np.matmul(d_hidden.mT, from_context, out=buffer)
        d_embedded += by_window(work.attention) @ rows_by_window(d_context)
        d_own = np.matmul(d_projected.mT, weights.from_own, out=buffer)
        d_embedded[:, :, self.shape.overlap :] += rows_by_window(d_own)
        return d_embedded

    def _views(self, vector: np.ndarray) -> Weights:
        layers = [
            vector[start:end].reshape(shape) for start, end, shape in self._layout
        ]
        return Weights(*layers, vector[self.layer_size :].reshape(-1, self.shape.width))


class Optimiser:
    """Updates a model in place, using Adam for layers and row-wise AdaGrad for embeddings."""

    def __init__(self, model: AttentionModel, learning_rate: float):
        self._model = model
        self._rate = learning_rate
        self._steps = 0
        self._mean, self._square = np.zeros((2, model.layer_size), np.float32)
        n_rows = (len(model.parameters) - model.layer_size) // model.shape.width
        self._row_squares = np.full(n_rows, 1e-9, np.float32)

    def step(self, batch: WindowBatch) -> None:
        layer_grads, rows, grads = self._model.gradient(batch)
        squares = (
            self._row_squares[rows]
            + np.einsum("rc,rc->r", grads, grads) / grads.shape[1]
        )
        self._row_squares[rows] = squares
        grads *= (-self._rate * EMBEDDING_RATE_FACTOR / np.sqrt(squares))[:, None]
        self._model.move(Gradient(self._adam_step(layer_grads), rows, grads))

    def _adam_step(self, grads: np.ndarray) -> np.ndarray:
        self._steps += 1
        # The moments are exponentially decayed sums; the bias correction turns them into means.
        self._mean = 0.9 * self._mean + grads
        self._square = 0.99 * self._square + grads * grads + 1e-14
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        return -self._rate * bias_correction * self._mean / np.sqrt(self._square)


def _unique_with_inverse(
    values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and inverse indices without sorting. Values must be below `limit`."""
    seen = np.zeros(limit, bool)
    index_by_value = np.empty(limit, np.intp)
    seen[values] = True
    unique = np.flatnonzero(seen)
    index_by_value[unique] = np.arange(len(unique))
    return unique, index_by_value.take(values)


def _causal_mask(shape: ModelShape) -> np.ndarray:
    """Build a (key, query) mask that decays with distance and is 0 for current and future keys.

    A position's own input arrives through the residual connection. If the head could also attend
    to it, attention would tend to collapse onto that position.
    """
    positions = np.arange(shape.window)
    distance = positions[shape.overlap :] - positions[:, None]
    return ((distance > 0) * np.exp(-DISTANCE_PENALTY * abs(distance))).astype(
        np.float32
    )


def _column_sums(columns: np.ndarray) -> np.ndarray:
    return np.ones((1, columns.shape[1]), columns.dtype) @ columns


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, 64-byte-aligned array so SIMD loads do not cross cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + 64, np.uint8)
    return buffer[-buffer.ctypes.data % 64 :][:n_bytes].view(dtype).reshape(shape)
