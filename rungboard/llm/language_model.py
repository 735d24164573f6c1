"""Train the attention model on a full corpus and use it to score texts.

The model reads plain words (A-Z, lowercased and split on whitespace), encoded as subword token ids
and followed by an end-of-text id. Training is a single epoch, split into phases. Each phase's texts
are hash-partitioned into fixed-size shards, each shard trains its own model replica, and the
replicas are averaged. The model therefore depends only on the texts, not on their partitioning or
the number of tasks, and a failed task can safely be retried.
"""

import copy
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.llm.attention import AttentionModel, ModelShape, Optimiser, windows
from rungboard.llm.batches import Ragged, split_text_batches
from rungboard.llm.id_classes import NUM_CONTEXTS
from rungboard.llm.spelling import TiktokenEncoder
from rungboard.llm.tasks import Batches, map_batches, map_text_batches
from rungboard.session import shuffle_partitions
from rungboard.sources.scratch import Scratch, materialize

# Each phase's percentage of the texts and its learning rate. Early phases are short so that later
# replicas start from a model whose learned representations have stabilised.
SHARES = 2, 4, 8, 12, 12, 12, 12, 12, 13, 13
LEARNING_RATES = 0.02, 0.02, 0.02, 0.018, 0.015, 0.012, 0.009, 0.006, 0.004, 0.002

# Bytes of packed token ids per shard. This gives on the order of a hundred optimiser steps, after
# which the replicas are still close enough to average.
SHARD_BYTES = 2 << 20

# Parameter deltas are rounded to multiples of this so that their sum is order-independent.
_QUANTISATION_STEP = 2.0**-24
_VECTOR_CHUNK_SCHEMA = pa.schema(
    {"start": pa.int64(), "values": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model that can be pickled and used to score other texts."""

    speller: TiktokenEncoder
    network: AttentionModel

    def score(self, text: Column | str) -> Column:
        """Return a text's log10 probability. Null or empty text is scored as the end id alone."""
        return self.score_packed(self.speller.packed(text))

    def score_packed(self, ids: Column | str) -> Column:
        """Compute `score` for token ids produced by `TiktokenEncoder.packed`."""

        def score_batch(packed_ids: pa.Array) -> pa.Array:
            return pa.array(
                self.network.log10_probabilities(self.speller.unpack(packed_ids))
            )

        return map_text_batches(score_batch, ids, "double")


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    speller: TiktokenEncoder,
    shape: ModelShape = ModelShape(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching `is_training` and score every row, tokenizing each text once.

    Returns the model and a DataFrame of `doc_id` and `score` (see `LanguageModel.score`). Long
    texts are not truncated. Duplicate rows and rows with a null id are trained on and scored like
    any other. With no training rows, every token is equally likely. Other columns are ignored,
    regardless of their names.
    """
    phase_lookup = F.lit(
        [index for index, share in enumerate(SHARES) for _ in range(share)]
    )
    phase_index = phase_lookup[F.pmod(F.hash("doc_id"), F.size(phase_lookup))]
    tokenized = documents.select(
        "doc_id",
        speller.packed("text").alias("ids"),
        F.when(is_training, phase_index).otherwise(-1).alias("phase"),
    )
    with Scratch(documents.sparkSession) as scratch:
        tokenized = scratch.keep(tokenized, "phase")
        model = LanguageModel(speller, _train(tokenized, speller, shape))
        score = model.score_packed("ids").alias("score")
        return model, materialize(tokenized.select("doc_id", score))


def _train(
    tokenized: DataFrame, speller: TiktokenEncoder, shape: ModelShape
) -> AttentionModel:
    train_df = tokenized.where("phase >= 0")
    counts = np.zeros((speller.end_id + 1, NUM_CONTEXTS))
    _accumulate_vectors(
        counts.ravel(),
        map_batches(
            train_df[["ids"]], partial(_count_ids, speller), _VECTOR_CHUNK_SCHEMA
        ),
    )
    network = AttentionModel(counts, shape)
    for phase, size in sorted(
        train_df.groupBy("phase").agg(F.sum(F.length("ids"))).collect()
    ):
        num_shards = math.ceil(size / SHARD_BYTES)
        deltas = np.zeros(len(network.parameters))
        sharded = _partition_by_shard(
            train_df.where(F.col("phase") == phase), num_shards
        )
        train_fn = partial(_train_shards, speller, network, LEARNING_RATES[phase])
        _accumulate_vectors(
            deltas, map_batches(sharded, train_fn, _VECTOR_CHUNK_SCHEMA)
        )
        network.parameters += deltas / num_shards
    return network


def _partition_by_shard(tokenized: DataFrame, num_shards: int) -> DataFrame:
    """Co-locate each `shard` in one partition, sorted deterministically by content hash."""
    num_partitions = min(num_shards, shuffle_partitions(tokenized.sparkSession))
    hashed = tokenized.select("ids", F.xxhash64("doc_id", "ids").alias("draw"))
    sharded = hashed.withColumn("shard", F.expr(f"int(pmod(draw, {num_shards}))"))
    return sharded.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", "draw"
    )


def _count_ids(speller: TiktokenEncoder, batches: Batches) -> Batches:
    """Count (token id, context) pairs. A batch's last end id is the context of its first token."""
    counts = np.zeros((speller.end_id + 1) * NUM_CONTEXTS)
    for batch in split_text_batches(batches, column="ids"):
        ids = speller.unpack(batch["ids"]).values
        np.add.at(
            counts,
            ids.astype(np.intp) * NUM_CONTEXTS + np.roll(ids, 1) % NUM_CONTEXTS,
            1.0,
        )
    yield _to_nonzero_chunks(counts, NUM_CONTEXTS)


def _train_shards(
    speller: TiktokenEncoder, network: AttentionModel, rate: float, batches: Batches
) -> Batches:
    """Train one model replica per shard in a task and yield the summed parameter deltas."""
    deltas = np.zeros(len(network.parameters))
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard in groupby(rows, itemgetter("shard")):
        replica = copy.deepcopy(network)
        rng = np.random.default_rng(0)
        optimiser = Optimiser(replica, rate)
        for texts in _iter_shard_chunks(map(itemgetter("ids"), shard)):
            ids = speller.unpack(pa.array(texts, pa.binary()))
            for minibatch in windows(ids, replica.shape, rng):
                optimiser.step(minibatch)
        deltas += (
            np.rint((replica.parameters - network.parameters) / _QUANTISATION_STEP)
            * _QUANTISATION_STEP
        )
    yield _to_nonzero_chunks(deltas)


def _iter_shard_chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield a shard as one chunk, or as several if duplicate rows have made it oversized."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > 2 * SHARD_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _accumulate_vectors(vector: np.ndarray, chunks: DataFrame) -> None:
    """Add the per-task vectors to `vector` in place.

    Each chunk is summed by a single task, so only the totals are collected to the driver.
    """
    totals = map_batches(
        chunks.repartition("start"), _sum_chunks, _VECTOR_CHUNK_SCHEMA
    ).toArrow()
    for start, values in _rows(totals):
        vector[start : start + len(values)] += values


def _sum_chunks(batches: Batches) -> Batches:
    totals = defaultdict(float)
    for batch in batches:
        for start, values in _rows(batch):
            totals[start] += values
    yield pa.record_batch([list(totals), list(totals.values())], _VECTOR_CHUNK_SCHEMA)


def _rows(chunks: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        chunks["start"].to_pylist(), (row.values.to_numpy() for row in chunks["values"])
    )


def _to_nonzero_chunks(vector: np.ndarray, size: int = 4096) -> pa.RecordBatch:
    """Split a vector into chunks and drop those that are all zero."""
    chunks = Ragged(vector, np.append(np.arange(0, len(vector), size), len(vector)))
    nonzero = np.unique(np.flatnonzero(vector) // size)
    return pa.record_batch(
        [nonzero * size, chunks.take(nonzero).to_lists()], _VECTOR_CHUNK_SCHEMA
    )
