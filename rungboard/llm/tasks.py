"""Helpers for running this package's NumPy code inside Spark tasks."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rungboard.llm.batches import MAX_CHUNK_BYTES, apply_in_chunks
from rungboard.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

SMALL_BATCH_BYTES = 1 << 22
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes for actions run within this context.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], returns: pa.Schema
) -> DataFrame:
    """Stream each partition's Arrow batches through `transform`."""

    def run(batches: Batches) -> Batches:
        _raise_malloc_threshold()
        yield from transform(batches)
        release_unused_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, from_arrow_schema(returns))


def map_groups(
    rows: DataFrame,
    keys: list[str],
    transform: Callable[[pa.Table], pa.Table],
    returns: pa.Schema,
) -> DataFrame:
    """Apply `transform` to each group of rows. The caller must bound the group size."""

    def run(group: pa.Table) -> pa.Table:
        return transform(group)

    ship_package(rows.sparkSession)
    return rows.groupBy(keys).applyInArrow(run, from_arrow_schema(returns))


def map_text_batches(
    transform: Callable[[pa.Array], pa.Array],
    text: Column | str,
    returns: str,
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply `transform` to a text column in chunks, treating nulls as empty strings."""

    def run(texts: pa.Array) -> pa.Array:
        _raise_malloc_threshold()
        result = apply_in_chunks(transform, texts.fill_null(""), max_chunk_bytes)
        release_unused_memory()
        return result

    ship_package(SparkSession.active())
    return F.arrow_udf(run, returns)(text)


def _raise_malloc_threshold() -> None:
    """Raise glibc's mmap threshold by freeing a large block, so that smaller blocks are reused.

    Otherwise each step's temporary arrays are returned to the OS and page-faulted in again.
    """
    np.empty(16 << 20, np.uint8)


def release_unused_memory() -> None:
    """Return freed memory to the OS so the driver and idle workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text`, replacing null text with an empty string."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )
