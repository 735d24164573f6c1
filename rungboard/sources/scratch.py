"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss and truncates lineage. Unlike `checkpoint()`, it also
gives the planner accurate size statistics, so a later join broadcasts it only if it really is small.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rungboard.session import with_settings
from rungboard.sources import files
from rungboard.sources.buckets import BucketLayout
from rungboard.sources.files import ManagedFolder

ROWS_PER_PIECE = 250_000

# Set the file open cost to the maximum partition size so Spark never packs two files into one task.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then gets a new folder in the scratch area
    of its own file system, which is removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
            sc.setCheckpointDir(configured_dir)
        elif sc.master.split("[")[0] == "local":
            sc.setCheckpointDir(files.create_scratch_folder(spark))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/table-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving partitioning and row order.

    Spark manages these files; `spark.cleaner.referenceTracking.cleanCheckpoints` removes them.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for use after the calling function returns.

    The files are retained until the enclosing `job_scratch` block exits, or indefinitely if there
    is none. They are read with `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(spark, rows, new_materialization_path(spark))


def new_materialization_path(spark: SparkSession) -> str:
    """Return a unique path with the same lifetime as the output of `materialize`."""
    return f"{_get_materialization_folder(spark)}/table-{uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator["Scratch"]:
    """Yield a `Scratch` that also cleans up tables materialized by operators within the block.

    Results must be written or collected before the block exits.
    """
    with Scratch(spark) as scratch:
        token = _job_folder.set(scratch.path)
        try:
            yield scratch
        finally:
            _job_folder.reset(token)


def _get_materialization_folder(spark: SparkSession) -> str:
    return _job_folder.get() or get_shared_folder(spark)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for intermediate tables that are removed on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_shared_folder(spark))
        self.path = self._folder.path
        self._tasks: int | None = None

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def fit(self, required_tasks: float) -> None:
        """Set the target partition count for `narrow`, with default parallelism as the minimum."""
        self._tasks = max(
            math.ceil(required_tasks), self._spark.sparkContext.defaultParallelism
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Coalesce to the partition count set by `fit`, if any.

        Every partition, however small, adds the overhead of a file or a Python call.
        """
        return rows.coalesce(self._tasks) if self._tasks else rows

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame for use within the block. Partition columns come last."""
        path = f"{self.path}/{uuid4().hex}"
        return _write_and_read(self._spark, self.narrow(rows), path, *partition_by)

    def keep_in_pieces(self, rows: DataFrame) -> DataFrame:
        """Materialize like `keep`, limiting each read task to `ROWS_PER_PIECE` rows.

        Spark splits scans by compressed size, which can give a task far more rows than it can sort.
        """
        path = f"{self.path}/{uuid4().hex}"
        rows.write.option("maxRecordsPerFile", ROWS_PER_PIECE).parquet(path)
        return (
            with_settings(self._spark, _ONE_TASK_PER_FILE_CONF)
            .read.schema(rows.schema)
            .parquet(path)
        )

    def iterate(self, **measures: str) -> "Iterate":
        """Create an `Iterate` whose final state is removed with the other scratch tables."""
        return Iterate(self._spark, self.path, **measures)


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


class Iterate:
    """Persist the state of an iterative algorithm, keeping only the latest iteration on disk.

    `measures` maps metric names to SQL aggregate expressions. They are observed while each
    iteration is written, so checking for convergence needs no extra Spark job.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None, **measures: str):
        self._spark = spark
        self._parent = parent or _get_materialization_folder(spark)
        self._measures = [F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
        self._folder: ManagedFolder | None = None

    def advance(
        self, rows: DataFrame, bucket_layout: BucketLayout | None = None
    ) -> tuple[DataFrame, dict]:
        """Write the next state and return it with its metrics, deleting the previous state."""
        folder = ManagedFolder(self._spark, self._parent)
        observation = Observation()
        observed_df = rows.observe(observation, *self._measures)
        if bucket_layout:
            state_df = bucket_layout.write(observed_df, folder.path)
        else:
            state_df = _write_and_read(self._spark, observed_df, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return state_df, observation.get
