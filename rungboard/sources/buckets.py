"""Parquet folders bucketed and sorted by a join key, so joins need no shuffle or sort.

Spark reads bucketing metadata only from its catalog. Each folder is registered as an external table
just long enough to resolve a DataFrame. The table is then dropped, leaving the files untouched.
"""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rungboard.session import shuffle_partitions, with_settings

_BUCKETING_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    # Let the planner use the sort order of single-file buckets.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Bucketing determines all partitioning, so AQE has nothing to optimize.
    "spark.sql.adaptive.enabled": "false",
    # Merge-joining sorted buckets is cheaper than broadcasting via the driver on every iteration.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class BucketLayout:
    """A bucketing spec with a dedicated session whose shuffle partitions match the bucket count.

    Attributes:
        spark: The dedicated session. Use it to build any DataFrame that will be joined with or
            written to a bucketed folder.
    """

    def __init__(self, spark: SparkSession, key: str):
        self.spark = with_settings(spark, _BUCKETING_SETTINGS)
        self._key = key

    @property
    def count(self) -> int:
        """The number of buckets, initially the session's shuffle partition count."""
        return shuffle_partitions(self.spark)

    @count.setter
    def count(self, num_buckets: int) -> None:
        self.spark.conf.set("spark.sql.shuffle.partitions", num_buckets)

    def fit(self, target_buckets: float, max_buckets: float) -> None:
        """Set `count` to `target_buckets` rounded up to a full task wave, up to `max_buckets`."""
        cores = self.spark.sparkContext.defaultParallelism
        self.count = max(
            1, min(math.ceil(max_buckets), cores * math.ceil(target_buckets / cores))
        )

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Write a new bucketed folder, with a `_SUCCESS` marker on completion, and read it back."""
        writer = (
            df.write.format("parquet").bucketBy(self.count, self._key).sortBy(self._key)
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return self._through_catalog(writer.option("path", folder).saveAsTable)

    def read(self, folder: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with the same bucket key and count."""

        def create_table(table_name: str) -> None:
            bucket_spec = f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self.count} BUCKETS"
            ddl = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec}"
            self.spark.sql(f"{ddl} LOCATION :folder", {"folder": folder})

        return self._through_catalog(create_table)

    def _through_catalog(self, create_table: Callable[[str], None]) -> DataFrame:
        table_name = f"spark_catalog.default.buckets_{uuid4().hex}"
        try:
            create_table(table_name)
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
