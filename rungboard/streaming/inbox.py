"""Streaming file sources and exactly-once processing of their micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rungboard.session import ROCKSDB_STATE_SETTINGS, with_settings
from rungboard.sources import files
from rungboard.sources.schemas import SCHEMAS
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import TableStore
from rungboard.sources.uploads import UploadFolder


@dataclass(frozen=True)
class Inbox:
    """A streaming source backed by a landing folder or a single file.

    Jobs that process one export at a time need each export to arrive atomically, as a single file
    or an `export_date=<day>` folder moved into place. A micro-batch may contain several exports.

    Attributes:
        path: The input folder or file.
        files_per_batch: Maximum files per micro-batch. Set only if no export spans multiple files.
        poll_interval: Trigger interval, such as '5 minutes'. If unset, the job processes the
            available data and stops.
    """

    path: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream incoming Parquet files using the declared schema of `table`.

        Reports can arrive arbitrarily late, so state is never evicted and is stored in RocksDB.
        """
        reader = self._reader(with_settings(spark, ROCKSDB_STATE_SETTINGS)).schema(
            SCHEMAS[table]
        )
        return reader.parquet(files.escape_glob(spark, str(self.path)))

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Stream incoming CSV lines from `UploadFolder.scan`, plus an all-null heartbeat row.

        The heartbeat triggers a micro-batch on every poll, even if all new files are hidden from
        the file source.
        """
        heartbeat = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        lines = UploadFolder(spark, self.path).scan(self._reader(spark))
        return lines.unionByName(heartbeat.load().select(), allowMissingColumns=True)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the latest file.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_folder: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. The last micro-batch may be replayed after a restart."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", str(checkpoint_folder)).start()

    def feed(
        self,
        stream: DataFrame,
        out: TableStore,
        build_changes: Callable[[DataFrame], dict],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits each micro-batch to `out` exactly once.

        `build_changes(batch)` returns the keyword arguments for `TableStore.commit`. The batch ID
        is committed with the data, so replayed batches are skipped. The checkpoint is kept in the
        store's folder, since neither is usable without the other.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > out.notes.get("batch", -1):
                with job_scratch(out.spark):
                    out.commit(**build_changes(batch), notes={"batch": batch_id})
            else:
                # Stateful operators save their state only if their output is consumed.
                batch.write.format("noop").mode("append").save()

        return self.start(stream, process_batch, f"{out.root}/_stream", output_mode)
