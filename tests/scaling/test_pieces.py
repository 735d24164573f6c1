from pyspark.sql import functions as F

from rungboard.session import with_settings
from rungboard.sources import scratch


def test_each_task_reads_at_most_one_chunk(spark, monkeypatch):
    monkeypatch.setattr(scratch, "ROWS_PER_PIECE", 100)
    session = with_settings(spark, {"spark.sql.files.minPartitionNum": "1"})
    with scratch.Scratch(session) as scratch_dir:
        chunked_df = scratch_dir.keep_in_pieces(session.range(1000, numPartitions=1))
        partition_sizes_df = (
            session.range(0).union(chunked_df).groupBy(F.spark_partition_id()).count()
        )
        assert [size for _, size in partition_sizes_df.collect()] == [100] * 10
