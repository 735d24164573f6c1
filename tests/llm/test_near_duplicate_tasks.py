from rungboard.llm import near_duplicates, union_find
from rungboard.llm.near_duplicates import NearDuplicateDetector
from rungboard.session import with_settings
from rungboard.sources import scratch
from tests.llm.corpus import table
from tests.support import assert_same_rows


def test_small_corpus_limits_files_and_python_tasks_to_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    file_counts = []
    partition_counts = []
    settings = {
        "spark.sql.shuffle.partitions": 3 * cores,
        "spark.sql.adaptive.enabled": "false",
    }
    original_write = scratch._write_and_read
    original_map_batches = union_find.map_batches

    def spy_write(*args):
        written_df = original_write(*args)
        file_counts.append(len(written_df.inputFiles()))
        return written_df

    def spy_map_batches(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_batches(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    for module in near_duplicates, union_find:
        monkeypatch.setattr(module, "map_batches", spy_map_batches)
    rows = [
        (n, " ".join(f"w{n // 2}-{i}" for i in range(40 + n % 2))) for n in range(200)
    ]
    groups_df = NearDuplicateDetector().groups(
        table(with_settings(spark, settings), rows).coalesce(cores)
    )
    assert_same_rows(
        groups_df, [(n, 36 + n % 2, n - n % 2, n % 2 == 0) for n in range(200)]
    )
    assert max(file_counts) <= cores and max(partition_counts) <= cores


def test_large_tables_retain_required_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    with scratch.Scratch(spark) as scratch_tables:
        scratch_tables.fit(2 * cores + 0.5)
        coalesced_df = scratch_tables.narrow(spark.range(1000, numPartitions=4 * cores))
        assert coalesced_df.rdd.getNumPartitions() == 2 * cores + 1
