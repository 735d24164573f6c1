import pyarrow as pa

from rungboard.llm import tasks
from rungboard.llm.near_duplicates import NearDuplicateDetector
from rungboard.sources import scratch
from tests.llm.corpus import table
from tests.scaling.plans import record_plan_operators


def test_block_comparison_uses_single_python_worker(spark, monkeypatch, capsys):
    plans = record_plan_operators(monkeypatch, capsys, scratch, "_write_and_read")
    NearDuplicateDetector().groups(table(spark, [(1, "one text"), (2, "another text")]))
    (comparison_plan,) = (plan for plan in plans if "FlatMapGroupsInArrow" in plan)
    assert "MapInArrow" not in comparison_plan


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    schema = pa.schema({"bytes": pa.int64()})

    def measure_batches(batches):
        return (pa.record_batch([[batch.nbytes]], schema) for batch in batches)

    def get_max_batch_bytes() -> int:
        texts_df = spark.range(1000, numPartitions=1).selectExpr(
            "repeat('x', 12000) AS text"
        )
        return max(
            row.bytes
            for row in tasks.map_batches(texts_df, measure_batches, schema).collect()
        )

    with tasks.small_batches(spark):
        assert get_max_batch_bytes() < 1.1 * tasks.SMALL_BATCH_BYTES
    assert get_max_batch_bytes() > 12_000_000
