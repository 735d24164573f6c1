import pytest
from pyspark import SparkContext

from rungboard.config import FIXED_K_RULE
from rungboard.jobs import replay
from rungboard.sources.store import TableStore
from tests.support import Stop, crash_at_call


def test_buckets_are_sized_by_weekly_volume_and_stable_when_parallelism_changes(
    spark, tmp_path, monkeypatch
):
    matches_df = spark.range(30).selectExpr(
        "DATE '2025-01-06' + int(7 * (id % 3)) AS week",
        "string(id) AS player_a",
        "string(-1 - id) AS player_b",
        "2 AS score_a",
        "0 AS score_b",
    )
    monkeypatch.setattr(replay, "PAIRINGS_PER_BUCKET", 5)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    write_calls = crash_at_call(monkeypatch, replay, "_write_snapshot", 3)
    with pytest.raises(Stop):
        replay.replay_ladder(matches_df, TableStore(spark, tmp_path), FIXED_K_RULE)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    final_ratings_df = replay.replay_ladder(
        matches_df, TableStore(spark, tmp_path), FIXED_K_RULE
    ).closing
    assert [buckets.count for _, _, buckets in write_calls] == [2] * 5
    assert (
        sorted(row.rating for row in final_ratings_df.collect())
        == [1380] * 30 + [1420] * 30
    )
