from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rungboard.jobs.publish import publish_state
from rungboard.plans import named_queries
from rungboard.sources import files
from rungboard.sources.schemas import STORED_TABLES, SchemaMismatchError
from rungboard.sources.scratch import Scratch, get_shared_folder
from rungboard.sources.store import ConcurrentCommitError, TableStore
from rungboard.sources.tables import Tables
from tests.support import (
    Stop,
    arrow_table,
    assert_same_rows,
    crash_at_call,
    table,
    write_tables,
)


def ids(spark, folder, table_name: str) -> list[int]:
    return sorted(
        row.id for row in TableStore(spark, folder).read(table_name).collect()
    )


def test_commit_replaces_appends_and_preserves_other_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit(replace=dict.fromkeys("abc", spark.range(2)), notes={"kept": 1})
    store.commit(
        replace={"a": store.read("a").where("id = 1")}, append={"b": store.read("b")}
    )
    assert [ids(spark, tmp_path, name) for name in "abc"] == [[1], [0, 0, 1, 1], [0, 1]]
    assert TableStore(spark, tmp_path).notes == {"kept": 1}
    assert len(store.unused_folders()) == 1


def test_failed_or_interrupted_commits_are_not_visible_to_readers(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, tmp_path)
    store.commit(replace={"a": spark.range(1)})
    failing_df = spark.range(1, numPartitions=1).select(
        F.raise_error(F.lit("no")).cast("long")
    )
    with pytest.raises(Exception, match="no"):
        store.commit(append={"a": spark.range(5), "b": failing_df.toDF("id")})
    crash_at_call(monkeypatch, files, "create_text", 1)
    with pytest.raises(Stop):
        store.commit(append={"a": spark.range(5)})
    assert ids(spark, tmp_path, "a") == [0]
    store.commit(append={"a": spark.range(1, 2)})
    assert ids(spark, tmp_path, "a") == [0, 1]


def test_store_provides_snapshot_isolation_and_rejects_stale_commits(spark, tmp_path):
    TableStore(spark, tmp_path).publish("a", spark.range(1))
    stale_store = TableStore(spark, tmp_path)
    concurrent_store = TableStore(spark, tmp_path)
    concurrent_store.publish("a", spark.range(3))
    assert stale_store.read("a").count() == 1
    with pytest.raises(ConcurrentCommitError):
        stale_store.publish("a", spark.range(9))
    assert ids(spark, tmp_path, "a") == [0, 1, 2]


def test_store_is_relocatable(spark, tmp_path):
    TableStore(spark, tmp_path / "old place").publish("a", spark.range(2))
    assert ids(spark, (tmp_path / "old place").rename(tmp_path / "new place"), "a") == [
        0,
        1,
    ]


def test_publish_state_copies_exactly_and_supports_in_place_overwrite(
    spark, messy_folder, tmp_path
):
    source = Tables(spark, messy_folder)
    state = Tables(spark, tmp_path)
    publish_state(source, state)
    publish_state(state, state)
    for name in STORED_TABLES:
        assert_same_rows(
            Tables(spark, tmp_path).read(name), source.read(name), tolerance=0
        )
    assert all("/version=" in path for path in state.ratings.inputFiles())


def test_schema_mismatch_is_rejected_before_any_write(spark, tmp_path):
    source_folder = write_tables(tmp_path / "source")
    pq.write_table(
        arrow_table("players", []).drop_columns("team"),
        f"{source_folder}/players.parquet",
    )
    state = Tables(spark, tmp_path / "state")
    with pytest.raises(SchemaMismatchError, match="team"):
        publish_state(Tables(spark, source_folder), state)
    with pytest.raises(SchemaMismatchError, match="computed_on"):
        state.publish(
            "ledger", table(spark, "ledger", []).withColumn("computed_on", F.lit("x"))
        )
    assert not (tmp_path / "state").exists()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        uri, *_ = scratch.keep(spark.range(3)).inputFiles()
        path = Path(uri.removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.exists()


COMMITTING_QUERIES = [
    "backfill_ratings",
    "update_and_publish_leaderboards",
    "rate_pending_tournaments",
    "upsert_corrected_results",
    "merge_players",
    "merge_results",
    "split_training_rows",
    "match_features",
    "stream_new_results",
]


@pytest.mark.parametrize("name", COMMITTING_QUERIES)
def test_committing_job_cleans_up_scratch_tables(spark, empty_folder, tmp_path, name):
    def list_scratch_tables() -> list[str]:
        return files.glob(spark, f"{get_shared_folder(spark)}/{{table,scratch}}-*")

    tables_before = list_scratch_tables()
    result_df = named_queries()[name](spark, empty_folder, tmp_path)
    assert list_scratch_tables() == tables_before
    assert result_df.collect() == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_session = Mock(conf={})
    mock_session.sparkContext.master = "yarn"
    mock_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)
    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    get_shared_folder(mock_session)
    mock_session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
