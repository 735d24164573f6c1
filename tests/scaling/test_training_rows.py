import re

from rungboard.jobs import training
from rungboard.learning import features
from rungboard.operators import hot_keys
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from tests.support import assert_same_rows, crash_at_call


def test_training_rows_plan_shuffles_matches_three_times(
    spread_spark, small_folder, tmp_path, monkeypatch, capsys
):
    stage_calls = crash_at_call(monkeypatch, TableStore, "stage", 0)
    state = Tables(spread_spark, small_folder)
    output_store = TableStore(spread_spark, tmp_path)
    training.run_training_rows(state, output_store)
    capsys.readouterr()
    stage_calls[0][2].explain()
    plan_above_scan = re.split(
        r"FileScan parquet \[[^]]*score_a", capsys.readouterr().out
    )[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 3


def test_per_side_features_equal_per_match_features(
    spread_spark, messy_folder, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(hot_keys, "shuffle_partitions", lambda spark: 1000)
    state = Tables(spread_spark, messy_folder)
    inputs = state.results, state.entries, state.ratings, state.stores
    per_side = features.traced_training_rows(*inputs).collect()
    per_match = features.training_rows(
        features.traced_match_features(*inputs), "conflicts"
    ).collect()
    assert_same_rows([row[:-1] for row in per_side], [row[:-1] for row in per_match])
    actual, expected = (
        {key for row in rows for key in row.conflicts} for rows in (per_side, per_match)
    )
    assert actual and actual == expected
