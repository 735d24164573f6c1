from rungboard.jobs import replay
from rungboard.jobs.sweep import sweep_rules
from rungboard.ladder.cleaning import clean_matches
from rungboard.sources.store import TableStore
from tests.scaling.plans import record_plan_operators
from tests.season import match
from tests.support import table


def test_inactive_players_are_merged_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    plans = record_plan_operators(monkeypatch, capsys, replay, "_write_snapshot")
    raw_matches = table(
        spark, "raw_matches", [match("T240805", "a", "b"), match("T240812", "c", "d")]
    )
    metrics = sweep_rules(
        clean_matches(raw_matches), TableStore(spark, tmp_path)
    ).collect()
    assert {(row.matches, row.mean_squared_error) for row in metrics} == {(2, 0.25)}
    assert plans[-1][:2] == ["SortMergeJoin", "FileScan"]
