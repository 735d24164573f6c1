import pytest

from rungboard.jobs import maintenance
from rungboard.sources.tables import Tables
from tests.season import match
from tests.support import Stop, crash_at_call, write_tables


def test_records_are_staged_but_not_committed_when_replay_fails(
    spark, tmp_path, monkeypatch
):
    tables = Tables(
        spark, write_tables(tmp_path, results=[match("T240805", "01", "1")])
    )
    crash_at_call(monkeypatch, maintenance, "replay_ladder", 1)
    stage_calls = crash_at_call(monkeypatch, tables, "stage", 0)
    with pytest.raises(Stop):
        maintenance.run_merge_accounts(tables)
    assert {name for name, _ in stage_calls} == {
        "results",
        "players",
        "entries",
        "ledger",
    }
    assert Tables(spark, tmp_path).commit_no == 0
