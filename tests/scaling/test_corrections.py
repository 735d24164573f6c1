from rungboard.ladder.cleaning import clean_matches
from rungboard.ladder.corrections import upsert_results_with_actions, get_latest_reports
from rungboard.ladder.records import missing_entries
from rungboard.sources import scratch
from tests.scaling.plans import record_plan_operators, get_plan_operators
from tests.season import match
from tests.support import table, collect_tuples

EXPORT = [match("T240805", "a", "b"), match("T240805", "a", "c", round_no=None)]


def test_upsert_joins_reports_to_stored_results_once(spread_spark, monkeypatch, capsys):
    cleaned_df = clean_matches(table(spread_spark, "raw_matches", EXPORT))
    reports_df = scratch.materialize(get_latest_reports(cleaned_df))
    stored_results = [
        match("T240805", "a", "c", 0, 2, round_no=None),
        *[match(None, "a", "d")] * 2,
    ]
    plans = record_plan_operators(monkeypatch, capsys, scratch, "_write_and_read")
    actions_df = upsert_results_with_actions(
        reports_df, table(spread_spark, "results", stored_results)
    )
    actual = sorted(collect_tuples(actions_df.select("player_b", "action")))
    assert actual == [("b", "inserted"), ("c", "updated"), ("d", "kept"), ("d", "kept")]
    assert [plan.count("Exchange") for plan in plans] == [2]


def test_finds_missing_entries_in_one_shuffle(spread_spark, capsys):
    entries_df = table(
        spread_spark, "entries", [{"tournament_id": "T240805", "player": "b"}] * 2
    )
    missing_df = missing_entries(
        clean_matches(table(spread_spark, "raw_matches", EXPORT)), entries_df
    )
    assert get_plan_operators(missing_df, capsys).count("Exchange") == 1
    assert sorted(row.player for row in missing_df.collect()) == ["a", "c"]
