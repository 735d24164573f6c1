from dataclasses import replace

import pytest

from rungboard.config import FIXED_K_RULE
from rungboard.jobs import replay
from rungboard.jobs.backfill import run_backfill, run_seed
from rungboard.sources.tables import Tables
from tests.season import HISTORY, SEASON, match
from tests.support import (
    Stop,
    assert_same_rows,
    day,
    crash_at_call,
    table,
    collect_tuples,
)


def history(spark, folder):
    return Tables(spark, folder).ratings.drop("row_seq")


def test_interrupted_backfill_commits_nothing_and_resumes(spark, tmp_path, monkeypatch):
    rows = [*SEASON, match("no date", "p1", "p2")]
    writes = crash_at_call(monkeypatch, replay, "_write_snapshot", 4)
    with pytest.raises(Stop):
        run_backfill(table(spark, "raw_matches", rows), Tables(spark, tmp_path))
    assert Tables(spark, tmp_path).commit_no == 0

    run_backfill(
        table(spark, "raw_matches", rows).repartition(3), Tables(spark, tmp_path)
    )
    assert len(writes) == 4 + 3
    assert_same_rows(history(spark, tmp_path), HISTORY)
    state = Tables(spark, tmp_path)
    row_counts = {
        "players": 6,
        "entries": 18,
        "results": 10,
        "ledger": 7,
        "undated_matches": 1,
    }
    assert {name: state.read(name).count() for name in row_counts} == row_counts
    entry = state.entries.where(
        "tournament_id = 'T20240731-1' AND player = 'p1'"
    ).first()
    assert entry.faction == "f1"


def test_changed_matches_or_rule_invalidate_weekly_checkpoints(spark, tmp_path):
    def compute_winner_rating(score_b: int, k: int) -> float:
        raw_matches = table(
            spark, "raw_matches", [match("T240805", "x", "y", 2, score_b)]
        )
        run_backfill(
            raw_matches, Tables(spark, tmp_path), replace(FIXED_K_RULE, k_factor=k)
        )
        return max(row.rating for row in history(spark, tmp_path).collect())

    assert compute_winner_rating(score_b=0, k=40) == 1420
    assert compute_winner_rating(score_b=1, k=40) == 1415
    assert compute_winner_rating(score_b=1, k=20) == 1407.5


def test_self_match_counts_once_and_duplicate_row_counts_twice(spark, tmp_path):
    rows = [match("T240805", "x", "x"), *[match("T240805", "y", "bye")] * 2]
    run_backfill(table(spark, "raw_matches", rows), Tables(spark, tmp_path))
    closing = history(spark, tmp_path).where("version = '2024-08-05'").drop("version")
    assert_same_rows(closing, [("x", 1420.0), ("y", 1440.0), ("bye", 1360.0)])


def test_seed_bye_filter_is_case_sensitive(spark, tmp_path):
    players = table(
        spark, "players", [{"player": id} for id in ("x", "x", "bye", "BYE")]
    )
    run_seed(players, Tables(spark, tmp_path), day("2025-01-01"), 1000)
    expected = [(day("2025-01-01"), player, 1000.0) for player in ("BYE", "x")]
    assert sorted(collect_tuples(history(spark, tmp_path))) == expected
