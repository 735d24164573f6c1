from rungboard.config import UPDATE_RULE
from rungboard.jobs import replay
from rungboard.ladder.rating import PeriodRater
from rungboard.sources.store import TableStore
from tests.support import crash_at_call


def test_weekly_hot_key_detection_counts_only_frequent_players(
    spark, tmp_path, monkeypatch
):
    matches = spark.range(4000).selectExpr(
        "DATE '2025-01-06' + int(7 * (id DIV 2000)) AS week",
        "string(id) AS player_a",
        "IF(id < 1500, 'bye', string(-id)) AS player_b",
        "2 AS score_a",
        "0 AS score_b",
    )
    original = replay.hot_keys_by_piece
    row_counts = []

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(replay, "hot_keys_by_piece", record_row_count)
    monkeypatch.setattr(replay, "PAIRINGS_PER_BUCKET", 1000)
    advance_calls = crash_at_call(monkeypatch, PeriodRater, "advance", 0)
    closing = replay.replay_ladder(
        matches, TableStore(spark, tmp_path), UPDATE_RULE
    ).closing
    assert (
        row_counts == [1500]
        and [hot_keys for *_, hot_keys in advance_calls] == [["bye"]] * 2
    )
    assert closing.count() == 6501
