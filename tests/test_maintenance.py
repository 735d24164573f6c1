"""Tests for undo, repair, account merging, validation and publishing, with hand-computed results."""

import pytest
from pyspark.errors import StreamingQueryException

from rungboard.jobs import maintenance
from rungboard.ladder.accounts import InvalidAliases
from rungboard.plans import ladder, streams
from rungboard.sources.tables import Tables
from rungboard.streaming import ladder as streamed
from tests.season import match
from tests.support import (
    Stop,
    assert_same_rows,
    day,
    create_df,
    crash_at_call,
    collect_tuples,
    write_tables,
)

V1, V2, V3 = map(day, ("2025-01-05", "2025-01-19", "2025-02-02"))
HEADER = "tournament_id,status,game,player_a,name_a,player_b,score_a,score_b"
ALIAS_SCHEMA = "player string, merged_into string"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def ratings(*values: tuple) -> list[dict]:
    return rows("version player rating", *values)


def make_upload_rows(export_date, *lines: str) -> list[dict]:
    return rows(
        "export_date file_name line",
        *((export_date, f"{export_date}.csv", line) for line in lines),
    )


def test_undo_removes_latest_run_and_is_idempotent(spark, tmp_path):
    duplicate_match = match("new", "x", "z")
    folder = write_tables(
        tmp_path,
        entries=rows("tournament_id player", ("old", "x"), ("new", "x"), (None, "x")),
        results=[
            match("old", "x", "y", 2, 1),
            duplicate_match,
            duplicate_match,
            match(None, "x", "x"),
        ],
        ratings=ratings(
            (V1, "x", 1415.0), (V2, "x", 1450.0), (V2, "x", 9.0), (V2, "y", None)
        ),
        ledger=rows(
            "tournament_id computed_on",
            ("old", V1),
            ("old", V2),
            ("new", V2),
            (None, V2),
        ),
    )
    state = Tables(spark, folder)
    expected = [
        ("x", 1450.0, V1, 1415.0, 3, 3),
        ("y", *[None] * 3, 0, 3),
        ("z", *[None] * 3, 2, 0),
    ]
    assert_same_rows(maintenance.run_undo(state, V2), expected)
    expected_counts = {
        "entries": 1,
        "results": 1,
        "ratings": 1,
        "ledger": 2,
        "undone_results": 3,
    }
    assert {
        name: state.read(name).count() for name in expected_counts
    } == expected_counts
    assert maintenance.run_undo(state, V2).isEmpty() and state.commit_no == 1


def test_repair_fixes_all_tables_and_is_idempotent(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        players=rows("player name", ("x", "first"), ("x", "second")),
        entries=rows("tournament_id player", *[("T250105", "x")] * 3),
        results=[
            match("T250105", "x", "y"),
            match("T250105", "x", "bye"),
            match(None, "x", "w"),
        ],
        ratings=ratings(
            (V1, "x", 1500.0), (V1, "x", 9.0), (V3, "x", None), (V2, "z", None)
        ),
        ledger=rows("tournament_id computed_on", (None, V2), (None, V1)),
    )
    state = Tables(spark, folder)
    expected = [
        ("players", None, "x", None, None, "deduplicated", 1),
        ("players", None, "y", None, None, "added", 0),
        ("players", None, "z", None, None, "added", 0),
        ("entries", "T250105", "x", None, None, "deduplicated", 2),
        ("entries", "T250105", "y", V1, None, "added", 0),
        ("ratings", None, "x", V1, 1500.0, "deduplicated", 1),
        ("ratings", None, "x", V2, 1500.0, "added", 0),
        ("ratings", None, "x", V3, 1500.0, "filled", 0),
        ("ratings", None, "z", V2, 1400.0, "filled", 0),
        ("ratings", None, "z", V3, 1400.0, "added", 0),
        ("ledger", None, None, V1, None, "deduplicated", 1),
    ]
    assert_same_rows(maintenance.run_repair(state), expected)
    assert collect_tuples(state.read("repaired_players")) == [("x", "second", None)]
    assert (
        maintenance.run_repair(state).isEmpty()
        and state.read("repaired_ratings").count() == 3
    )


def test_merges_ids_differing_only_by_leading_zeros(spark, tmp_path):
    entry_rows = ("T250106", "07", "a"), ("T250106", "007", "b")
    folder = write_tables(
        tmp_path,
        players=rows("player name", ("7", "short"), ("007", "long"), ("7 ", "other")),
        entries=rows("tournament_id player faction", *entry_rows),
        results=[
            match("T250106", "7", "bye"),
            match("T250106", "07", "007"),
            match("T", "7", "x"),
        ],
    )
    state = Tables(spark, folder)
    merged = [(player_id, "007", 3, 2, 1440.0) for player_id in ("7", "07", "007")]
    unmerged = [
        ("7 ", "7 ", 1, 0, 1400.0),
        ("x", "x", 1, 0, 1400.0),
        ("bye", "bye", 1, 1, 1380.0),
    ]
    assert_same_rows(maintenance.run_merge_accounts(state), merged + unmerged)
    assert_same_rows(
        state.players["player", "name"], [("007", "long"), ("7 ", "other")]
    )
    assert collect_tuples(state.entries["player", "faction"]) == [("007", "b")]
    assert collect_tuples(state.ledger) == [("T250106", day("2025-01-13"))]


def test_chained_and_duplicate_aliases_preserve_result_count(spark, tmp_path):
    results = [match("T250106", player_id, "x") for player_id in "abf"]
    state = Tables(spark, write_tables(tmp_path, results=results))
    aliases_df = create_df(
        spark, ALIAS_SCHEMA, ["ab", "ab", "bc", "cd", "de", "ef", "ff"]
    )
    for _ in range(2):
        report_df = maintenance.run_merge_accounts(state, aliases_df)
        assert collect_tuples(state.results["player_a", "player_b"]) == [("f", "x")] * 3
        assert set(collect_tuples(report_df["merged_into", "rating"])) == {
            ("f", 1460.0),
            ("x", 1340.0),
        }


@pytest.mark.parametrize(
    "pairs, fault",
    [
        (["ab", "ba"], "cycle"),
        (["ab", "bc", "cd", "db"], "cycle"),
        (["ab", "ac"], "several targets"),
        ([("a", None)], "lack an id"),
    ],
)
def test_invalid_aliases_raise_without_committing(spark, empty_folder, pairs, fault):
    state = Tables(spark, empty_folder).branch()
    with pytest.raises(InvalidAliases, match=fault):
        maintenance.run_merge_accounts(state, create_df(spark, ALIAS_SCHEMA, pairs))
    assert state.commit_no == 0


def test_validation_flags_only_rated_players_with_multiple_names_or_ratings(
    spark, tmp_path
):
    player_names = ("x", "Ana"), ("x", ""), ("x", "Ana"), ("new", "A"), ("new", "B")
    lines = (
        f"T250201,Reportado,Liga,{player},{name},y,2,0" for player, name in player_names
    )
    rating_rows = ratings(
        (V1, "x", 1.0), (V1, "x", 1.0), (V2, "x", 1.0), *[(V1, "y", None)] * 2
    )
    folder = write_tables(
        tmp_path, export_lines=make_upload_rows(V3, HEADER, *lines), ratings=rating_rows
    )
    assert_same_rows(
        ladder.validate_regular_run(spark, folder), [("x", 2, V2, 1), ("y", 1, V1, 2)]
    )


def test_leaderboard_csv_round_trips_special_characters(spark, tmp_path):
    special_id = ' 0"7,\r\n'
    rating_rows = ratings(
        (V1, "NA", 1e7), (V1, special_id, 1400.26), (V1, "unrated", None)
    )
    folder = write_tables(
        tmp_path, ratings=rating_rows, players=rows("player name", ("NA", "ana, é"))
    )
    expected = [
        ("full", 1, 1, "Ana, É", "NA", "", 1e7),
        ("full", 2, 2, None, special_id, "", 1400.3),
        ("full", 3, None, None, "unrated", "", None),
    ]
    assert_same_rows(ladder.export_leaderboards_csv(spark, folder), expected)


def test_crash_between_rating_and_publishing_loses_no_leaderboards(
    spark, tmp_path, monkeypatch
):
    win_line = "T250118,Reportado,Liga,x,Ana,y,2,0"
    lines = (
        make_upload_rows(V1, HEADER, win_line)
        + make_upload_rows(V2, HEADER, win_line)
        + make_upload_rows(V3, HEADER)
    )
    folder = write_tables(
        tmp_path, export_lines=lines, ratings=ratings((V1, "idle", 1500.0))
    )
    crash_at_call(monkeypatch, streamed, "publish_boards", 1)
    with pytest.raises(StreamingQueryException, match=Stop.__name__):
        streams.stream_uploads_to_leaderboards(spark, folder, tmp_path / "out")
    leaderboards_df = streams.stream_uploads_to_leaderboards(
        spark, folder, tmp_path / "out"
    )
    full_rows = [
        ("full", 1, "idle", 1500.0),
        ("full", 2, "x", 1420.0),
        ("full", 3, "y", 1380.0),
    ]
    expected = [*full_rows, ("active", 1, "x", 1420.0), ("active", 2, "y", 1380.0)]
    assert_same_rows(
        leaderboards_df.drop("name", "team"),
        [(date, *row) for date in (V2, V3) for row in expected],
    )
    uploads_df = (
        Tables(spark, tmp_path / "out").read("uploads").select("export_date", "reason")
    )
    assert_same_rows(uploads_df, [(V1, "stale_date"), (V2, None), (V3, None)])
