from dataclasses import replace
from datetime import timedelta

import pytest

from rungboard.config import UPDATE_RULE
from rungboard.jobs import publish, update
from rungboard.jobs.backfill import run_backfill, run_rerate
from rungboard.ladder.history import get_snapshot
from rungboard.operators.joins import CardinalityError
from rungboard.plans import ladder
from rungboard.reports.audits import find_state_inconsistencies
from rungboard.sources import files
from rungboard.sources.schemas import STATE_TABLES
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from tests.season import RUN_DATE, SEASON, SUMMER_MATCHES, UPDATED_RATINGS, match
from tests.support import (
    Stop,
    assert_same_rows,
    day,
    crash_at_call,
    table,
    collect_tuples,
    write_tables,
)

# With a nine-game threshold, p1 and p2 count as experienced after the summer matches.
RULE = replace(UPDATE_RULE, seasoned_games=9)

NEXT_DAY = RUN_DATE + timedelta(1)


@pytest.fixture(scope="module")
def summer(spark) -> Tables:
    state = Tables(spark)
    run_backfill(table(spark, "raw_matches", SUMMER_MATCHES), state)
    return state


@pytest.fixture(scope="module")
def autumn(spark, summer) -> Tables:
    state = summer.branch()
    export = table(spark, "raw_matches", [*SEASON, match("no date", "p1", "p2")])
    assert update.run_update(export, state, RUN_DATE, RULE)
    return state


def sizes(state: Tables) -> list[int]:
    return [state.read(name).count() for name in STATE_TABLES]


def test_new_tournaments_are_rated_in_one_period_with_experience_based_k(
    summer, autumn
):
    assert_same_rows(get_snapshot(autumn.ratings), UPDATED_RATINGS)
    assert [new - old for new, old in zip(sizes(autumn), sizes(summer))] == [
        1,
        4,
        2,
        6,
        2,
    ]
    assert collect_tuples(autumn.read("undated_matches").select("reason")) == [
        ("bad_date",)
    ]


def test_rerun_does_not_rate_matches_twice(spark, autumn):
    state = autumn.branch()
    export = table(spark, "raw_matches", SEASON)
    assert not update.run_update(export, state, RUN_DATE, RULE)
    assert state.commit_no == 0
    assert update.run_update(export, state, NEXT_DAY, RULE)
    assert_same_rows(get_snapshot(state.ratings, NEXT_DAY), UPDATED_RATINGS)
    assert [new - old for new, old in zip(sizes(state), sizes(autumn))] == [
        0,
        0,
        0,
        6,
        0,
    ]


def test_new_matches_with_stale_run_date_raise(spark, autumn):
    export = table(spark, "raw_matches", [match("T241119", "p1", "p2")])
    with pytest.raises(update.StaleRunDateError):
        update.run_update(export, autumn.branch(), RUN_DATE)


def test_failed_update_preserves_previous_state(spark, summer, tmp_path, monkeypatch):
    export = table(spark, "raw_matches", SEASON)
    summer.branch(tmp_path).commit()
    crash_at_call(monkeypatch, files, "create_text", 1)
    with pytest.raises(Stop):
        update.run_update(export, Tables(spark, tmp_path), RUN_DATE, RULE)
    assert sizes(Tables(spark, tmp_path)) == sizes(summer)
    update.run_update(export, Tables(spark, tmp_path), RUN_DATE, RULE)
    assert_same_rows(get_snapshot(Tables(spark, tmp_path).ratings), UPDATED_RATINGS)


def test_cached_experience_is_invalidated_when_results_change(spark, summer):
    state = summer.branch()
    update.run_update(table(spark, "raw_matches", SEASON), state, RUN_DATE, RULE)
    update.run_upsert(
        table(spark, "raw_matches", [match("T241118", "x", "y", 20, 0)]), state
    )
    export = table(spark, "raw_matches", [match("T241119", "x", "z")])
    update.run_update(export, state, NEXT_DAY, RULE)
    new_player_ratings = get_snapshot(state.ratings).where("player IN ('x', 'y', 'z')")
    assert_same_rows(new_player_ratings, [("x", 1410.0), ("z", 1380.0)])


def test_ambiguous_latest_ratings_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    duplicate_ratings = [
        {"version": RUN_DATE, "player": p, "rating": r}
        for p in "xz"
        for r in (1400.0, 9.0)
    ]
    state = Tables(spark, write_tables(tmp_path, ratings=duplicate_ratings))
    export = table(spark, "raw_matches", [match("T241119", "x", "y")])
    with pytest.raises(CardinalityError):
        update.run_update(export, state, NEXT_DAY, strict=True)
    assert not state.unused_folders()
    update.run_update(export, state, NEXT_DAY)
    assert collect_tuples(state.read("ambiguous_ratings")) == [("x", RUN_DATE, 2)]
    assert_same_rows(
        get_snapshot(state.ratings), [("x", 1420.0), ("y", 1380.0), ("z", 1400.0)]
    )


def test_pending_tournaments_are_rated_once_and_byes_are_ignored(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        entries=[{"tournament_id": "T1", "player": player} for player in "xyz"],
        results=[match("T1", "x", "y"), match("T1", "z", "bye")],
        ratings=[{"version": RUN_DATE, "player": "z", "rating": 1500.0}],
    )
    assert update.run_pending(Tables(spark, folder), NEXT_DAY)
    assert not update.run_pending(Tables(spark, folder), NEXT_DAY)
    state = Tables(spark, folder)
    assert_same_rows(
        get_snapshot(state.ratings), [("x", 1420.0), ("y", 1380.0), ("z", 1500.0)]
    )
    assert collect_tuples(state.ledger) == [("T1", NEXT_DAY)]


@pytest.mark.parametrize("name", ["players", "entries", "results", "ledger"])
def test_merge_is_idempotent(spark, messy_folder, tmp_path, name):
    merge = getattr(ladder, f"merge_{name}")
    merged = collect_tuples(merge(spark, messy_folder, tmp_path).drop("is_new"))
    merge(spark, messy_folder, tmp_path)
    assert_same_rows(Tables(spark, tmp_path).read(name).drop("row_seq"), merged)


def test_merges_add_each_export_once_in_any_order(spark, tmp_path):
    initial_tables = {
        "entries": [{"tournament_id": "T250101", "player": "x"}],
        "results": [match("T250101", "x", "x")],
        "ledger": [{"tournament_id": "T250101", "computed_on": RUN_DATE}],
    }
    first, second = (
        write_tables(
            tmp_path / tournament_id,
            raw_matches=[match(tournament_id, "x", "x")],
            **initial_tables,
        )
        for tournament_id in ("T250102", "T250103")
    )
    for folder, merge_order in (
        (first, initial_tables),
        (first, initial_tables),
        (second, reversed(initial_tables)),
    ):
        for name in merge_order:
            getattr(ladder, f"merge_{name}")(spark, folder, tmp_path / "out")
    for name in initial_tables:
        merged = Tables(spark, tmp_path / "out").read(name).select("tournament_id")
        assert_same_rows(merged, [("T250101",), ("T250102",), ("T250103",)])


@pytest.mark.parametrize(
    "jobs", ["rerate update", "upsert update pending", "upsert rerate pending update"]
)
def test_match_is_stored_and_rated_exactly_once_across_jobs(spark, summer, jobs):
    state = summer.branch()
    export = table(spark, "raw_matches", [match("T241118", "x", "y")])
    job_runners = {
        "rerate": lambda _: run_rerate(export, state),
        "upsert": lambda _: update.run_upsert(export, state),
        "update": lambda run_date: update.run_update(export, state, run_date),
        "pending": lambda run_date: update.run_pending(state, run_date),
    }
    for day_offset, job in enumerate(jobs.split()):
        job_runners[job](RUN_DATE + timedelta(day_offset))
    assert state.results.where("player_a = 'x'").count() == 1
    new_player_ratings = get_snapshot(state.ratings).where("player IN ('x', 'y')")
    assert_same_rows(new_player_ratings, [("x", 1420.0), ("y", 1380.0)])
    assert (
        collect_tuples(find_state_inconsistencies(*map(state.read, STATE_TABLES))) == []
    )


def test_incremental_update_appends_only_new_players(spark, summer):
    state = summer.branch()
    update.run_update(table(spark, "raw_matches", SEASON), state, RUN_DATE)
    existing_paths = state.written("players").paths
    update.run_update(
        table(spark, "raw_matches", [match("T241119", "p1", "z")]), state, NEXT_DAY
    )
    assert state.written("players").paths[:-1] == existing_paths
    assert (
        state.players.count() == state.players.select("player").distinct().count() == 7
    )


def test_upsert_is_idempotent(spark, messy_folder, tmp_path):
    first = ladder.upsert_corrected_results(spark, messy_folder, tmp_path)
    second = ladder.upsert_corrected_results(spark, messy_folder, tmp_path)
    assert {row.action for row in first.collect()} == {
        "kept",
        "inserted",
        "updated",
        "unchanged",
    }
    assert {row.action for row in second.collect()} == {"kept", "unchanged"}
    assert_same_rows(Tables(spark, tmp_path).results, first.drop("action"))


def test_retry_after_publish_failure_publishes_without_rerating(
    spark, summer, tmp_path, monkeypatch
):
    uploads_dir, state_dir, boards_dir = (
        tmp_path / name for name in ("uploads", "state", "boards")
    )
    uploads_dir.mkdir()
    header = [name for name in SEASON[0] if name != "export_date"]
    lines = [",".join(str(row[name]) for name in header) for row in SEASON[-4:]]
    (uploads_dir / "r_20241119.csv").write_text(
        "\n".join([",".join(header), *lines, "too,short"])
    )
    summer.branch(state_dir).commit()

    crash_at_call(monkeypatch, publish, "publish_boards", 1)
    with pytest.raises(Stop):
        publish.run_update_and_publish(
            spark, uploads_dir, state_dir, boards_dir, RUN_DATE, rule=RULE
        )
    publish.run_update_and_publish(
        spark, uploads_dir, state_dir, boards_dir, RUN_DATE, rule=RULE
    )

    assert Tables(spark, state_dir).commit_no == 2
    assert Tables(spark, state_dir).read("broken_lines").count() == 1
    expected_full_board = [
        (n, f"Name {p.title()}", p, "", round(r, 1))
        for n, (p, r) in enumerate(UPDATED_RATINGS, 1)
    ]
    assert (
        collect_tuples(TableStore(spark, boards_dir).read("full"))
        == expected_full_board
    )
    # p5 has been inactive for 91 days and p4 for 92.
    active_board = TableStore(spark, boards_dir).read("active").select("rank", "player")
    assert collect_tuples(active_board) == [(1, "p2"), (2, "p1"), (3, "p6"), (4, "p5")]


def test_publish_boards_accepts_custom_version_date_and_inactivity_limit(spark, summer):
    output_store = TableStore(spark)
    publish.publish_boards(
        summer, output_store, publish.BOARDS, day("2024-07-29"), day("2024-08-21"), 1
    )
    expected_full_board = [(1, "p1"), (2, "p3"), (3, "p2"), (3, "p5"), (5, "p4")]
    assert (
        collect_tuples(output_store.read("full").select("rank", "player"))
        == expected_full_board
    )
    assert collect_tuples(output_store.read("active").select("rank", "player")) == [
        (1, "p1"),
        (2, "p5"),
    ]
