"""Check audits and reports against hand-computed values, on a small dataset with quality issues."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rungboard.plans import named_queries
from tests.season import match
from tests.support import assert_same_rows, day, collect_tuples, write_tables

V1, V2, MONTH = map(day, ("2024-12-02", "2024-12-16", "2025-01-01"))
WEEK_1, WEEK_2, WEEK_5 = map(day, ("2025-01-06", "2025-01-13", "2025-02-03"))
EXPORT_1 = day("2025-01-20")
EXPORT_2 = day("2025-02-04")
OLD, OTHER, NEW = "T250106", "T250113", "T250203"

# Ana is rated SCALE points above Bea, so her expected score is 10/11.
SCALE = 1135.77
ANA, BEA = 1400 + SCALE, 1400.0


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


TABLES = {
    "players": rows(
        "player name", ("a", "Ana"), ("a", "Bea"), ("b", "Bea"), ("c", " ÁNA ")
    ),
    "stores": rows("store region city", ("s1", "north", "n"), ("s1", "south", "m")),
    "entries": rows(
        "tournament_id event_date store game player faction",
        *(
            (OLD, WEEK_1, "s1", "Liga", *player_faction)
            for player_faction in ("af", "bg", "bg", ("bye", None))
        ),
        *(
            (OTHER, WEEK_2, "s2", "Liga", *player_faction)
            for player_faction in ("af", "bf")
        ),
    ),
    "results": [
        *[match(OLD, "a", "b", 20, 0)] * 2,
        match(OLD, "b", "bye", 0, 0, round_no=2),
        match(OTHER, "a", "b", 1, 2),
    ],
    "ratings": rows(
        "version player rating",
        *((V1, *row) for row in (("a", 1400.0), ("b", 1500.0), ("c", None))),
        *((V2, *row) for row in (("a", ANA), ("b", BEA), ("b", 9.0))),
    ),
    "raw_matches": [
        match(OLD, "a", "b", 20, 0, export_date=EXPORT_1, name_a="Ana"),
        match(OLD, "a", "b", 20, 0, export_date=EXPORT_1, status="Anulado"),
        match(OLD, "a", "b", 20, 0, export_date=EXPORT_2, name_a="Ana"),
        match(OLD, "a", "b", 2, 0, export_date=EXPORT_2, name_a="ana"),
        match(OLD, "x", "b", 2, 0, export_date=EXPORT_2),
        match(NEW, "a", "x", 1, 2, export_date=EXPORT_2, name_a=None),
    ],
}

EXPECTED = {
    "weekly_period_summary": [(WEEK_1, 1, 2, 3, 1, 4), (WEEK_5, 2, 2, 2, 1, 1)],
    "export_quality_report": [(EXPORT_1, 2, 1, 0, 1, 0), (EXPORT_2, 4, 4, 3, 3, 1)],
    "ignored_corrections": [
        (3, EXPORT_2, OLD, 1, "a", "b", 2, 0, "changed_score"),
        (4, EXPORT_2, OLD, 1, "x", "b", 2, 0, "new_match"),
    ],
    "double_booked_players": [(OLD, 1, "b", 2, 0)],
    "player_name_conflicts": [("a", "Ana", 2, 0, True), ("a", "ana", 1, 3, False)],
    "duplicate_player_accounts": [("a", "Ana", "a", 2), ("c", " ÁNA ", "a", 2)],
    "player_experience": [("a", 43, False, 20), ("x", 0, True, 40)],
    "match_rating_changes": [
        (5, "a", "a", "x", ANA, 1400.0, 10 / 11, 0.0, 0.75, 20, -150 / 11),
        (5, "b", "x", "a", 1400.0, ANA, 1 / 11, 1.0, 0.75, 40, 300 / 11),
    ],
    "latest_ratings": [
        (2, "c", V1, None, True, False, 20241202),
        (3, "a", V2, ANA, True, True, 20241216),
        (4, "b", V2, BEA, True, True, 20241216),
        (5, "b", V2, 9.0, False, True, 20241216),
    ],
    "rating_movers": [
        (V2, "up", 1, "a", ANA, SCALE),
        (V2, "down", 1, "b", BEA, -100.0),
    ],
    "rating_drift": [
        (V1, 2, 1450.0, 50.0, 1400.0, 1500.0, 2, 0),
        (V2, 2, 1400 + SCALE / 2, SCALE / 2, BEA, ANA, 0, 2),
    ],
    "rating_calibration": [(1100, 2, 10 / 11, 0.5, (1 + 100) / 121 / 2)],
    "biggest_upsets": [(MONTH, 1, OTHER, 1, "b", "a", SCALE)],
    "player_match_history": [
        (OLD, 1, "a", "a", "b", 20, 0, "win", 2, WEEK_1, "f"),
        (OLD, 1, "b", "b", "a", 0, 20, "lose", 2, WEEK_1, "g"),
        (OLD, 2, "a", "b", "bye", 0, 0, "draw", 1, WEEK_1, "g"),
        (OLD, 2, "b", "bye", "b", 0, 0, "draw", 1, WEEK_1, None),
        (OTHER, 1, "a", "a", "b", 1, 2, "lose", 1, WEEK_2, "f"),
        (OTHER, 1, "b", "b", "a", 2, 1, "win", 1, WEEK_2, "f"),
    ],
    "player_careers": [
        ("a", 1, 0, 1, 2, 1, WEEK_1, WEEK_2, "f", ANA, V2),
        ("b", 1, 0, 1, 2, 1, WEEK_1, WEEK_2, "f", 1500.0, V1),
    ],
    "store_activity_rollup": [
        ("all", None, None, None, 4, 2, 2),
        ("region", "north", None, None, 2, 1, 2),
        ("region", None, None, None, 2, 1, 2),
        ("city", "north", "n", None, 2, 1, 2),
        ("city", None, None, None, 2, 1, 2),
        ("store", "north", "n", "s1", 2, 1, 2),
        ("store", None, None, "s2", 2, 1, 2),
    ],
    "faction_share_by_city": [
        *(("n", *share) for share in (("f", 0.25), ("g", 0.5), (None, 0.25))),
        *((None, *share) for share in (("f", 1.0), ("g", 0.0), (None, 0.0))),
    ],
    "faction_share_by_week": [
        (WEEK_1, "f", 1, 1 / 3, None),
        (WEEK_1, "g", 2, 2 / 3, None),
        (WEEK_2, "f", 2, 1.0, 1 / 3),
        (WEEK_2, "g", 0, 0.0, 2 / 3),
    ],
    "faction_matchups": [
        ("f", "g", 1, 0, 0, 1.0),
        ("g", "f", 0, 0, 1, 0.0),
        ("f", "f", 1, 0, 1, 0.5),
    ],
    "faction_performance": [
        ("f", 3, (2 * ANA + BEA) / 3, 2 / 3, 7 / 11),
        ("g", 1, BEA, 0.0, 1 / 11),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("reports"), **TABLES)

    def run_query(name: str) -> list[tuple]:
        return collect_tuples(named_queries()[name](spark, folder))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
