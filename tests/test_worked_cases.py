"""Check queries against hand-computed values, on tables with ties, nulls, byes and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import product

import pytest

from rungboard.plans import named_queries
from rungboard.reports.activity import last_played
from rungboard.reports.factions import faction_score_intervals
from tests.season import match
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    table,
    collect_tuples,
    write_tables,
)

# The third tournament is 91 days after the second, and the fourth 92.
D1, D2, D3, D4 = map(day, ("2025-01-06", "2025-01-14", "2025-04-15", "2025-04-16"))
V1, V2, V3 = map(day, ("2025-01-05", "2025-01-13", "2025-02-03"))
WEEK_0, WEEK_1, WEEK_2 = map(day, ("2025-04-28", "2025-05-05", "2025-05-12"))
EXPORT_1 = day("2025-05-06")
EXPORT_2 = day("2025-05-13")

FACTIONS = {"a": "f", "b": "g", "c": "g"}
TOURNAMENTS = [
    ("T1", D1, "s1", "a b c bye"),
    ("T2", D2, "s2", "a b b"),
    ("T3", D3, "s2", "a c"),
    ("T4", D4, "s1", "b"),
]
VERSIONS = {
    V1: {"a": 1500.0, "b": 1400.0, "c": None},
    V2: {"a": 1500.0, "b": 1500.0},
    V3: {"a": 1480.0, "b": 1520.0, "c": 1480.0},
}
# Forty games, enough for both players to reach the experience threshold.
HIGH_SCORE_MATCH = match(
    "T250505", "x", "y", 30, 10, format="A", faction_a="f", faction_b="g"
)

TABLES = {
    "entries": [
        {
            "tournament_id": tournament_id,
            "event_date": event_date,
            "store": store,
            "game": "Liga",
            "player": player,
        }
        | {"faction": FACTIONS.get(player)}
        for tournament_id, event_date, store, players in TOURNAMENTS
        for player in players.split()
    ],
    "results": [
        match("T1", "a", "b"),
        match("T1", "c", "bye"),
        match("T1", "a", "c", 2, 1, round_no=2),
        *[match("T2", "a", "b", 0, 2)] * 2,
        match("T3", "a", "c", 1, 1),
    ],
    "ratings": [
        {"version": version, "player": player, "rating": rating}
        for version, ratings in VERSIONS.items()
        for player, rating in ratings.items()
    ],
    "players": [
        {"player": p, "team": t} for p, t in zip("abc", (" Reds", "Blues", "reds"))
    ],
    "ledger": [
        {"tournament_id": tournament_id, "computed_on": V3}
        for tournament_id in ("T1", "T2", "T3", "T9")
    ],
    "stores": [{"store": "s1", "city": "n"}, {"store": "s2", "city": "m"}],
    "raw_matches": [
        HIGH_SCORE_MATCH | {"export_date": EXPORT_1},
        match("T250504", "x", "b", status="Pendiente", export_date=EXPORT_1),
        HIGH_SCORE_MATCH | {"export_date": EXPORT_2},
        match("T250512", "y", "z", name_a="renamed", export_date=EXPORT_2),
        match("T250504", "x", "b", None, None, export_date=EXPORT_2),
    ],
}


def winner_residual(rating_deficit: float, scale: float = 1135.77) -> float:
    """Return one minus the expected score of a winner rated `rating_deficit` below the opponent."""
    return 1 - 1 / (1 + 10 ** (rating_deficit / scale))


# The scores of a and b oscillate around their fixed point, damped by 0.85 per iteration after the first.
STEADY_STATE_SCORE = 0.135 / 0.2775
TOP_SCORE = (
    STEADY_STATE_SCORE + (0.05 + 0.85 * 2 / 3 - STEADY_STATE_SCORE) * (-0.85) ** 19
)

EXPECTED = {
    "win_streaks": [("a", 2, D1, 0), ("b", 1, D2, 1), ("c", 0, None, 0)],
    "win_graph_rank": [("a", TOP_SCORE), ("b", 0.95 - TOP_SCORE), ("c", 0.05)],
    "tournament_standings": [
        ("T1", "a", 2, 2.0, 1.0, 1),
        ("T1", "c", 2, 1.0, 2.0, 2),
        ("T1", "b", 1, 0.0, 2.0, 3),
        ("T2", "b", 1, 1.0, 0.0, 1),
        ("T2", "a", 1, 0.0, 1.0, 2),
        ("T3", "a", 1, 0.5, 0.5, 1),
        ("T3", "c", 1, 0.5, 0.5, 1),
    ],
    "tournament_field_strength": [
        ("T1", 3, 1, 4300 / 3, 1400.0, 1500.0),
        ("T2", 2, 0, 1450.0, 1450.0, 1500.0),
        ("T3", 2, 0, 1480.0, 1480.0, 1480.0),
        ("T4", 1, 0, 1520.0, 1520.0, 1520.0),
    ],
    "player_retention": [
        (day("2025-01-01"), month_offset, 3, active_players, active_players / 3)
        for month_offset, active_players in enumerate([3, 0, 0, 3])
    ],
    "weekly_active_players": [
        (D1 + timedelta(weeks=week), *metrics)
        for week, metrics in enumerate(
            [
                (3, 3, 3, 0),
                (2, 0, 3, 0),
                *[(0, 0, 3, 0)] * 11,
                (0, 0, 2, 1),
                (3, 0, 3, 0),
            ]
        )
    ],
    "rank_history": [
        (V1, "a", 1500.0, 1, None),
        (V1, "b", 1400.0, 2, None),
        (V1, "c", None, None, None),
        (V2, "a", 1500.0, 1, 0),
        (V2, "b", 1500.0, 1, 1),
        (V3, "a", 1480.0, 2, -1),
        (V3, "b", 1520.0, 1, 0),
        (V3, "c", 1480.0, 2, None),
    ],
    "rating_history_intervals": [
        ("a", V1, V3, 1500.0, 2),
        ("a", V3, None, 1480.0, 1),
        ("b", V1, V2, 1400.0, 1),
        ("b", V2, V3, 1500.0, 1),
        ("b", V3, None, 1520.0, 1),
        ("c", V1, V3, None, 1),
        ("c", V3, None, 1480.0, 1),
    ],
    "city_leaderboards": [
        ("m", 1, "a", 1480.0),
        ("m", 1, "c", 1480.0),
        ("n", 1, "b", 1520.0),
    ],
    "team_standings": [("blues", 1, 1520.0, "b", 1), ("reds", 2, 1480.0, "a", 2)],
    # Faction f scores 2.5 of 4 against g, an advantage of 1/8.
    "best_faction_by_store": [
        ("s1", "f", 0.5 + 3 / 6 / 8, 1),
        ("s1", "g", 0.5 - 2 / 6 / 8, 2),
        ("s2", "f", 0.5 + 1 / 2 / 8, 1),
        ("s2", "g", 0.5 - 1 / 2 / 8, 2),
    ],
    "state_integrity_audit": [
        ("no_results", "T4", None),
        ("not_in_ledger", "T4", None),
        ("ledger_only", "T9", None),
        ("not_registered", None, "bye"),
        ("never_rated", None, "bye"),
    ],
    "entry_rating_changes": [
        ("T1", "a", D1, V1, 1500.0, V2, 1500.0, 0.0),
        ("T1", "b", D1, V1, 1400.0, V2, 1500.0, 100.0),
        ("T1", "c", D1, V1, None, V3, 1480.0, None),
        ("T2", "a", D2, V2, 1500.0, V3, 1480.0, -20.0),
        ("T2", "b", D2, V2, 1500.0, V3, 1520.0, 20.0),
        ("T3", "a", D3, V3, 1480.0, None, None, None),
        ("T3", "c", D3, V3, 1480.0, None, None, None),
        ("T4", "b", D4, V3, 1520.0, None, None, None),
    ],
    "stream_activity_spells": [
        ("a", D1, D3, 3),
        ("b", D1, D2, 2),
        ("b", D4, D4, 1),
        ("c", D1, D1, 1),
        ("c", D3, D3, 1),
    ],
    "backfill_by_format": [
        ("A", "x", 1440.0, 2),
        ("A", "y", 1360.0, 2),
        (None, "y", 1420.0, 1),
        (None, "z", 1380.0, 1),
    ],
    "backfill_with_experience": [
        *zip([WEEK_0] * 3, "xyz", (1400.0, 1400.0, 1400.0)),
        *zip([WEEK_1] * 3, "xyz", (1440.0, 1360.0, 1400.0)),
        *zip(
            [WEEK_2] * 3,
            "xyz",
            (1440.0, 1360 + 20 * winner_residual(40), 1400 - 40 * winner_residual(40)),
        ),
    ],
    "rerate_after_corrections": [
        ("x", 1420.0, 1, WEEK_1),
        ("y", 1380 + 40 * winner_residual(20), 2, WEEK_2),
        ("z", 1400 - 40 * winner_residual(20), 1, WEEK_2),
    ],
    "rating_parameter_sweep": [
        (k, scale, margin, 3, (0.25 + 0.25 + winner_residual(k, scale) ** 2) / 3)
        for k, scale, margin in product((20, 40, 60), (400.0, 1135.77), (0.75, 1.0))
    ],
    "stream_rating_updates": [
        *(
            (export_date, *unchanged_rating)
            for export_date in (EXPORT_1, EXPORT_2)
            for unchanged_rating in VERSIONS[V3].items()
        ),
        *zip([EXPORT_1] * 2, "xy", (1420.0, 1380.0)),
        *zip(
            [EXPORT_2] * 3,
            "xyz",
            (1420.0, 1380 + 20 * winner_residual(20), 1400 - 40 * winner_residual(20)),
        ),
    ],
    "stream_new_results": [
        (0, EXPORT_1, "T250505", 1, "x", "y", 30, 10),
        (3, EXPORT_2, "T250512", 1, "y", "z", 2, 0),
    ],
    "stream_player_experience": [
        (EXPORT_1, "x", 0, 40, 40),
        (EXPORT_1, "y", 0, 40, 40),
        (EXPORT_2, "y", 40, 2, 20),
        (EXPORT_2, "z", 0, 2, 40),
    ],
    "stream_match_forecasts": [
        (0, "x", "y", 1400.0, 1400.0, 0.5, False),
        (1, "x", "b", 1400.0, 1520.0, 1 - winner_residual(120), False),
        (2, "x", "y", 1400.0, 1400.0, 0.5, False),
        (3, "y", "z", 1400.0, 1400.0, 0.5, False),
        (4, "x", "b", 1400.0, 1520.0, 1 - winner_residual(120), None),
    ],
    "stream_player_registry": [
        ("x", "name x", "name x", EXPORT_1, WEEK_1),
        ("y", "name y", "renamed", EXPORT_1, WEEK_2),
        ("z", "name z", "name z", EXPORT_2, WEEK_2),
    ],
    "stream_weekly_faction_counts": [
        (WEEK_1, "f", 1, 1, 0),
        (WEEK_1, "g", 1, 0, 0),
        (WEEK_2, None, 2, 1, 0),
    ],
    "stream_report_delays": [("T250504", EXPORT_1, EXPORT_2, 7)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently; running them sequentially would leave most cores idle."""
    folder = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(name: str) -> list[tuple]:
        return collect_tuples(named_queries()[name](spark, folder))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_player_is_active_after_91_idle_days_but_not_92(spark):
    entries = [
        {"player": "a", "event_date": D2},
        {"player": "b", "event_date": D2 - timedelta(1)},
    ]
    activity = last_played(
        table(spark, "entries", [*entries, {"player": "c"}]), as_of=D3
    )
    assert_same_rows(activity.drop("last_played"), [("a", 91, True), ("b", 92, False)])


def test_confidence_interval_for_extreme_rate_is_not_clipped_at_zero(spark):
    schema = """tournament_id string, player_a string, player_b string,
                 faction_a string, faction_b string, score_a int, score_b int"""
    outcomes = [("T0", 2)] + [(f"T{n}", 0) for n in range(1, 29)] + [("large", 0)] * 100
    league_matches = create_df(
        spark,
        schema,
        [
            (tournament_id, "x", "y", "f", None, score_a, 1)
            for tournament_id, score_a in outcomes
        ],
    )
    rate = 1 / 129
    std_error = ((1 - rate) ** 2 + 28 * rate**2 + (100 * rate) ** 2) ** 0.5 / 129
    expected = ("f", 129, 30, rate, rate - 1.96 * std_error, rate + 1.96 * std_error)
    assert_same_rows(
        faction_score_intervals(league_matches), [expected], tolerance=1e-6
    )
