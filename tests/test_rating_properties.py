"""Tests for rating rule invariants that must hold for any set of matches."""

import random

import pytest

from rungboard.config import FIXED_K_RULE
from rungboard.functions.dates import parse_tournament_date, week_start
from rungboard.jobs.update import run_update
from rungboard.ladder.cleaning import clean_matches
from rungboard.ladder.history import get_snapshot
from rungboard.ladder.rating import PeriodRater, count_pairings
from rungboard.sources.tables import Tables
from tests.season import HISTORY, SUMMER_MATCHES
from tests.support import assert_same_rows, create_df, table, collect_tuples

MATCH_SCHEMA = "player_a string, player_b string, score_a int, score_b int"


@pytest.fixture(params=[1, 2])
def period(request) -> tuple[list[tuple], list[tuple]]:
    """Return random matches between distinct players and widely varying opening ratings."""
    rng = random.Random(request.param)
    players = [f"p{i}" for i in range(15)]
    matches = [
        (*rng.sample(players, 2), rng.randint(-1, 3), rng.randint(0, 3))
        for _ in range(200)
    ]
    return matches, [
        (player, rng.gauss(1400, 10 ** rng.randint(1, 6)), 0) for player in players
    ]


def closing(spark, matches: list[tuple], opening_ratings: list[tuple]) -> list[tuple]:
    opening_df = create_df(
        spark, "player string, rating double, games long", opening_ratings
    )
    pairings_df = count_pairings(create_df(spark, MATCH_SCHEMA, matches))
    return collect_tuples(PeriodRater(FIXED_K_RULE).close(pairings_df, opening_df))


def test_fixed_k_rating_changes_are_zero_sum(spark, period):
    matches, opening_ratings = period
    closing_total = sum(
        rating for _, rating, _ in closing(spark, matches, opening_ratings)
    )
    assert closing_total == pytest.approx(
        sum(rating for _, rating, _ in opening_ratings), abs=1e-6
    )


def test_period_ratings_are_invariant_to_match_order_and_sides(spark, period):
    matches, opening_ratings = period
    swapped = [(b, a, score_b, score_a) for a, b, score_a, score_b in reversed(matches)]
    assert_same_rows(
        closing(spark, swapped, opening_ratings),
        closing(spark, matches, opening_ratings),
    )


def test_fixed_k_weekly_updates_match_backfill(spark, empty_folder):
    state = Tables(spark, empty_folder).branch()
    export_df = table(spark, "raw_matches", SUMMER_MATCHES)
    for (week,) in sorted(
        collect_tuples(clean_matches(export_df).select("week").distinct())
    ):
        cumulative_df = export_df.where(
            week_start(parse_tournament_date("tournament_id")) <= week
        )
        run_update(cumulative_df, state, week, FIXED_K_RULE)
    backfilled = [row[1:] for row in HISTORY if row[0] == week and row[1] != "p6"]
    assert_same_rows(get_snapshot(state.ratings), backfilled)
