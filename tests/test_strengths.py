"""Fitted values must satisfy the equations that define them, checked with NumPy."""

import math
from collections import Counter

import numpy as np
import pytest

from rungboard.learning import strengths
from rungboard.plans.inputs import read_rated_league_matches
from rungboard.sources.tables import Tables
from tests.season import match
from tests.support import connect_duckdb, create_df, collect_tuples, write_tables

SCALE = 1135.77
RATED_MATCH_SCHEMA = "rating_a double, rating_b double, score_a int, score_b int"


@pytest.fixture(params=["medium_folder", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def win_probability(rating_diff):
    return (1 + np.tanh(rating_diff * math.log(10) / SCALE / 2)) / 2


def assert_order_independent(spark, folder: str) -> None:
    fitted_rows = collect_tuples(
        strengths.fit_order_independent_ratings(Tables(spark, folder).results)
    )
    ratings = {player: value for player, value, _ in fitted_rows}
    sides = (
        connect_duckdb(folder, "contested_sides").sql("FROM contested_sides").fetchall()
    )
    implied_ratings = dict.fromkeys(ratings, 1400.0)
    for player, opponent, games_won, games_lost in sides:
        margin_factor = (
            0.75
            if abs(games_won - games_lost) == 1 and min(games_won, games_lost) > 0
            else 1
        )
        actual_score = (np.sign(games_won - games_lost) + 1) / 2
        implied_ratings[player] += (
            40
            * margin_factor
            * (actual_score - win_probability(ratings[player] - ratings[opponent]))
        )
    assert ratings == pytest.approx(implied_ratings, abs=0.05)
    assert np.mean(list(ratings.values())) == pytest.approx(1400, abs=0.05)
    assert {player: n for player, _, n in fitted_rows} == Counter(
        side[0] for side in sides
    )


def test_order_independent_ratings_satisfy_fixed_point_equations(spark, folder):
    assert_order_independent(spark, folder)


def test_order_independent_ratings_with_repeated_pairing_and_winless_player(
    spark, tmp_path
):
    rematches = [match(f"T{n}", "x", "y", 2, 3 * (n % 3 == 0)) for n in range(5000)]
    losses = [match(f"T{n}", f"p{n % 300}", "loser") for n in range(5000)]
    results = [*rematches, *losses, match("T", "p1", "x")]
    assert_order_independent(spark, write_tables(tmp_path, results=results))


def test_fitted_scale_minimises_log_loss(spark, medium_folder):
    rated_matches = (
        connect_duckdb(medium_folder, "forecastable_matches")
        .sql("FROM forecastable_matches")
        .df()
    )

    def log_loss(scale: float) -> float:
        log_odds = (
            (rated_matches.rating_a - rated_matches.rating_b) * math.log(10) / scale
        )
        return np.mean(np.logaddexp(0, log_odds) - rated_matches.earned_a * log_odds)

    fit = strengths.fit_rating_scale(
        read_rated_league_matches(spark, medium_folder)
    ).first()
    assert fit.matches == len(rated_matches)
    assert fit.fitted_loss == pytest.approx(log_loss(fit.scale), 1e-12)
    assert fit.current_loss == pytest.approx(log_loss(SCALE), 1e-12)
    assert log_loss(fit.scale) < min(
        log_loss(fit.scale * 0.99999), log_loss(fit.scale * 1.00001)
    )


@pytest.mark.parametrize(
    "rows, scale",
    [
        ([(1500.0, 1400.0, 2, 0)] * 10 + [(1400.0, 1500.0, 2, 0)], pytest.approx(100)),
        ([(1500.0, 1400.0, 2, 0), (1400.0, 1400.0, 0, 2)], None),
        ([(1500.0, 1400.0, 0, 2), (1e9, 1400.0, 1, 1)], None),
        ([(1500.0, 1400.0, 2, 0), (1500.0, 1400.0, 0, 2)], None),
        ([], None),
    ],
    ids=[
        "ten to one",
        "favourites always win",
        "favourites lose",
        "even",
        "no matches",
    ],
)
def test_fitted_scale_is_null_unless_finite_optimum_exists(spark, rows, scale):
    fit = strengths.fit_rating_scale(create_df(spark, RATED_MATCH_SCHEMA, rows)).first()
    assert (fit.matches, fit.scale, fit.fitted_loss is None) == (
        len(rows),
        scale,
        scale is None,
    )
    assert math.isfinite(fit.current_loss) if rows else fit.current_loss is None


def test_faction_strengths_minimise_regularised_loss(spark, folder):
    matches = read_rated_league_matches(spark, folder)
    fitted_rows = collect_tuples(strengths.fit_faction_strength(matches))
    bonus = {faction: strength - 1400 for faction, _, strength in fitted_rows}
    rated_matches = (
        connect_duckdb(folder, "forecastable_matches")
        .sql(
            """SELECT faction_a, faction_b, rating_a - rating_b, earned_a FROM forecastable_matches
           WHERE faction_a IS NOT NULL AND faction_b IS NOT NULL"""
        )
        .fetchall()
    )
    gradient = {faction: value / 10_000 for faction, value in bonus.items()}
    for a, b, rating_diff, actual_score in rated_matches:
        slope = (
            (win_probability(rating_diff + bonus[a] - bonus[b]) - actual_score)
            * math.log(10)
            / SCALE
        )
        gradient[a] += slope
        gradient[b] -= slope
    assert gradient and max(map(abs, gradient.values())) < 1e-9
    assert {faction: n for faction, n, _ in fitted_rows} == Counter(
        f for row in rated_matches for f in row[:2]
    )
