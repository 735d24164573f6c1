"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rungboard.jobs.summaries import update_rolling_players
from rungboard.plans import exports, factions, ratings, venues
from rungboard.reports.estimates import PERCENTILES, SKETCH_BITS, find_heavy_hitters
from rungboard.reports.factions import MIN_TOURNAMENTS
from rungboard.sources.store import TableStore
from tests.support import connect_duckdb, collect_tuples

WEEK = timedelta(days=7)


@pytest.fixture(params=["medium_folder", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, ids_by_group: dict[tuple, set]) -> None:
    expected = {
        key: pytest.approx(len(ids), rel=0.05, abs=1)
        for key, ids in ids_by_group.items()
    }
    assert {row[:-1]: row[-1] for row in collect_tuples(estimates)} == expected


def test_players_by_region(spark, folder):
    sides = connect_duckdb(folder, "clean_sides", "listed_stores").sql(
        """SELECT region, event_date, player FROM clean_sides AS c
           LEFT JOIN listed_stores AS s ON s.store IS NOT DISTINCT FROM c.store
           WHERE player <> 'bye'"""
    )
    players_by_group = defaultdict(set)
    for region, event_date, player in sides.fetchall():
        month = event_date.replace(day=1)
        players_by_group["region_month", region, month].add(player)
        players_by_group["region", region, None].add(player)
        players_by_group["month", None, month].add(player)
        players_by_group["all", None, None].add(player)
    assert_close_counts(
        venues.approx_players_by_region(spark, folder), players_by_group
    )


def test_rolling_players(spark, folder):
    attendance = connect_duckdb(folder, "attendance").sql(
        "SELECT store, event_date, player FROM attendance"
    )
    weekly = defaultdict(set)
    for store, event_date, player in attendance.fetchall():
        weekly[store, event_date - timedelta(event_date.weekday())].add(player)
    players_by_window = {
        (store, week): {
            p for n in range(13) for p in weekly.get((store, week - n * WEEK), ())
        }
        for store, week in weekly
        if store is not None
    }
    assert_close_counts(
        venues.approx_rolling_active_players(spark, folder), players_by_window
    )


def test_persisted_sketches_have_bounded_size_and_update_incrementally(spark):
    def make_weekly_entries(monday: str, start_id: int, end_id: int):
        return spark.range(start_id, end_id).selectExpr(
            "'online' AS store",
            f"DATE '{monday}' AS event_date",
            "string(id) AS player",
        )

    sketch_store = TableStore(spark)
    new_entries = make_weekly_entries("2025-01-13", 100_000, 400_000)
    update_rolling_players(make_weekly_entries("2025-01-06", 0, 200_000), sketch_store)
    estimates = sorted(
        collect_tuples(update_rolling_players(new_entries, sketch_store))
    )
    assert [row[-1] for row in estimates] == pytest.approx([200_000, 400_000], rel=0.03)
    assert (
        sorted(
            collect_tuples(
                update_rolling_players(new_entries.repartition(3), sketch_store)
            )
        )
        == estimates
    )
    max_sketch_bytes = (
        sketch_store.read("weekly_players").agg(F.max(F.length("sketch"))).first()[0]
    )
    assert max_sketch_bytes <= 8 << SKETCH_BITS


def test_rating_percentiles(spark, folder):
    history = connect_duckdb(folder, "rating_history").sql(
        """SELECT version, list(rating) FROM rating_history
           WHERE rating IS NOT NULL AND player <> 'bye' GROUP BY version"""
    )
    by_version = dict(history.fetchall())
    actual = sorted(collect_tuples(ratings.approx_rating_percentiles(spark, folder)))
    assert [row[:2] for row in actual] == [
        (v, p) for v in sorted(by_version) for p in PERCENTILES
    ]
    for version, percentile, player_count, rating in actual:
        values = by_version[version]
        assert player_count == len(values) and rating in values
        assert (
            sum(value < rating for value in values)
            <= (percentile / 100 + 0.005) * player_count + 1
        )
        assert (
            sum(value <= rating for value in values)
            >= (percentile / 100 - 0.005) * player_count - 1
        )


def test_heavy_hitters(spark, folder):
    rows = (
        connect_duckdb(folder)
        .sql("SELECT player_a, player_b, store FROM raw_matches")
        .fetchall()
    )
    ids_by_kind = {
        "player": [id for row in rows for id in row[:2]],
        "store": [row[2] for row in rows],
    }
    actual = collect_tuples(exports.approx_busiest_ids(spark, folder))
    for kind, ids in ids_by_kind.items():
        exact = Counter(id for id in ids if id is not None)
        estimated = {id: n for row_kind, id, n in actual if row_kind == kind}
        total = exact.total()
        assert estimated.keys() >= {id for id, n in exact.items() if n >= 0.005 * total}
        for id, n in estimated.items():
            assert exact[id] >= 0.004 * total and abs(n - exact[id]) <= 0.001 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    raw_matches = spark.range(400_000).selectExpr(
        "IF(id % 3 = 0, 'bye', string(id)) AS player_a",
        "IF(id < 4000, 'in', IF(id >= 396900, 'out', string(-id))) AS player_b",
        "string(NULL) AS store",
    )
    actual = {
        row.id: row.occurrences for row in find_heavy_hitters(raw_matches).collect()
    }
    assert actual == pytest.approx({"bye": 133_334, "in": 4000}, abs=800)


def test_score_intervals_match_tournament_cluster_bootstrap(spark, medium_folder):
    tournaments = (
        connect_duckdb(medium_folder, "league_sides")
        .sql(
            """SELECT faction, count(*) AS n, sum(earned) AS earned FROM league_sides
           WHERE contested AND tournament_id IS NOT NULL GROUP BY faction, tournament_id"""
        )
        .df()
    )
    rng = np.random.default_rng(6)
    for row in factions.faction_score_intervals(spark, medium_folder).collect():
        clusters = tournaments[tournaments.faction == row.faction]
        if len(clusters) < MIN_TOURNAMENTS:
            assert row.low is None and row.high is None
            continue
        weights = rng.multinomial(
            len(clusters), np.full(len(clusters), 1 / len(clusters)), size=4000
        )
        rates = (weights @ clusters.earned) / (weights @ clusters.n)
        bootstrap_interval = tuple(np.percentile(rates, [2.5, 97.5]))
        assert (row.low, row.high) == pytest.approx(
            bootstrap_interval, abs=0.5 * rates.std()
        )
