from collections import Counter

import pytest
from pyspark.sql import functions as F

from rungboard.jobs import training
from rungboard.ladder import records
from rungboard.ladder.cleaning import clean_matches
from rungboard.learning import features
from rungboard.operators.joins import CardinalityError
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from tests.season import HISTORY, SEASON, STORES, match
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def season(spark) -> tuple:
    cleaned_matches = clean_matches(table(spark, "raw_matches", SEASON))
    ratings = [dict(zip(("version", "player", "rating"), row)) for row in HISTORY]
    lookup_tables = table(spark, "ratings", ratings), table(spark, "stores", STORES)
    return (
        records.build_results(cleaned_matches),
        records.build_entries(cleaned_matches),
        *lookup_tables,
    )


def test_builds_training_rows_for_season(season):
    rows = features.training_rows(features.traced_match_features(*season)).collect()
    assert Counter(row.target for row in rows) == {"win": 7, "draw": 4, "lose": 7}
    assert Counter(row.city for row in rows) == {"c1": 12, None: 6}
    p1_rows = [
        (r.tournament_id, r.faction, r.rating, r.target)
        for r in rows
        if r.player == "p1"
    ]
    assert_same_rows(
        p1_rows,
        [
            ("T20240731-1", "f1", 1404.695942, "win"),
            ("T20240731-1", "f1", 1404.695942, "draw"),
            ("T20240805-2", "f1", 1404.695942, "lose"),
            ("T20240820-1", "f1", 1424.600740, "win"),
            ("T20241105-2", "f1", 1404.701183, "lose"),
            ("T20241118-1", "f1", 1419.629702, "win"),
        ],
    )


def test_match_week_ratings_do_not_leak_into_features(season):
    results, entries, ratings, stores = season
    modified_ratings = ratings.withColumn(
        "rating", F.expr("IF(version >= '2024-11-04', 0, rating)")
    )
    match_features = features.pre_match_features(
        results, entries, modified_ratings, stores
    )
    november_ratings = match_features.where("event_date = '2024-11-05'").select(
        "rating_a", "rating_b"
    )
    assert collect_tuples(november_ratings) == [(1429.555208, 1424.600740)]


def test_duplicate_lookup_keys_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    december = day("2024-12-02")
    january = day("2025-01-06")
    entry = {"tournament_id": "T", "game": "Liga", "event_date": day("2025-02-03")}
    folder = write_tables(
        tmp_path / "state",
        results=[match("T", "x", "y")],
        entries=[{**entry, "player": player} for player in "xyyzz"],
        ratings=[
            {"player": "x", "version": version, "rating": float(rating)}
            for rating, version in enumerate([december, january, day("2024-08-05")] * 2)
        ],
    )
    output_store = TableStore(spark, tmp_path / "out")
    with pytest.raises(CardinalityError):
        training.run_training_rows(Tables(spark, folder), output_store, strict=True)
    assert not (tmp_path / "out").exists()
    training.run_training_rows(Tables(spark, folder), output_store)
    player_ratings = output_store.read("training_rows").select("player", "rating")
    assert_same_rows(player_ratings, [("x", 0.0), ("y", None)])
    conflicts = [("entry", "T", "y", None, 2), ("rating", None, "x", december, 2)]
    assert_same_rows(output_store.read("lookup_conflicts"), conflicts)


def test_split_deduplicates_rows_and_stratifies_exactly(
    spread_spark, messy_folder, tmp_path
):
    state = Tables(spread_spark, messy_folder)
    training.run_training_rows(state, TableStore(spread_spark, tmp_path))
    store = TableStore(spread_spark, tmp_path)
    training.run_split(store)
    rows = training.read_split(store).collect()
    distinct_rows = (
        connect_duckdb(messy_folder, "build_training_rows")
        .view("build_training_rows")
        .distinct()
    )
    assert_same_rows([row[:-2] for row in rows], distinct_rows.fetchall())
    assert all((row.fold is None) == (row.split == "test") for row in rows)
    row_counts = Counter((row.target, row.fold) for row in rows)
    for target, total in Counter(row.target for row in rows).items():
        fold_sizes = [row_counts[target, fold] for fold in range(5)]
        assert (
            sum(fold_sizes) == 3 * total // 4 and max(fold_sizes) - min(fold_sizes) <= 1
        )
