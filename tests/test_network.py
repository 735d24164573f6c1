"""Tests comparing match graph algorithms with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rungboard.operators.graph import propagate_labels
from rungboard.reports import network
from rungboard.sources.scratch import ConvergenceError
from tests.season import match
from tests.support import assert_same_rows, create_df, table, collect_tuples

IGNORED = [match("T", "alone", "bye"), match("T", "twin", "twin")]


def results(spark, edges):
    return table(spark, "results", [match(None, a, b) for a, b in edges] * 2 + IGNORED)


def find_k_hop_neighbours(edges, hops: int) -> dict[str, set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a] |= {a, b}
        neighbours[b] |= {a, b}
    reachable = neighbours
    for _ in range(hops - 1):
        reachable = {
            player: set().union(*map(reachable.get, adjacent))
            for player, adjacent in neighbours.items()
        }
    return reachable


def test_player_pools_handle_long_chains_stars_and_isolated_pairs(spark):
    chain = [f"c{i:03}" for i in range(200)]
    random.Random(3).shuffle(chain)
    leaves = [f"s{i:03}" for i in range(100)]
    edges = [*zip(chain, chain[1:]), *((leaf, "star") for leaf in leaves), ("😀", "ｚ")]
    expected = [
        (player, min(component), len(component))
        for component in (chain, [*leaves, "star"], ["😀", "ｚ"])
        for player in component
    ]
    assert_same_rows(network.player_pools(results(spark, edges)), expected)


def test_opponent_reach_approximates_breadth_first_search(spark):
    rng = random.Random(4)
    players = [f"p{i}" for i in range(2500)]
    edges = [rng.sample(players, 2) for _ in range(5000)] + [
        (p, "hub") for p in players[:400]
    ]
    edges += [("", "x"), ("x", "")]
    one_hop = find_k_hop_neighbours(edges, 1)
    three_hop = find_k_hop_neighbours(edges, 3)
    actual = collect_tuples(network.opponent_reach(results(spark, edges)))
    assert {player: n for player, n, _ in actual} == {
        p: len(adjacent) - 1 for p, adjacent in one_hop.items()
    }
    for player, _, reach in actual:
        assert reach == pytest.approx(len(three_hop[player]), rel=0.1, abs=1)


def test_detects_communities_despite_hub_connected_to_all_players(spark, spread_spark):
    clusters = [[f"{prefix}{i:02}" for i in range(12)] for prefix in "abcd"]
    rng = random.Random(5)
    internal_edges = [
        edge
        for cluster in clusters
        for edge in combinations(cluster, 2)
        if rng.random() < 0.7
    ]
    edges = [
        *internal_edges,
        ("a01", "b01"),
        ("c02", "d02"),
        *((p, "hub") for c in clusters for p in c),
    ]
    actual = network.play_communities(results(spark, edges)).collect()
    membership = {row.player: row.community for row in actual if row.player != "hub"}
    assert membership == {
        player: cluster[0] for cluster in clusters for player in cluster
    }
    labels = {row.player: row.community for row in actual}
    for row in actual:
        opponent_labels = [
            labels[b if a == row.player else a]
            for a, b in edges
            if row.player in (a, b)
        ]
        assert row.matches == len(opponent_labels)
        assert row.inside_share == pytest.approx(
            opponent_labels.count(row.community) / len(opponent_labels)
        )
        assert row.community_size == list(labels.values()).count(row.community)
    rerun_df = network.play_communities(results(spread_spark, edges[::-1]))
    assert_same_rows(rerun_df, [tuple(row) for row in actual])


def test_label_propagation_runs_until_convergence(spark):
    rng = random.Random(6)
    edges = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(220)}
    edges_df = create_df(
        spark, "player_a int, player_b int, weight long", [(*edge, 1) for edge in edges]
    )
    labels = dict(collect_tuples(propagate_labels(edges_df)))
    neighbours = find_k_hop_neighbours(edges, 1)
    for player, adjacent in neighbours.items():
        votes = Counter()
        for opponent in adjacent - {player}:
            votes[labels[opponent]] += math.ceil(
                1e6 / math.sqrt(len(neighbours[opponent]) - 1)
            )
        assert votes[labels[player]] == max(votes.values())
    with pytest.raises(ConvergenceError):
        propagate_labels(edges_df, max_passes=1)
