import random

from rungboard.operators import arcs, graph, hot_keys
from rungboard.sources.scratch import Iterate
from tests.scaling.plans import record_plan_operators
from tests.support import create_df, collect_tuples

EDGE_SCHEMA = "player_a int, player_b int, weight long"


def test_full_vote_count_shuffles_only_votes(spread_spark, monkeypatch, capsys):
    plans = record_plan_operators(monkeypatch, capsys, Iterate, "advance")
    graph.propagate_labels(
        create_df(spread_spark, EDGE_SCHEMA, [(1, 2, 1), (2, 3, 1), (1, 3, 1)])
    )
    assert plans[1].count("Exchange") == 1


def test_incremental_and_full_vote_counts_produce_same_labels(spark, monkeypatch):
    rng = random.Random(8)
    pairs = {tuple(sorted(rng.sample(range(1, 12), 2))) for _ in range(14)}
    edges = [(*pair, rng.randint(1, 2)) for pair in pairs] + [
        (0, n, 1) for n in range(1, 12)
    ]
    monkeypatch.setattr(graph, "_FULL_COUNT_SHARE", -1)
    expected = sorted(
        collect_tuples(graph.propagate_labels(create_df(spark, EDGE_SCHEMA, edges)))
    )
    monkeypatch.setattr(graph, "_FULL_COUNT_SHARE", 1)
    # Lower the thresholds so player 0 is treated as a hot key, alongside two regular buckets.
    monkeypatch.setattr(arcs, "MIN_ARCS_PER_BUCKET", len(edges))
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 1)
    assert (
        sorted(
            collect_tuples(graph.propagate_labels(create_df(spark, EDGE_SCHEMA, edges)))
        )
        == expected
    )
