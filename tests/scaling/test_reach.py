import random

from pyspark.sql import functions as F

from rungboard.operators import reach
from rungboard.operators.graph import estimate_neighbourhood_sizes
from rungboard.sources.scratch import Scratch
from tests.support import assert_same_rows, create_df, collect_tuples
from tests.test_network import find_k_hop_neighbours

EDGE_SCHEMA = "player_a string, player_b string"


def test_sliced_sketches_match_full_hll_with_bounded_shuffle_bytes_per_edge(
    spark, monkeypatch
):
    rng = random.Random(1)
    players = [f"p{i}" for i in range(900)]
    shuffle_bytes = []
    pairs = {tuple(sorted(rng.sample(players, 2))) for _ in range(18_000)}
    edges_df = create_df(spark, EDGE_SCHEMA, sorted(pairs))
    original_repartition = type(edges_df).repartitionById

    def record_shuffle_bytes(messages_df, *args):
        shuffle_bytes.append(
            messages_df.agg(
                F.expr("sum(length(registers || sources || steps))")
            ).first()[0]
        )
        return original_repartition(messages_df, *args)

    monkeypatch.setattr(type(edges_df), "repartitionById", record_shuffle_bytes)
    monkeypatch.setattr(reach, "CHUNK_BYTES", 1 << 17)
    with Scratch(spark) as scratch:
        graph = reach.IndexedGraph(edges_df, 11, scratch)
        actual = graph.players.join(graph.estimated_reach(2), "number").select(
            "player", "estimate"
        )
        actual = collect_tuples(actual)
    assert max(shuffle_bytes) < 200 * 2 * len(pairs)

    neighbourhoods = [
        (player, " ".join(members))
        for player, members in find_k_hop_neighbours(pairs, 2).items()
    ]
    members_df = create_df(
        spark, "player string, ball string", neighbourhoods
    ).selectExpr("player", "explode(split(ball, ' ')) AS member")
    full_sketches_df = members_df.groupBy("player").agg(
        F.hll_sketch_agg("member", 11).alias("ball")
    )
    expected_df = full_sketches_df.selectExpr(
        "player", "hll_sketch_estimate(hll_union(ball, ball))"
    )
    assert sorted(actual) == sorted(collect_tuples(expected_df))


def test_small_neighbourhoods_are_exact(spread_spark):
    pairs = [*((f"leaf{n}", "hub") for n in range(180)), *zip("abcde", "bcdef")]
    actual_df = estimate_neighbourhood_sizes(
        create_df(spread_spark, EDGE_SCHEMA, pairs), 3
    ).select("player", "reach")
    assert_same_rows(
        actual_df,
        [
            (player, len(members))
            for player, members in find_k_hop_neighbours(pairs, 3).items()
        ],
    )
