"""Reports on the player-opponent graph, excluding byes, self-matches and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators import graph
from rungboard.operators.salting import salted_group_totals
from rungboard.operators.sides import (
    join_player_columns,
    filter_contested,
    unpivot_sides,
)
from rungboard.reports.players import head_to_head, opponent_pairs
from rungboard.sources.scratch import materialize


def player_pools(results: DataFrame) -> DataFrame:
    """Find the graph's connected components. Ratings are only comparable within a component."""
    return graph.connected_components(opponent_pairs(results)).toDF(
        "player", "pool", "pool_size"
    )


def win_graph_rank(
    results: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on a graph with one edge from loser to winner per match."""
    losses = F.expr("count_if(score < opponent_score) AS weight")
    edges = (
        unpivot_sides(filter_contested(results).distinct())
        .groupBy("player", "opponent")
        .agg(losses)
    )
    return graph.page_rank(edges, iterations, damping)


def opponent_reach(results: DataFrame, hops: int = 3) -> DataFrame:
    """Count each player's distinct opponents and estimate the players within `hops` edges."""
    sizes = graph.estimate_neighbourhood_sizes(opponent_pairs(results), hops)
    return sizes.withColumnRenamed("degree", "opponents")


def play_communities(results: DataFrame) -> DataFrame:
    """Detect communities of players who mostly play each other, using label propagation.

    Return each player's `community` (identified by its smallest player ID), the community size,
    the player's number of `matches`, and the share of those played within the community.
    """
    edge_exprs = "player AS player_a", "opponent AS player_b", "matches AS weight"
    edges = materialize(head_to_head(results).selectExpr(*edge_exprs))
    labels = graph.propagate_labels(edges)
    labelled_edges = unpivot_sides(join_player_columns(edges, labels))
    player_stats = labelled_edges.groupBy("player").agg(
        F.sum("weight").alias("matches"),
        F.expr(
            "sum(IF(label = opponent_label, weight, 0)) / sum(weight) AS inside_share"
        ),
    )
    community_aggs = {"community": F.min("player"), "community_size": F.count("*")}
    communities = salted_group_totals(labels, "label", "player", **community_aggs)
    return communities.drop("label").join(player_stats, "player")
