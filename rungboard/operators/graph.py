"""Graph algorithms implemented as iterative joins and aggregations.

Vertices are players. An undirected edge is a row of `player_a` and `player_b`. No step collects a
vertex's neighbours, so a hub's cost is proportional to its degree. Long-running algorithms
materialize every iteration, so losing an executor recomputes at most one.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.arcs import BucketedArcs
from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.operators.joins import lookup
from rungboard.operators.reach import IndexedGraph
from rungboard.operators.salting import salted_group_totals
from rungboard.operators.sides import join_player_columns, unpivot_sides
from rungboard.sources.scratch import Iterate, ConvergenceError, Scratch, materialize

# As long as the hash seed is unchanged, a hub merges with all its neighbours within two iterations.
_PASSES_PER_HASH = 5

# When a larger fraction of players changes label, an incremental recount saves nothing.
_FULL_COUNT_SHARE = 0.1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each player's `component`, identified by its smallest id, and the component's `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into its
    neighbour with the minimum hash. The graph shrinks geometrically, so the number of iterations is
    logarithmic, even for long chains, and each is cheaper than the last.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, contractions, iterations = (
            scratch.keep(edges),
            [],
            scratch.iterate(edges="count(*)"),
        )
        for i in count():
            contractions.append(
                scratch.keep(_min_hash_neighbours(edges, i // _PASSES_PER_HASH))
            )
            contracted = join_player_columns(edges, contractions[-1]).where(
                "root_a <> root_b"
            )
            endpoints = (
                "least(root_a, root_b) AS player_a",
                "greatest(root_a, root_b) AS player_b",
            )
            edges, metrics = iterations.advance(
                contracted.selectExpr(*endpoints).distinct()
            )
            if metrics["edges"] == 0:
                break
        roots = contractions.pop()
        for contraction in reversed(contractions):
            joined = lookup(
                contraction,
                roots.selectExpr("player AS root", "root AS last_root"),
                "root",
            )
            roots = joined.selectExpr("player", "coalesce(last_root, root) AS root")
        roots = materialize(roots)
    components = salted_group_totals(
        roots, "root", "player", component=F.min("player"), size=F.count("*")
    )
    return components.drop("root")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each player's `root`: the minimum-hash vertex among the player and its neighbours."""
    hashed_a, hashed_b = (
        f"struct(xxhash64('{seed}', {name}), {name} AS id)" for name in edges.columns
    )
    candidates = edges.selectExpr(
        "explode(array(player_a, player_b)) AS player",
        f"least({hashed_a}, {hashed_b}) AS lot",
    )
    return candidates.groupBy("player").agg(F.expr("min(lot).id AS root"))


def page_rank(links: DataFrame, passes: int, damping: float) -> DataFrame:
    """Return each player's PageRank `score` after a fixed number of iterations.

    `links` are directed from `player` to `opponent` and have a `weight`. Every player needs at
    least one outgoing link, even if its weight is 0. A player whose weights are all 0 is a sink,
    and its score is distributed evenly across all players.
    """
    iterations = Iterate(
        links.sparkSession,
        players="greatest(count(*), 1)",
        sinks="count_if(outgoing = 0)",
        into_sinks="coalesce(sum(IF(outgoing = 0, received, 0)), 0)",
    )
    agg_exprs = F.expr("sum(outgoing) AS outgoing"), F.expr("sum(received) AS received")
    with Scratch(links.sparkSession) as scratch:
        links = scratch.keep(links)
        initial = links.selectExpr("player", "weight AS outgoing", "0D AS received")
        state, metrics = iterations.advance(initial.groupBy("player").agg(*agg_exprs))
        # Each score is the uniform `base_score` plus the damped contributions of incoming links.
        arcs, base_score = (
            BucketedArcs(links.where("weight > 0"), scratch),
            1 / metrics["players"],
        )
        for _ in range(passes):
            share_sql = (
                f"try_divide({base_score}D + {damping}D * received, outgoing) AS share"
            )
            sink_mass = base_score * metrics["sinks"] + damping * metrics["into_sinks"]
            base_score = (1 - damping + damping * sink_mass) / metrics["players"]
            contributions = arcs.leaving(
                state.selectExpr("player", share_sql)
            ).selectExpr(
                "opponent AS player", "0L AS outgoing", "share * weight AS received"
            )
            terms = contributions.union(state.selectExpr("player", "outgoing", "0D"))
            state, metrics = iterations.advance(terms.groupBy("player").agg(*agg_exprs))
    return state.selectExpr("player", f"{base_score}D + {damping}D * received AS score")


def propagate_labels(edges: DataFrame, max_passes: int = 500) -> DataFrame:
    """Return each player's community `label`, using label propagation over edges with a `weight`.

    Each vote is divided by the square root of the voter's total weight, so that a hub cannot pull
    every player into its community. In each iteration, a quarter of the players, selected by hash,
    keep their labels, which prevents oscillation between neighbours. A player's votes are recounted
    only once enough neighbours have changed label to erase the margin (`lead`) of its preferred
    label. The result depends only on the edges and is a fixed point: no label would change.

    Raises:
        ConvergenceError: If the labels have not converged after `max_passes` iterations.
    """
    directed_edges = unpivot_sides(edges).select("player", "opponent", "weight")
    # Integer votes make the totals independent of summation order.
    vote_weights = directed_edges.groupBy("player").agg(
        F.expr("ceil(1e6 / sqrt(sum(weight))) AS voice")
    )
    initial_labels = (
        f"xxhash64(player) AS {name}" for name in ("held", "wanted", "label")
    )
    with Scratch(edges.sparkSession) as scratch:
        arcs = BucketedArcs(directed_edges, scratch)
        iterations = scratch.iterate(
            moved="avg(int(label <> held))",
            unsettled="count_if(label <> held OR label <> wanted)",
        )
        state = vote_weights.selectExpr("*", *initial_labels, "0L AS lead")
        state, _ = iterations.advance(
            state.repartition(arcs.buckets.count, "player"), arcs.buckets
        )
        count_votes = _count_all_votes
        for seed in range(max_passes):
            label_sql = (
                f"IF(pmod(xxhash64('{seed}', player), 4) = 0, held, wanted) AS label"
            )
            state, metrics = iterations.advance(
                count_votes(arcs, state).selectExpr("*", label_sql), arcs.buckets
            )
            if metrics["unsettled"] == 0:
                return materialize(state.select("player", "label"), edges.sparkSession)
            count_votes = (
                _count_all_votes
                if metrics["moved"] > _FULL_COUNT_SHARE
                else _recount_uncertain_votes
            )
    raise ConvergenceError("communities")


def _count_all_votes(arcs: BucketedArcs, state: DataFrame) -> DataFrame:
    """Recount the votes for every player."""
    neighbour_votes = arcs.leaving(state.select("player", "label", "voice"))
    return _update_preferred_labels(arcs, state, state, neighbour_votes)


def _recount_uncertain_votes(arcs: BucketedArcs, state: DataFrame) -> DataFrame:
    """Deduct the latest label changes from each margin, and recount players with no margin left."""

    def join_state(rows: DataFrame, *columns: str) -> DataFrame:
        player_state = state.select("player", *columns)
        return skew_aware_lookup(
            rows, player_state, "player", arcs.hubs, nulls_match=False
        )

    changes = arcs.leaving(
        state.where("label <> held").select("player", "held", "label", "voice")
    )
    changes = changes.selectExpr(
        "opponent AS player", "held", "label", "2 * weight * voice AS votes"
    )
    # Assume the worst case: votes move to the runner-up label and never away from it.
    loss_sql = "sum(votes * CASE wanted WHEN held THEN 2 WHEN label THEN -1 ELSE 1 END) AS lost"
    margin_losses = (
        join_state(changes, "wanted").groupBy("player").agg(F.expr(loss_sql))
    )
    adjusted_state = state.join(margin_losses, "player", "left")
    to_recount = adjusted_state.where("lost >= lead")
    recount_arcs = arcs.leaving(to_recount.select("player"))
    recount_arcs = recount_arcs.selectExpr(
        "opponent AS player", "player AS opponent", "weight"
    )
    adjusted_state = adjusted_state.withColumn(
        "lead", F.expr("lead - coalesce(lost, 0)")
    )
    return _update_preferred_labels(
        arcs, adjusted_state, to_recount, join_state(recount_arcs, "label", "voice")
    )


def _update_preferred_labels(
    arcs: BucketedArcs,
    state: DataFrame,
    to_recount: DataFrame,
    neighbour_votes: DataFrame,
) -> DataFrame:
    """Recompute `wanted` and `lead` for the players in `to_recount` from all their votes."""
    # Neighbour votes are even, so a player's own vote of 1 only breaks ties.
    votes = neighbour_votes.selectExpr(
        "opponent AS player", "label", "2 * weight * voice AS votes"
    ).union(to_recount.selectExpr("player", "label", "1L"))
    if not arcs.hubs:
        # Lets both steps below share one shuffle. Hubs need map-side aggregation before shuffling.
        votes = votes.repartition("player")
    # Break any remaining ties by label.
    window_sql = "OVER (PARTITION BY player ORDER BY votes DESC, label DESC)"
    vote_totals = votes.groupBy("player", "label").agg(F.expr("sum(votes) AS votes"))
    top_two = vote_totals.selectExpr("*", f"row_number() {window_sql} AS place").where(
        "place <= 2"
    )
    preferred_labels = top_two.groupBy("player").agg(
        F.expr("min_by(label, place) AS favourite"),
        F.expr("sum(IF(place = 1, 1, -1) * (votes - votes % 2)) AS margin"),
    )
    return state.join(preferred_labels, "player", "left").selectExpr(
        "player",
        "voice",
        "label AS held",
        "coalesce(favourite, wanted) AS wanted",
        "coalesce(margin, lead) AS lead",
    )


def estimate_neighbourhood_sizes(
    edges: DataFrame, hops: int, sketch_bits: int = 11
) -> DataFrame:
    """Return each player's exact `degree` and approximate `reach` within `hops`, including itself.

    Neighbours exchange HyperLogLog sketches of 2^sketch_bits registers (Boldi, Rosa and Vigna,
    2011), so the work per edge is bounded regardless of neighbourhood size. Neighbourhoods that
    fill at most an eighth of the registers are counted exactly. Edges must be distinct.
    """
    with Scratch(edges.sparkSession) as scratch:
        graph = IndexedGraph(edges, sketch_bits, scratch)
        estimates = graph.players.join(graph.estimated_reach(hops), "number")
        estimates = scratch.keep(
            estimates.select("number", "player", "degree", "estimate")
        )
        exact_counts = graph.counted_reach(
            estimates.where(f"estimate <= {(1 << sketch_bits) // 8}"), hops
        )
        reach = F.coalesce("count", "estimate").alias("reach")
        return materialize(
            estimates.join(exact_counts, "number", "left").select(
                "player", "degree", reach
            )
        )
