"""Cluster stores by the share of each faction played there.

Uses k-means with k-means++ initialisation. Sampling is based on a hash of the store and sums use
fixed-point decimals, so the result does not depend on partitioning. All runs (identified by the
`start` column) share the same Spark jobs, and only their centroids are collected to the driver.
"""

import json
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.joins import lookup
from rungboard.sources.scratch import materialize

# Stop iterating once no run reduces its cost by more than this fraction.
TOLERANCE = 1e-3

# Faction shares, indexed by run, cluster and faction.
Centroids = list[list[list[float]]]


def cluster_stores(
    shares: DataFrame, num_clusters: int = 5, num_runs: int = 8
) -> DataFrame:
    """Add each store's `cluster` to a dense grid of store, faction and `pct`.

    Selects the lowest-cost run among those with the most non-empty clusters.
    """
    faction_mix = F.sort_array(F.collect_list(F.struct("faction", "pct")))
    num_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = shares.where("store IS NOT NULL").repartition(num_partitions, "store")
    stores = materialize(partitioned.groupBy("store").agg(faction_mix.alias("mix")))
    centroids = _init_centroids(stores, num_clusters, num_runs)
    costs = [float("inf")] * num_runs
    while centroids[0]:
        prev_costs, (centroids, costs) = costs, _update_centroids(stores, centroids)
        if all(
            cost >= (1 - TOLERANCE) * prev_cost
            for cost, prev_cost in zip(costs, prev_costs)
        ):
            break
    best_run = min(range(num_runs), key=lambda run: (-len(centroids[run]), costs[run]))
    return _assign_nearest_cluster(stores, [centroids[best_run]]).select(
        "store", "cluster", F.inline("mix")
    )


def _assign_nearest_cluster(stores: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the nearest `cluster` and its squared distance (`cost`) for each store and run."""
    centroids_col = F.from_json(
        F.lit(json.dumps(centroids)), "array<array<array<double>>>"
    )
    squares = "zip_with(mix.pct, centre, (a, b) -> (a - b) * (a - b))"
    costs_sql = f"transform(centres, centre -> aggregate({squares}, 0D, (sum, one) -> sum + one))"
    return (
        stores.select("*", F.posexplode(centroids_col).alias("start", "centres"))
        .selectExpr("store", "mix", "start", f"{costs_sql} AS costs")
        .selectExpr("*", "array_min(costs) AS cost")
        .selectExpr("*", "int(array_position(costs, cost)) - 1 AS cluster")
    )


def _init_centroids(stores: DataFrame, num_clusters: int, num_runs: int) -> Centroids:
    """Sample distinct initial centroids from the stores, weighted by cost (k-means++)."""
    centroids = [[] for _ in range(num_runs)]
    for cluster_id in range(num_clusters):
        uniform = (
            f"(pmod(xxhash64('{cluster_id}', start, store), {2**52}) + 0.5D) / {2**52}"
        )
        sample_key = f"struct(-ln({uniform}) / coalesce(cost, 1), store)"
        candidates = _assign_nearest_cluster(stores, centroids).where(
            "cost IS NULL OR cost > 0"
        )
        sampled = candidates.groupBy("start").agg(
            F.expr(f"min_by(mix.pct, {sample_key})")
        )
        for run, centroid in sampled.collect():
            centroids[run].append(centroid)
    return centroids


def _update_centroids(
    stores: DataFrame, centroids: Centroids
) -> tuple[Centroids, list[float]]:
    """Run one Lloyd iteration, returning new centroids and each run's cost before the update."""
    exploded = _assign_nearest_cluster(stores, centroids).selectExpr(
        "*", "posexplode(mix.pct) AS (faction, pct)"
    )
    stats = exploded.groupBy("start", "cluster", "faction").agg(
        F.expr("double(sum(CAST(pct AS DECIMAL(18, 15)))) / count(*) AS mean"),
        F.expr("double(sum(CAST(cost AS DECIMAL(18, 15)))) AS cost"),
    )
    new_centroids = [[] for _ in centroids]
    costs = [0.0] * len(centroids)
    for (run, _), rows in groupby(sorted(stats.collect()), key=lambda row: row[:2]):
        rows = list(rows)
        new_centroids[run].append([row.mean for row in rows])
        costs[run] += rows[0].cost
    return new_centroids, costs


def compute_cluster_centroids(clustered: DataFrame) -> DataFrame:
    """Compute the unweighted `mean_pct` of each faction in each cluster."""
    return clustered.groupBy("cluster", "faction").agg(F.avg("pct").alias("mean_pct"))


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each store's Euclidean `distance` to its cluster centroid."""
    by_store = lookup(clustered, centroids, ["cluster", "faction"]).groupBy(
        "store", "cluster"
    )
    return by_store.agg(F.expr("sqrt(sum(pow(pct - mean_pct, 2))) AS distance"))
