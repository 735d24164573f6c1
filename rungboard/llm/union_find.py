"""Connected components, using union-find within tasks and iterative shuffles between them.

Nodes are hashed into logical partitions (the `lane` column). In each iteration, a task runs
union-find on the edges of its partitions and replaces each component with a shallow tree: a node
points to a leader in its own partition, and the leaders point to the root. A giant component
therefore stays distributed across all partitions (Kim, Han and Park, 2022). Roots are chosen by
hash, so a chain shrinks by a constant factor per iteration regardless of the order of its ids.

Each edge is routed to its child's partition. Only the task that owns a leader also routes its edge
to the root, so a root receives one edge per partition regardless of component size.

Each edge also carries the minimum id known in its tree. Once all trees that share a node agree on
that value, it is the minimum id of the whole component.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rungboard.llm.tasks import Batches, map_batches
from rungboard.llm.words import mix
from rungboard.sources.scratch import Scratch

_TREE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "lane": pa.int32(),
        "parent": pa.int64(),
        "parent_lane": pa.int32(),
        "least": pa.int64(),
        "at_home": pa.bool_(),
        "changed": pa.bool_(),
    }
)
_ROUTING_EXPR = """inline(array_compact(array(
    IF(at_home OR id != parent, struct(lane, id, parent AS other), NULL),
    IF(at_home AND lane != parent_lane, struct(parent_lane lane, parent id, id other), NULL))))"""


def find_connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `doc_id` and `component_id` (the minimum reachable id) for each node with an edge.

    Args:
        links: Edge list with two id columns. Duplicates, nulls and self-loops are ignored.
        scratch: Scratch storage that holds the result.
    """
    flatten = partial(
        _flatten_trees, int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def flatten_each_batch(batches: Batches) -> Batches:
        return (flatten(batch, dealt=False) for batch in batches)

    def flatten_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            yield flatten(pa.concat_batches(buffered), dealt=True)

    links = scratch.narrow(links).toDF("id", "other").where("id != other")
    trees = map_batches(
        links.selectExpr("*", "least(id, other) AS least"),
        flatten_each_batch,
        _TREE_SCHEMA,
    )
    iterations = scratch.iterate(changed="count_if(changed)")
    while True:
        links = scratch.narrow(
            trees.selectExpr(_ROUTING_EXPR, "least").repartition("lane")
        )
        trees, metrics = iterations.advance(
            map_batches(links, flatten_partition, _TREE_SCHEMA)
        )
        if not metrics["changed"]:
            return trees.where("at_home").selectExpr(
                "id AS doc_id", "least AS component_id"
            )


def find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes `0 .. size - 1` to their component minimum by union-find with path compression."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _flatten_trees(
    lane_count: int, links: pa.RecordBatch, dealt: bool
) -> pa.RecordBatch:
    """Flatten the components in a batch of edges into shallow trees, with one row per node.

    `dealt` indicates that the edges are already partitioned by `lane`. If they are not, only roots
    are marked as local to this task (`at_home`).
    """
    endpoints = np.concatenate([links["id"], links["other"]])
    edge_min_ids = links["least"].to_numpy()
    hashes, first_indices, node_indices = np.unique(
        mix(endpoints.view(np.uint64)), True, True
    )
    ids = endpoints[first_indices]
    partitions = (hashes % np.uint64(lane_count)).view(np.int64)
    src, dst = np.split(node_indices, 2)
    root = find_roots(len(ids), src, dst)
    _, leaders, group_indices = np.unique(root * lane_count + partitions, True, True)
    parent = leaders[group_indices]
    parent[leaders] = root[leaders]

    min_ids = ids.copy()
    np.minimum.at(min_ids, root[src], edge_min_ids)
    min_ids = min_ids[root]
    is_local = (
        np.isin(partitions, partitions[src]) if dealt else root == np.arange(len(ids))
    )
    changed = np.zeros(len(ids), bool)
    changed[src[edge_min_ids != min_ids[src]]] = True
    columns = [
        ids,
        partitions,
        ids[parent],
        partitions[parent],
        min_ids,
        is_local,
        changed,
    ]
    return pa.record_batch(columns, _TREE_SCHEMA)
