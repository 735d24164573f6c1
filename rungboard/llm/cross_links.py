"""Exact set-similarity join that finds links between different groups of documents.

Candidates are generated by prefix filtering. With shingles ordered by ascending frequency, two sets
with Jaccard similarity `t` must share one of the first `n - ceil(t n) + 1` shingles of each.
Documents that share only boilerplate have no common shingles in that prefix and are pruned. A
positional filter also prunes prefix shingles that are followed by too few shingles to match even
the smallest set containing them. The remaining documents form connected components (`area`) over
shared prefix shingles, and links can only occur within an area.

Each area is partitioned into blocks, and each task compares two blocks by matrix multiplication. A
document is replicated only to blocks with which it shares a prefix shingle, and the blocks of the
largest group are not compared with each other. Tasks emit a spanning forest rather than all pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.llm.batches import Ragged
from rungboard.llm.tasks import map_groups
from rungboard.llm.union_find import find_connected_components, find_roots
from rungboard.operators.joins import lookup
from rungboard.operators.salting import salted_lookup, salted_group_totals
from rungboard.sources.scratch import Scratch

# Each document counts as at least this many shingles, which bounds the documents per block.
MIN_WEIGHT = 256
PRODUCT_COLUMNS = 4096

_LINK_SCHEMA = pa.schema({"component_id": pa.int64(), "other": pa.int64()})


def is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check the Jaccard threshold, given each pair's intersection size and summed set sizes."""
    return 100 * overlaps >= min_percent * (size_sums - overlaps)


def find_cross_links(
    docs: DataFrame, min_percent: int, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Return enough links to connect all groups that share a pair of similar documents.

    Args:
        docs: DataFrame with `doc_id`, `component_id` (its current group) and distinct `shingles`.
    """
    prefixes = scratch.keep(
        _filter_candidate_prefixes(
            scratch.keep(_prefixes(docs, min_percent)), min_percent
        )
    )
    areas = find_connected_components(prefixes.select("doc_id", "first"), scratch)
    candidates = scratch.keep(
        lookup(docs, areas.toDF("doc_id", "area"), "doc_id", "inner")
    )
    weight = F.greatest(F.size("shingles"), F.lit(MIN_WEIGHT))
    blocks = _assign_blocks(candidates.withColumn("weight", weight), block_shingles)
    assignments = _assign_block_pairs(
        scratch.keep(lookup(prefixes.drop("first"), blocks, "doc_id", "inner"))
    )
    tiles = assignments.join(candidates.drop("area"), "doc_id")
    return map_groups(
        tiles,
        ["area", "low", "high"],
        partial(_compare_block_pair, min_percent),
        _LINK_SCHEMA,
    )


def _prefixes(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's shared prefix shingles, with their descending frequency rank as `place`."""
    # Hash before exploding; in the same projection it would be recomputed for every shingle.
    with_size = docs.selectExpr(
        "*", "hash(shingles) AS version", "size(shingles) AS size"
    )
    shingles = with_size.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared = salted_group_totals(
        shingles, "shingle", "doc_id", "holders > 1", holders=F.count("*")
    )
    # Ranking by descending frequency means that dropping unshared shingles does not affect ranks.
    rank_expr = "row_number() OVER (PARTITION BY doc_id, version ORDER BY holders DESC, shingle)"
    ranked = shared.withColumn("place", F.expr(rank_expr)).drop("version", "holders")
    return ranked.where(f"100L * place >= {min_percent}L * size")


def _filter_candidate_prefixes(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Keep prefix shingles that could be the rarest one shared by a similar cross-group pair.

    Such a pair shares at most `place` shingles, which bounds the size of the other set.
    """
    size_bound = f"({100 + min_percent}L * place) DIV {min_percent} - size AS room"
    aggs = {
        "low": F.min("component_id"),
        "high": F.max("component_id"),
        "first": F.min("doc_id"),
    }
    aggs |= {"least_size": F.min("size"), "most_room": F.max("room")}
    with_bound = prefixes.selectExpr("*", size_bound)
    cross_group = salted_group_totals(
        with_bound, "shingle", "doc_id", "low < high", **aggs
    )
    candidates = cross_group.where("room >= least_size AND most_room >= size")
    return candidates.select("doc_id", "shingle", "first")


def _assign_blocks(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a `block` in its `area`; `in_largest` flags the area's largest group."""
    groups = docs.groupBy("area", "component_id").agg(F.sum("weight").alias("weight"))
    block_counts = groups.groupBy("area").agg(
        F.expr("max(struct(weight, component_id)).component_id AS largest"),
        F.expr(f"ceil(max(weight) / {block_shingles}) AS of_largest"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS of_rest"),
    )
    rest_block = "pmod(xxhash64(doc_id), of_rest)"
    largest_block = "pmod(xxhash64(doc_id), of_largest)"
    block = (
        f"IF(component_id = largest, of_rest + {largest_block}, {rest_block}) AS block"
    )
    joined = salted_lookup(docs, block_counts, "area", "doc_id", "inner")
    blocks = joined.selectExpr(
        "doc_id", "area", block, "component_id = largest AS in_largest"
    )
    return blocks.distinct()


def _assign_block_pairs(block_prefixes: DataFrame) -> DataFrame:
    """Assign each document to every block pair (`low`, `high`) in which it must be compared."""
    partners = block_prefixes.groupBy("shingle").agg(
        F.expr("collect_set(IF(in_largest, NULL, block)) AS of_rest"),
        F.collect_set("block").alias("of_all"),
    )
    unpivot_expr = "stack(2, true, of_rest, false, of_all) AS (in_largest, partners)"
    partners = partners.selectExpr("shingle", unpivot_expr)
    join_keys = ["shingle", "in_largest"]
    joined = salted_lookup(block_prefixes, partners, join_keys, "doc_id", "inner")
    pairs = joined.selectExpr(
        "doc_id", "area", "block", "explode(partners) AS partner"
    ).distinct()
    pair_cols = "block", "partner"
    return pairs.withColumns(
        {"low": F.least(*pair_cols), "high": F.greatest(*pair_cols)}
    )


def _compare_block_pair(min_percent: int, tile: pa.Table) -> pa.Table:
    shingle_sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    size_sums = shingle_sets.lengths[left, None] + shingle_sets.lengths[right]
    overlaps = _intersection_sizes(shingle_sets.take(left), shingle_sets.take(right))
    rows, columns = np.nonzero(is_similar(overlaps, size_sums, min_percent))
    groups, group_idx = np.unique(tile["component_id"].to_numpy(), return_inverse=True)
    roots = groups[
        find_roots(len(groups), group_idx[left[rows]], group_idx[right[columns]])
    ]
    return pa.table([groups[groups != roots], roots[groups != roots]], _LINK_SCHEMA)


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    common = np.intersect1d(left.values, right.values)
    sides = [side.where(np.isin(side.values, common)) for side in (left, right)]
    coords = [
        (len(side), side.owners(), common.searchsorted(side.values)) for side in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), PRODUCT_COLUMNS):
        width = min(PRODUCT_COLUMNS, len(common) - start)
        matrices = []
        for height, rows, columns in coords:
            in_chunk = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
