"""Compute the upper levels of Merkle trees using a butterfly exchange.

Each member of a tree starts with the root of its own subtree. In round `r`, members whose indices
differ only in digit `r` (in base `fanout`) exchange their current roots. Each member computes the
parent digest independently and records the other roots as its siblings. After the final round,
every member has the tree's root and its own inclusion proof, so no top-down pass is needed.

Each round is a single shuffle of one row per member, in groups of at most `fanout` rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hex-encoded left and right sibling digests at each level, ordered from leaf to root.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def parent_digest(digests: Column) -> Column:
    """Return the SHA-256 of the concatenated child digests."""
    return F.sha2(F.concat_ws("", digests), 256)


def proof_step(digests: Column, slot: Column) -> Column:
    """Build a single-step proof for the digest at zero-based index `slot`."""
    siblings = F.slice(digests, 1, slot), F.slice(digests, slot + 2, F.size(digests))
    return F.array(F.struct(*(F.concat_ws("", side) for side in siblings))).cast(
        PROOF_TYPE
    )


def fold(digest: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a digest and its inclusion proof."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], node, step["right"]), 256)

    return F.aggregate(proof, digest, hash_with_siblings)


def compute_merkle_proofs(
    members: DataFrame, fanout: int, *tree_keys: str
) -> DataFrame:
    """Replace each member's `node` with the root of its tree and add its inclusion `proof`.

    Args:
        members: DataFrame with the `tree_keys` columns, `width` (the tree's member count),
            `member` (zero-based index) and `node` (digest). Other columns are preserved.
    """
    max_width = members.agg(F.max("width")).first()[0] or 0
    state = members.withColumn("proof", F.array().cast(PROOF_TYPE))
    stride = 1
    while stride < max_width:
        state = _exchange_round(state, tree_keys, fanout, stride)
        stride *= fanout
    return state.where("member < width")


def _exchange_round(
    state: DataFrame, tree_keys: tuple[str, ...], fanout: int, stride: int
) -> DataFrame:
    """Run one exchange round between members whose indices are `stride` apart.

    A tree's last subtree may be incomplete, in which case some groups in the next round would miss
    its digest. Incomplete groups are therefore padded with rows that carry the same parent digest.
    """
    member = F.col("member")
    width = F.col("width")
    digests = F.col("_met")
    slot = F.expr(f"int(member DIV {stride} % {fanout})")
    window = Window.partitionBy(
        *tree_keys, member - slot.cast("long") * stride
    ).orderBy("member")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_parent = width > stride
    is_last = slot == F.size(digests) - 1
    extended_proof = F.concat("proof", proof_step(digests, slot))
    pad_count = F.when(
        is_last & (width > stride * fanout), fanout - 1 - slot
    ).otherwise(0)
    return (
        state.withColumn("_met", F.collect_list("node").over(full_window))
        .withColumn(
            "node", F.when(has_parent, parent_digest(digests)).otherwise(F.col("node"))
        )
        .withColumn(
            "proof", F.when(has_parent, extended_proof).otherwise(F.col("proof"))
        )
        .withColumn("_further", F.explode(F.sequence(F.lit(0), pad_count.cast("long"))))
        .withColumn("member", member + F.col("_further") * stride)
        .drop("_met", "_further")
    )
