"""A Merkle manifest: one digest that commits to a dataset, with an inclusion proof for every row.

A row's leaf is the SHA-256 of its fields, each encoded as '-' if null and otherwise as its length
in bytes, ':' and its value. Each source's leaves are sorted by `doc_id` and hashed in groups of
`fanout` until one node remains, the source's subroot. The subroots are sorted by source, nulls
first, and hashed the same way to produce the root.

Each source is split into aligned partitions that form whole subtrees, so a large source simply has
more partitions. Each partition hashes its own subtree and obtains the rest of its source's tree by
butterfly exchange; a second exchange, across sources, yields the root. Texts are hashed map-side.
A proof is longer than most texts, so proofs are stored per partition and expanded on read.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.llm.butterfly import (
    compute_merkle_proofs,
    fold,
    parent_digest,
    proof_step,
)
from rungboard.operators.hot_keys import hot_keys, skew_aware_lookup
from rungboard.operators.joins import lookup
from rungboard.operators.ranking import with_prefix_sum
from rungboard.sources.scratch import Scratch, job_scratch, materialize
from rungboard.sources.store import TableStore


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Configuration of a manifest's hashed columns, tree fanout and partition size.

    Attributes:
        columns: The columns hashed into each leaf, in order.
        partition_levels: Tree levels per partition. A partition holds up to
            `fanout ** partition_levels` leaves. Does not affect any digest.
    """

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 16
    partition_levels: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.partition_levels < 1:
            raise ValueError("a tree needs fanout >= 2 and partition_levels >= 1")

    def leaf(self) -> Column:
        """Return the leaf digest of a row."""
        values = (F.col(name).cast("string") for name in self.columns)
        encoded = (
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256
        )


class Manifest:
    """A manifest saved to a folder by `write_manifest`.

    Attributes:
        root: The root digest of the dataset, or None if the dataset is empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        store = TableStore(spark, folder)
        self._partitions = store.read("partitions")
        self.folder = store.root
        self.root = store.notes["root"]
        self.shape = MerkleTreeConfig(**store.notes["shape"])

    def subroots(self) -> DataFrame:
        """Return `n_rows` and `subroot` per `source`, for locating differences between datasets."""
        return self._partitions.where("number = 0").select(
            "source", "n_rows", "subroot"
        )

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `source`, `position`, `leaf`, `subroot`, `root` and `proof` per row."""
        leaves = self._nodes(0).withColumnRenamed("number", "position")
        columns = (
            "node.doc_id",
            "source",
            "position",
            "node.digest AS leaf",
            "subroot",
            "root",
        )
        return leaves.selectExpr(*columns, "proof")

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify every row of a full or partial copy of the dataset against the root.

        Returns `doc_id`; the recorded `leaf`, `subroot`, `root` and `proof`; `folded_root`, the
        root recomputed from that proof and the row's current values; and `verified`, which is true
        if `folded_root` equals the manifest root.

        If several recorded rows share an id, including null, an identical row is preferred, falling
        back to the first. For an unmatched row, `verified` is false and the digests and proof are
        null. Duplicate rows are each checked, other columns are ignored, and empty input returns no
        rows.
        """
        digests = documents.select("doc_id", self.shape.leaf().alias("found"))
        df = hashed = materialize(
            digests.withColumn("row_seq", F.monotonically_increasing_id())
        )
        recorded = self._nodes(0).selectExpr(
            "node.doc_id", "node.digest AS found", "struct(source, number) AS place"
        )
        for key in "found", "doc_id":
            first_positions = recorded.groupBy(key).agg(
                F.min("place").alias(f"by_{key}")
            )
            df = skew_aware_lookup(df, first_positions, key, hot_keys(hashed, key))
        indexed = df.withColumn(
            "place", F.coalesce("by_found", "by_doc_id")
        ).selectExpr(
            "doc_id",
            "found",
            "place.source",
            f"place.number DIV {self.shape.fanout} AS number",
            f"int(place.number % {self.shape.fanout}) AS seat",
        )
        # Join rows to their parent node so the shared part of a proof is shuffled once per parent.
        with_proofs = lookup(indexed, self._nodes(1), ["source", "number"]).select(
            "doc_id",
            "found",
            F.expr("node.children[seat].digest AS leaf"),
            "subroot",
            "root",
            _extend_child_proof(self.shape, 0).alias("proof"),
        )
        recomputed = with_proofs.withColumn("folded_root", fold("found", "proof")).drop(
            "found"
        )
        matches_root = F.col("folded_root") == F.lit(self.root)
        return recomputed.withColumn("verified", F.coalesce(matches_root, F.lit(False)))

    def _nodes(self, level: int) -> DataFrame:
        """Return each subtree `node` at the given level, with its `number` and full `proof`."""
        nodes = self._partitions
        for child_level in reversed(range(level, self.shape.partition_levels)):
            exploded = nodes.select(
                "*", F.posexplode("node.children").alias("seat", "child")
            )
            child_columns = {
                "number": F.col("number") * self.shape.fanout + F.col("seat"),
                "proof": _extend_child_proof(self.shape, child_level),
                "node": F.col("child"),
            }
            nodes = exploded.withColumns(child_columns).drop("seat", "child")
        return nodes


def write_manifest(
    documents: DataFrame,
    folder: str | None = None,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> Manifest:
    """Hash all rows and overwrite the manifest in `folder`.

    `folder` defaults to a new subfolder of the shared folder.

    Null and empty values produce different leaves, and long texts are not truncated. A null source
    is treated like any other. Null ids sort first, ties on id are broken by leaf digest, and each
    duplicate row gets its own leaf. Columns outside `config.columns` are ignored, regardless of
    their names.
    """
    store = TableStore(documents.sparkSession, folder)
    with job_scratch(store.spark) as scratch:
        leaves = scratch.keep(
            documents.select("doc_id", "source", config.leaf().alias("digest"))
        )
        partitions = scratch.keep(_build_subtrees(leaves, config))
        partition_proofs, root = _build_partition_proofs(partitions, config, scratch)
        with_proofs = lookup(
            partitions, partition_proofs, ["source", "number"], "inner"
        )
        store.commit(
            {"partitions": with_proofs}, notes={"root": root, "shape": asdict(config)}
        )
    return Manifest(store.spark, store.root)


def _build_subtrees(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Return one row per partition, with its subtree in `node` as nested `digest`/`children`."""
    indexed = with_prefix_sum(
        leaves, "position", F.lit(1), ["doc_id", "digest"], ["source"]
    )
    partition_id = F.expr(
        f"position DIV {config.fanout**config.partition_levels} AS number"
    )
    partitions = indexed.groupBy(
        "source", F.col("group_total").alias("n_rows"), partition_id
    ).agg(F.sort_array(F.collect_list(F.struct("doc_id", "digest"))).alias("nodes"))
    for level in range(config.partition_levels):
        partitions = partitions.withColumn(
            "nodes", _build_parent_nodes(F.col("nodes"), config, level)
        )
    return partitions.selectExpr("source", "n_rows", "number", "nodes[0] AS node")


def _build_parent_nodes(nodes: Column, config: MerkleTreeConfig, level: int) -> Column:
    def build_parent(children: Column) -> Column:
        digest = F.when(
            _has_multiple_nodes(config, level), parent_digest(children["digest"])
        ).otherwise(children[0].digest)
        return F.struct(digest.alias("digest"), children.alias("children"))

    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(config.fanout))
    return F.transform(
        F.transform(starts, lambda i: F.slice(nodes, i, config.fanout)), build_parent
    )


def _has_multiple_nodes(config: MerkleTreeConfig, level: int) -> Column:
    """Check whether a source has multiple nodes at `level`. A single node is its subroot."""
    return F.col("n_rows") > config.fanout**level


def _extend_child_proof(config: MerkleTreeConfig, level: int) -> Column:
    step = proof_step(F.col("node.children.digest"), F.col("seat"))
    return F.when(
        _has_multiple_nodes(config, level), F.concat(step, "proof")
    ).otherwise(F.col("proof"))


def _build_partition_proofs(
    partitions: DataFrame, config: MerkleTreeConfig, scratch: Scratch
) -> tuple[DataFrame, str | None]:
    """Return each partition's `subroot`, `root` and inclusion `proof`, plus the root digest."""
    partition_roots = partitions.selectExpr(
        "source",
        f"(n_rows - 1) DIV {config.fanout**config.partition_levels} + 1 AS width",
        "number AS member",
        "node.digest AS node",
    )
    within_source = scratch.keep(
        compute_merkle_proofs(partition_roots, config.fanout, "source")
    )
    subroots = within_source.where("member = 0").select("source", "node")
    subroots = with_prefix_sum(subroots, "member", F.lit(1), ["source"])
    cross_source = compute_merkle_proofs(
        subroots.withColumnRenamed("group_total", "width"), config.fanout
    )
    cross_source = scratch.keep(
        cross_source.selectExpr("source", "node AS root", "proof AS top")
    )
    partition_proofs = skew_aware_lookup(
        within_source, cross_source, "source"
    ).selectExpr(
        "source",
        "member AS number",
        "node AS subroot",
        "root",
        "concat(proof, top) AS proof",
    )
    return partition_proofs, cross_source.agg(F.max("root")).first()[0]
