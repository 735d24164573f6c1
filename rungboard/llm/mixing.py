"""Mix sources according to target weights, using only DataFrame functions.

Each source gets a word budget. It contributes as many full epochs as fit in the budget, then a
partial epoch of documents in pseudorandom hash order, truncated to meet the budget exactly.

The sort key is a uniform hash, so its leading bits split a source of any size into balanced ranges.
A cell is one (source, range) pair. A document's word offset is the total of the preceding ranges
plus a running sum within its own. Writing the mix only requires sorting the range in which each
source's budget ends.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.operators.joins import lookup
from rungboard.operators.ranking import with_prefix_sum
from rungboard.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key `None` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = with_prefix_sum(
            sources, "place", F.lit(1), [F.asc_nulls_last("source")]
        )
        weight = F.lit([float(w) for w in weights])[
            (F.col("place") % len(weights)).cast("int")
        ]
        return indexed.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """A data mixture specification. The output is deterministic regardless of input partitioning.

    A null source is treated like any other. Null or empty text has size 0 and contributes nothing;
    long texts are counted in full. Duplicate rows and rows with a null id each count as a document.
    Ties on the sort key are broken by id. Sources with a null or non-positive weight are excluded.

    Attributes:
        weighting: Assigns a weight to each source.
        total_share: The size of the mix, as a multiple of the total size of all documents.
        max_epochs: Caps a source's target at this multiple of its size. The excess is redistributed
            by weight.
        range_bits: Each source is split into `2 ** range_bits` ranges. A task sorts whole ranges.
    """

    weighting: Weighting
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    range_bits: int = 12

    def __post_init__(self):
        if (
            self.total_share < 0
            or self.max_epochs < 1
            or not 1 <= self.range_bits <= 30
        ):
            raise ValueError(
                "a mix needs total_share >= 0, max_epochs >= 1 and 1 to 30 range_bits"
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for every row.

        `target` is the source's word budget, and `taken` is the number of words sampled from the
        document, including repeats. Within a source, `taken` sums to the rounded target.
        """
        columns = (
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "document.source",
        )
        keyed = self._keyed(documents)
        return _allocate_words(keyed, self._cells(keyed)).select(*columns)

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return each row, with all its columns, once for every epoch in which it is sampled.

        At most one row per source has its text truncated to meet the budget.
        """
        keyed = self._keyed(documents)
        remaining_cells = self._cells(keyed).where(
            "cell_start + cell_size > last_epoch"
        )
        cutoff_cells = materialize(remaining_cells.where("cell_start <= last_epoch"))
        cutoffs = cutoff_cells.selectExpr(
            "cell.source", "cell.range AS cut", "whole_epochs AS epochs"
        )
        joined = skew_aware_lookup(
            keyed.selectExpr("*", "cell.source"), cutoffs, "source"
        )

        non_cutoff_rows = joined.where("cell.range <> cut").where(
            F.col("document.text").rlike(WORD_PATTERN)
        )
        num_copies = F.expr("int(epochs) + int(cell.range < cut)")
        full_copies = non_cutoff_rows.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), num_copies))
        )
        cutoff_rows = _allocate_words(joined.where("cell.range = cut"), cutoff_cells)
        return full_copies.select("document.*").union(_replicate_documents(cutoff_rows))

    def _keyed(self, documents: DataFrame) -> DataFrame:
        """Return each `document` with its word count `size`, hash `key` and `cell`."""
        key = F.xxhash64(F.lit(self.seed), "doc_id", "text")
        # Struct fields compare null-safely, so the join and the window can share one shuffle.
        cell = F.struct("source", F.shiftright(key, 64 - self.range_bits))
        cell = cell.cast("struct<source: string, range: long>")
        return documents.select(
            F.struct("*").alias("document"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            key.alias("key"),
            cell.alias("cell"),
        )

    def _cells(self, keyed: DataFrame) -> DataFrame:
        """Return one row per cell, with its starting word offset and its source's budget."""
        cells = materialize(keyed.groupBy("cell").agg(F.sum("size").alias("cell_size")))
        sources = cells.groupBy("cell.source").agg(
            F.sum("cell_size").alias("source_size")
        )
        budget = "CAST(round(target) AS BIGINT)"
        budgets = self._targets(self.weighting(sources)).selectExpr(
            "*",
            f"{budget} DIV greatest(source_size, 1) AS whole_epochs",
            f"{budget} % greatest(source_size, 1) AS last_epoch",
        )
        running_sum = (
            "sum(cell_size) OVER (PARTITION BY cell.source ORDER BY cell.range)"
        )
        offsets = cells.selectExpr(
            "*", "cell.source", f"{running_sum} - cell_size AS cell_start"
        )
        return lookup(offsets, budgets, "source", "inner").drop("source")

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute each source's target, `min(cap, level * weight)`, by closed-form water-filling.

        Sources are sorted by the level at which they reach their cap. Each source gives a candidate
        level, assuming that all earlier sources are capped and the rest share the remaining budget
        by weight. The true level is the maximum of these candidates.
        """
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        cap = F.when(weight > 0, F.col("source_size") * self.max_epochs).otherwise(0)
        sources = sources.select(
            "source", "source_size", weight.alias("weight"), cap.alias("cap")
        )
        sources = materialize(
            sources.withColumn("full_at", F.try_divide("cap", "weight"))
        )
        total_budget = self.total_share * (
            sources.agg(F.sum("source_size")).first()[0] or 0
        )
        sort_keys = ["full_at", "source"]
        cumulative = with_prefix_sum(
            sources.where("weight > 0"), "capped", "cap", sort_keys
        )
        cumulative = with_prefix_sum(
            cumulative.drop("group_total"), "spent", "weight", sort_keys
        )
        remaining_weight = F.greatest(F.col("group_total") - F.col("spent"), "weight")
        level = (
            cumulative.agg(
                F.max((total_budget - F.col("capped")) / remaining_weight)
            ).first()[0]
            or 0.0
        )
        target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
        return sources.select("source", "source_size", target.alias("target"))


def _allocate_words(keyed: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the rows in `cells`, with the number of words allocated to each as `taken`."""
    cell_window = Window.partitionBy("cell").orderBy("key", "document.doc_id")
    running_sum = F.sum("size").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = keyed.join(cells, "cell").withColumn("running", running_sum)
    last_epoch_words = (
        "greatest(0, least(size, last_epoch - (cell_start + running - size)))"
    )
    return joined.withColumn(
        "taken", F.expr(f"whole_epochs * size + {last_epoch_words}")
    )


def _replicate_documents(allocated: DataFrame) -> DataFrame:
    """Repeat each document to fill its word allocation, truncating the last copy if needed."""
    epochs = F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) DIV size")))
    copies = allocated.where("taken > 0").withColumn("epoch", epochs)
    text = F.col("document.text")
    num_words = F.expr("taken - epoch * size")
    text = F.when(
        num_words < F.col("size"), _truncate_to_words(text, num_words)
    ).otherwise(text)
    return copies.select(F.col("document").withField("text", text).alias("row")).select(
        "row.*"
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate a text after its first `num_words` words."""
    suffix = F.element_at(
        F.split(text, F.lit(WORD_PATTERN), (num_words + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(suffix))
