"""Bottom-k sketches: the `k` smallest hashes of a text's shingles, as a sorted array of longs.

A sketch is a consistent uniform sample of the shingles, so partial sketches can be merged and two
sketches can be compared to estimate text similarity. A sketch with fewer than `k` hashes contains
the complete set, and estimates from such sketches are exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rungboard.llm.batches import concat_ranges
from rungboard.llm.tasks import map_text_batches
from rungboard.llm.words import shingle_sets

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares sketches. Only sketches with the same settings are compatible.

    Attributes:
        k: Sketch size. The standard error of a Jaccard estimate is at most `0.5 / sqrt(k)`.
        shingle_words: Number of words per shingle. A shorter text yields a single shingle.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("a sketch needs k >= 2 and shingle_words >= 1")

    def fingerprint(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `sketch` and `n_shingles` (an estimate) for every row.

        A text that is null or has no words gets an empty sketch. Long texts are not truncated, and
        identical texts get identical sketches. Duplicate rows and null ids are preserved. Other
        columns are ignored regardless of name.
        """
        sketches = documents.select("doc_id", self.sketch("text").alias("sketch"))
        return sketches.withColumn("n_shingles", self.distinct_count(F.col("sketch")))

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of each value in a text column."""
        return map_text_batches(self._sketches, text, "array<long>")

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging chunks that overlap by `shingle_words - 1` words gives exactly the sketch of the
        full text.
        """
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def merge_by(self, sketches: DataFrame, key: str) -> DataFrame:
        """Group by `key` and return the merged `sketch` for each group, including the null key.

        Each task keeps only its `k` smallest hashes per group before the window shuffle, so groups
        can be arbitrarily large. Spark applies this optimisation for `k` up to
        `spark.sql.optimizer.windowGroupLimitThreshold`.
        """
        hashes = sketches.select(
            F.col(key).alias("part"), F.explode_outer("sketch").alias("hash")
        )
        rank = F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("place", rank).where(F.col("place") <= self.k)
        )
        merged = bottom_k.groupBy("part").agg(F.sort_array(F.collect_list("hash")))
        return merged.toDF(key, "sketch")

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts. Return 1 if both are empty."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = (
            self._seen_by(left, right) + self._seen_by(right, left) - intersection_size
        )
        return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of `query` contained in `target`. Return 1 if `query` is empty.

        The result is null if `target` is so much larger that every hash in `query` exceeds its
        k-th smallest hash.
        """
        ratio = F.try_divide(
            F.size(F.array_intersect(query, target)), self._seen_by(query, target)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(ratio)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        estimate = (self.k - 1) * float(MAX_HASH) / self._horizon(sketch)
        return F.when(F.size(sketch) < self.k, F.size(sketch)).otherwise(estimate)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which a sketch contains every hash of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(MAX_HASH))

    def _seen_by(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in `sketch` that are at or below the threshold of `other`."""
        return F.size(F.filter(sketch, lambda value: value <= self._horizon(other)))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, self.shingle_words)
        bottom_k = shingles.where(concat_ranges(0, shingles.lengths) < self.k)
        return bottom_k.with_values((bottom_k.values >> 1).view(np.int64)).to_lists()
