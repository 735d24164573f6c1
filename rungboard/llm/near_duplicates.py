"""Group documents whose sets of word shingles are nearly the same.

1. Documents with equal sets are linked at once, and only one of them goes on.
2. Bands of SuperMinHash signatures put likely pairs into shared buckets.
3. Each member of a bucket is verified against the bucket's first, on full sets. That settles a
   group of close copies in linear work, however large it is.
4. A bucket whose members are still in several groups may hide more links; `cross_links` finds them.
5. Union-find joins all verified links into groups.

No bucket is capped, none is expanded into its pairs, and hot buckets are salted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.llm.batches import split_text_batches
from rungboard.llm.cross_links import find_cross_links, is_similar
from rungboard.llm.superminhash import compute_band_keys, compute_signatures
from rungboard.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_text_batches,
)
from rungboard.llm.union_find import find_connected_components
from rungboard.llm.words import shingle_sets
from rungboard.operators.joins import absent_from, lookup
from rungboard.operators.salting import salted_lookup, salted_group_totals
from rungboard.sources.scratch import Scratch, materialize

# A corpus is given a task for every so many shingles and bands, which is a few megabytes of text.
HASHES_PER_TASK = 1 << 19

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema({"doc_id": pa.int64(), "first": pa.int64()})


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose Jaccard similarity is at least `min_percent` in a hundred.

    A text with fewer words than a shingle is one shingle. One that is null or has no words links
    with nothing, and nor does a row with a null id. Long texts are compared whole, and a pair that
    is exactly on the threshold is linked. Rows that share an id are one document, which has the
    links of all its texts.

    Attributes:
        band_rows: Slots in a band. More give fewer false candidates, but need more bands.
        max_miss: The chance that a pair on the threshold shares no band, which sets their number.
        block_shingles: About how many shingles of an unsettled bucket a task holds per side.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    max_miss: float = 1e-6
    block_shingles: int = 1 << 17

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.max_miss < 1):
            raise ValueError("needs 0 < min_percent <= 100 and 0 < max_miss < 1")

    @property
    def bands(self) -> int:
        differs = 1 - (self.min_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.max_miss, differs)) if differs else 1

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

        `component_id` is the least id that links reach, and that document is the one kept.
        """
        texts = select_id_and_text(documents)
        with Scratch(documents.sparkSession) as scratch:
            sketches = scratch.keep(map_batches(texts, self._sketch, _SKETCH_SCHEMA))
            hashes = (
                sketches.agg(F.sum(F.col("n_shingles") + self.bands)).first()[0] or 0
            )
            scratch.fit(hashes / HASHES_PER_TASK)
            linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
            copies = _filter_shared_keys(
                linkable.select("doc_id", "digest"), "digest"
            ).where("doc_id > first")
            copies = scratch.keep(copies.select(_LINK_SCHEMA.names))
            bands = absent_from(linkable, copies, "doc_id").select(
                "doc_id", F.explode("bands")
            )
            members = scratch.keep(
                _filter_shared_keys(bands.toDF("doc_id", "band"), "band")
            )
            texts = scratch.keep(texts.join(members, "doc_id", "left_semi").distinct())

            settled = find_connected_components(
                self._links_to_firsts(members, texts, scratch), scratch
            )
            unsettled = scratch.keep(self._unsettled(members, settled, texts, scratch))
            hidden = find_cross_links(
                unsettled, self.min_percent, self.block_shingles, scratch
            )
            # Chained to the next Python step, this one would double the workers of every executor.
            hidden = scratch.keep(hidden)
            groups = find_connected_components(
                copies.union(settled).union(hidden), scratch
            )
            rows = _with_component_id(sketches.select("doc_id", "n_shingles"), groups)
            rows = materialize(scratch.narrow(rows))
        return rows.withColumn("kept", F.expr("doc_id <=> component_id"))

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """The rows, with all their columns, of the one document that each group keeps."""
        # Once written, the ids have a known size; if they are few, the documents are not shuffled.
        copies = materialize(
            self.groups(documents).where("NOT kept").select("doc_id").distinct()
        )
        return lookup(documents, copies, "doc_id", "left_anti")

    def _sketch(self, batches: Batches) -> Batches:
        for piece in split_text_batches(batches):
            sets = shingle_sets(piece["text"], self.shingle_words)
            digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            bands = compute_band_keys(
                compute_signatures(sets, self.bands * self.band_rows), self.band_rows
            )
            columns = [piece["doc_id"], sets.lengths, digests, bands.to_lists()]
            yield pa.record_batch(columns, _SKETCH_SCHEMA)

    def _links_to_firsts(
        self, members: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        pairs = members.where("doc_id > first").select(_LINK_SCHEMA.names).distinct()
        pairs = salted_lookup(
            pairs, texts.toDF("first", "first_text"), "first", "doc_id", "inner"
        )
        return map_batches(
            scratch.narrow(pairs.join(texts, "doc_id")), self._verify, _LINK_SCHEMA
        )

    def _verify(self, batches: Batches) -> Batches:
        for piece in split_text_batches(
            split_text_batches(batches), column="first_text"
        ):
            own = shingle_sets(piece["text"], self.shingle_words)
            other = shingle_sets(piece["first_text"], self.shingle_words)
            sizes = own.lengths + other.lengths
            shared = sizes - own.beside(other).distinct().lengths
            yield piece.select(_LINK_SCHEMA.names).filter(
                is_similar(shared, sizes, self.min_percent)
            )

    def _unsettled(
        self, members: DataFrame, settled: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """The group and the full set of each document that a bucket has not compared with all.

        The first of a bucket has been, so only the others matter, and only if their groups differ.
        """
        others = _with_component_id(members.where("doc_id > first"), settled)
        extremes = {"low": F.min("component_id"), "high": F.max("component_id")}
        mixed = salted_group_totals(others, "band", "doc_id", "low < high", **extremes)
        rows = mixed.select("doc_id", "component_id").repartition("doc_id").distinct()
        rows = scratch.narrow(texts.join(rows, "doc_id"))
        shingles = map_text_batches(self._shingles, "text", "array<long>")
        return rows.select("doc_id", "component_id", shingles.alias("shingles"))

    def _shingles(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        return sets.with_values(sets.values.view(np.int64)).to_lists()


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another document has too, with the `first` id that has it."""
    extremes = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    return salted_group_totals(rows, key, "doc_id", "first < last", **extremes).drop(
        "last"
    )


def _with_component_id(rows: DataFrame, groups: DataFrame) -> DataFrame:
    found = lookup(rows, groups, "doc_id")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
