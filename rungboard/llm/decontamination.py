"""Detect documents that contain benchmark test items, even if parts of an item are reordered.

1. Scan the corpus once and keep the seeds (n-grams of `min_tile` words) that pass a Bloom filter
   of the benchmark's seeds. No text is shuffled, and only the filter is collected to the driver.
2. Join the hits to the benchmark's seeds, using salting to avoid skew from very common seeds. A
   pair becomes a candidate if its shared seeds could cover enough of the item.
3. Measure the actual coverage with greedy string tiling. Tiles consist of shared seeds, so only
   the document spans covered by those seeds are needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.llm.batches import split_text_batches
from rungboard.llm.bloom import BloomFilter
from rungboard.llm.seeds import Seeds
from rungboard.llm.tasks import Batches, select_id_and_text, map_batches
from rungboard.llm.tiling import Tile, find_greedy_tiles
from rungboard.operators.joins import lookup
from rungboard.operators.salting import salted_lookup, salted_group_totals
from rungboard.sources.scratch import Scratch, materialize

_INT64_LIST = pa.list_(pa.int64())
_ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "words": _INT64_LIST, "seeds": _INT64_LIST}
)
_HIT_SCHEMA = pa.schema(
    {"row": pa.int64(), "doc_id": pa.int64(), "seed": pa.int64(), "places": _INT64_LIST}
)
_OVERLAP_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct([(field, pa.int64()) for field in Tile._fields])),
    }
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against a benchmark of any size, given as a table of `item_id` and `text`.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces.
    An item with fewer than `min_words` words must match in full. An item shorter than a tile, such
    as 'Paris', must also make up an entire line or text, to avoid flagging ordinary prose.

    Null or empty text on either side never matches. Long texts are not truncated. Rows with the
    same id, including null, count as one document or item and are scored by their best match.
    Other columns are ignored regardless of name, and either table may be empty.

    Attributes:
        min_tile: Minimum number of consecutive words that counts as a match.
        min_coverage: Minimum fraction of an item's words that tiles must cover.
        min_words: Minimum number of words that tiles must cover, so that a common phrase alone
            does not flag a document.
        stock_seed_uses: Seeds that occur more often than this in the benchmark are excluded from
            the join when an item's other seeds suffice. This does not affect results.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_words: int = 8
    stock_seed_uses: int = 16

    def __post_init__(self):
        if not (1 <= self.min_tile <= self.min_words and 0 < self.min_coverage <= 1):
            raise ValueError(
                "needs 1 <= min_tile <= min_words and 0 < min_coverage <= 1"
            )

    def overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `coverage` and `tiles` for each item found in each row."""
        with Scratch(documents.sparkSession) as scratch:
            items = scratch.keep(self._items(benchmark))
            seeds = items.select(
                "item", "needed", F.posexplode("seeds").alias("at", "seed")
            )
            find_hits = partial(self._hits, BloomFilter.of(seeds, "seed"))
            hits = scratch.keep(
                map_batches(select_id_and_text(documents), find_hits, _HIT_SCHEMA)
            )

            candidates = scratch.keep(self._candidates(hits, seeds))
            pair_seeds = salted_lookup(
                candidates, items["item", "seeds"], "item", "row", "inner"
            )
            pair_seeds = pair_seeds.selectExpr(
                "row", "item", "explode(array_distinct(seeds)) AS seed"
            )
            shared = pair_seeds.join(hits, ["row", "seed"]).groupBy(
                "row", "doc_id", "item"
            )
            shared = scratch.keep(
                shared.agg(F.expr("collect_list(struct(seed, places)) shared"))
            )
            tiling_input = salted_lookup(shared, items, "item", "row", "inner")
            return materialize(map_batches(tiling_input, self._tile, _OVERLAP_SCHEMA))

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with a `contaminated` flag.

        For contaminated documents, `item_id`, `coverage` and `tiles` describe the item with the
        highest coverage, breaking ties by lowest id. Otherwise `coverage` is 0 and the other two
        are null.
        """
        matches = F.struct((-F.col("coverage")).alias("rank"), "item_id", "tiles")
        matches = self.overlaps(documents, benchmark).select(
            "doc_id", matches.alias("found")
        )
        all_docs = matches.unionByName(
            documents.select("doc_id"), allowMissingColumns=True
        )
        return (
            all_docs.groupBy("doc_id")
            .agg(F.min("found").alias("best"))
            .selectExpr(
                "doc_id",
                "best IS NOT NULL AS contaminated",
                "best.item_id",
                "coalesce(-best.rank, 0D) AS coverage",
                "best.tiles",
            )
        )

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        # Materialize the ids so their size is known; a small set avoids shuffling the documents.
        flagged_ids = materialize(
            self.overlaps(documents, benchmark).select("doc_id").distinct()
        )
        return lookup(documents, flagged_ids, "doc_id", "left_anti")

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct `item` with its `words`, `seeds` and word threshold (`needed`)."""
        texts = benchmark.selectExpr("CAST(item_id AS BIGINT) AS item_id", "text")
        min_covered = f"ceil({self.min_coverage}D * size(words) - 1e-9)"
        return map_batches(
            texts.where("text != ''").distinct(), self._spell, _ITEM_SCHEMA
        ).selectExpr(
            "*",
            "monotonically_increasing_id() AS item",
            f"least(size(words), greatest({min_covered}, {self.min_words})) AS needed",
        )

    def _spell(self, batches: Batches) -> Batches:
        for chunk in split_text_batches(batches):
            seeds = Seeds.of(chunk["text"], self.min_tile)
            hash_arrays = seeds.words, seeds.by_text()
            columns = (
                arr.with_values(arr.values.view(np.int64)).to_lists()
                for arr in hash_arrays
            )
            yield pa.record_batch([chunk["item_id"], *columns], _ITEM_SCHEMA)

    def _hits(self, bloom_filter: BloomFilter, batches: Batches) -> Batches:
        row_offset = TaskContext.get().partitionId() << 33
        for chunk in split_text_batches(batches):
            seeds = Seeds.of(chunk["text"], self.min_tile, with_short_lines=True)
            row_indices, hashes, positions = seeds.grouped(
                bloom_filter.passing(seeds.hashes)
            )
            ids = row_offset + row_indices, chunk["doc_id"].take(row_indices)
            yield pa.record_batch(
                [*ids, hashes.view(np.int64), positions.to_lists()], _HIT_SCHEMA
            )
            row_offset += len(chunk)

    def _candidates(self, hits: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return the (`row`, `item`) pairs whose shared seeds could meet the word threshold."""
        joined = salted_lookup(
            hits["row", "seed"], self._telling(seeds), "seed", "row", "inner"
        )
        seed_counts = joined.groupBy("row", "item", "lacking").count()
        return seed_counts.where(f"count * {self.min_tile} >= lacking").select(
            "row", "item"
        )

    def _telling(self, seeds: DataFrame) -> DataFrame:
        """Select the seeds to use as join keys, with the word count they must cover (`lacking`).

        A prefix shared by thousands of items would join all of them to every document containing
        it. To limit this fan-out, an item's frequent seeds are assumed to match and left out of
        the join, as long as they cover fewer words than the item's threshold.
        """
        window = "OVER (PARTITION BY item ORDER BY NOT is_stock, at)"
        flagged = salted_group_totals(
            seeds, "seed", "item", is_stock=F.count("*") > self.stock_seed_uses
        )
        return (
            flagged.selectExpr(
                "*", f"least({self.min_tile}, at - lag(at) {window}) AS gain"
            )
            .selectExpr("*", f"is_stock AND sum(gain) {window} < needed AS granted")
            .selectExpr(
                "*",
                "needed - sum(IF(granted, gain, 0)) OVER (PARTITION BY item) lacking",
            )
            .where("NOT granted")
            .select("seed", "item", "lacking")
        )

    def _tile(self, batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for pair in (row.as_py() for row in batch.to_struct_array()):
                tiles = self._tiles_of(pair["words"], pair["seeds"], pair["shared"])
                covered = sum(tile.length for tile in tiles)
                if covered >= pair["needed"]:
                    overlap = (
                        pair["doc_id"],
                        pair["item_id"],
                        covered / len(pair["words"]),
                        tiles,
                    )
                    rows.append(dict(zip(_OVERLAP_SCHEMA.names, overlap)))
            yield pa.RecordBatch.from_pylist(rows, _OVERLAP_SCHEMA)

    def _tiles_of(
        self, item: list[int], seeds: list[int], hits: list[dict]
    ) -> list[Tile]:
        width = min(self.min_tile, len(item))
        starts = dict(zip(seeds, range(len(seeds))))
        text = {}
        for hit in hits:
            ngram = item[starts[hit["seed"]] : starts[hit["seed"]] + width]
            for pos in hit["places"]:
                text.update(enumerate(ngram, pos))
        # Replace the gap after each matched span with a sentinel word that occurs in no item.
        positions = sorted(text.keys() | {pos + 1 for pos in text})
        sequences = item, [text.get(pos, 0) for pos in positions]
        tiles = find_greedy_tiles(
            *(np.array(seq, np.int64).view(np.uint64) for seq in sequences), width
        )
        return [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]
