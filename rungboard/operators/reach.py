"""HyperLogLog sketches of graph neighbourhoods, computed as a blocked matrix product.

Each iteration sets every register of a player to the maximum among their neighbours. Shuffling a
sketch along every directed edge (arc) would cost a kilobyte per arc. Because registers are
independent, each task instead processes one slice of the registers for a partition of players, and
receives a neighbour's slice only once, regardless of how many of its players need it. Only the
arcs, a few bytes each, are replicated to every slice.

Each player has a vertex id, `number`. Modulo partitioning on it assigns a lane (a partition of
players) and a chunk (a sub-partition of a lane). A chunk's registers are shuffled as one compressed
matrix per slice.
"""

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rungboard.operators.joins import lookup
from rungboard.operators.sides import join_player_columns, unpivot_sides
from rungboard.sources.scratch import Scratch
from rungboard.sources.shipping import ship_package

# More slices increase arc replication; more lanes increase sketch replication.
NUM_SLICES = 8
MIN_LANES = 6

# Per-task memory budgets: one slice of a lane, or all slices of a chunk.
LANE_BYTES = 1 << 28
CHUNK_BYTES = 1 << 25

_SLICE_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "slice": pa.int32(), "registers": pa.binary()}
)
_ARC_FIELDS = {"sources": pa.binary(), "steps": pa.binary()}
_TILE_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "lane": pa.int32(), "senders": pa.binary(), **_ARC_FIELDS}
)
_MESSAGE_SCHEMA = pa.schema(
    {"task": pa.int32(), "registers": pa.binary(), **_ARC_FIELDS}
)
_SKETCH_SCHEMA = pa.schema({"number": pa.int64(), "sketch": pa.binary()})

_REGISTER_WEIGHTS = 0.5 ** np.arange(64)

Batches = Iterator[pa.RecordBatch]


class IndexedGraph:
    """A graph of distinct edges between players, indexed by numeric vertex id.

    Attributes:
        players: One row per `player`, with their vertex id (`number`) and `degree`.
    """

    def __init__(self, edges: DataFrame, sketch_bits: int, scratch: Scratch):
        edges = scratch.keep(edges)
        self._scratch = scratch
        degrees = (
            unpivot_sides(edges).groupBy("player").agg(F.count("*").alias("degree"))
        )
        # A single-item sketch is an 8-byte header followed by a coupon (register index and value).
        coupon = F.substring(F.hll_sketch_agg("player", sketch_bits), 9, 4).alias(
            "coupon"
        )
        players = scratch.keep(degrees.groupBy("player", "degree").agg(coupon))

        total_bytes = players.count() << sketch_bits
        num_lanes = max(MIN_LANES, math.ceil(total_bytes / NUM_SLICES / LANE_BYTES))
        num_chunks = num_lanes * max(
            1, math.ceil(total_bytes / num_lanes / CHUNK_BYTES)
        )
        chunked = players.selectExpr(
            "*", f"int(pmod(xxhash64(player), {num_chunks})) AS chunk"
        )
        row_index = "row_number() OVER (PARTITION BY chunk ORDER BY player) - 1L"
        self.players = scratch.keep(
            chunked.selectExpr("*", f"chunk + {num_chunks} * ({row_index}) number")
        )
        max_vertex_id = self.players.agg(F.max("number")).first()[0] or 0
        self._grid = _SketchGrid(
            sketch_bits, num_lanes, num_chunks, max_vertex_id // num_chunks + 1
        )

        indexed_edges = join_player_columns(
            edges, self.players.select("player", "number")
        )
        sides = unpivot_sides(
            scratch.keep(indexed_edges.select("number_a", "number_b"))
        )
        self_loops = self.players.selectExpr("number AS source", "number AS target")
        self._arcs = self_loops.union(sides.select("number", "opponent_number"))

    def estimated_reach(self, hops: int) -> DataFrame:
        """Return an `estimate` of the players within `hops` of each `number`; 0 for unused ids."""
        grid = self._grid
        ship_package(self.players.sparkSession)
        partition_exprs = (
            f"int(source % {grid.chunks}) AS chunk",
            f"int(target % {grid.lanes}) AS lane",
        )
        arcs = self._arcs.selectExpr("*", *partition_exprs)
        tiles = self._scratch.keep(
            _apply_per_chunk(arcs, grid.tile, _TILE_SCHEMA, "lane")
        )
        slices = _apply_per_chunk(
            self.players.select("chunk", "number", "coupon"), grid.start, _SLICE_SCHEMA
        )
        for _ in range(hops):
            messages = slices.join(tiles, "chunk").mapInArrow(
                grid.send, from_arrow_schema(_MESSAGE_SCHEMA)
            )
            partitioned = messages.repartitionById(grid.lanes * NUM_SLICES, "task")
            slices = partitioned.mapInArrow(
                grid.merge, from_arrow_schema(_SLICE_SCHEMA)
            )
        sketches = _apply_per_chunk(slices, grid.finish, _SKETCH_SCHEMA)
        return sketches.select(
            "number", F.hll_sketch_estimate("sketch").alias("estimate")
        )

    def counted_reach(self, vertex_ids: DataFrame, hops: int) -> DataFrame:
        """Return the exact `count` of players within `hops` of each `number`.

        This enumerates every reachable player, so it is only suitable when there are few.
        """
        reachable = vertex_ids.selectExpr("number", "number AS source")
        for _ in range(hops):
            next_hop = lookup(reachable, self._arcs, "source", "inner")
            reachable = next_hop.selectExpr("number", "target AS source").distinct()
        return reachable.groupBy("number").count()


@dataclass(frozen=True)
class _SketchGrid:
    """Executor-side sketch operations. Each chunk's register matrix has `height` rows."""

    bits: int
    lanes: int
    chunks: int
    height: int

    @property
    def width(self) -> int:
        return (1 << self.bits) // NUM_SLICES

    def tile(self, arcs: pa.Table) -> pa.Table:
        """Compress the arcs from a chunk to a lane as delta-encoded runs of ascending targets."""
        unique_sources, source_indices = np.unique(
            arcs["source"].to_numpy() // self.chunks, return_inverse=True
        )
        targets = arcs["target"].to_numpy() // self.lanes
        order = np.argsort(targets)
        rank_in_target = np.arange(len(order)) - targets[order].searchsorted(
            targets[order]
        )
        order = order[np.argsort(rank_in_target, kind="stable")]
        arrays = (
            unique_sources,
            source_indices[order],
            np.diff(targets[order], prepend=0),
        )
        compressed = ([_compress_array(array.astype("<i4"))] for array in arrays)
        return pa.table(
            [arcs["chunk"][:1], arcs["lane"][:1], *compressed], _TILE_SCHEMA
        )

    def start(self, players: pa.Table) -> pa.Table:
        """Initialise a chunk's slices so that each player's sketch contains only that player."""
        coupons = np.frombuffer(b"".join(players["coupon"].to_pylist()), "<u4")
        registers = np.zeros((self.height, 1 << self.bits), np.uint8)
        row_indices = players["number"].to_numpy() // self.chunks
        registers[row_indices, coupons % (1 << self.bits)] = coupons >> 26
        compressed = [
            _compress_array(part) for part in np.hsplit(registers, NUM_SLICES)
        ]
        return pa.table(
            [[players["chunk"][0].as_py()] * NUM_SLICES, range(NUM_SLICES), compressed],
            _SLICE_SCHEMA,
        )

    def send(self, batches: Batches) -> Batches:
        """Emit each slice filtered to the players that have an arc into the target lane."""
        for row in _rows(batches):
            source_registers = self._matrix(row["registers"])[
                _decompress_array(row["senders"], "<i4")
            ]
            values = (
                row["lane"] * NUM_SLICES + row["slice"],
                _compress_array(source_registers),
                *map(row.get, _ARC_FIELDS),
            )
            yield pa.record_batch([[value] for value in values], _MESSAGE_SCHEMA)

    def merge(self, batches: Batches) -> Batches:
        """Incrementally merge the messages for one slice of one lane by element-wise maximum."""
        chunks_per_lane = self.chunks // self.lanes
        task_id = None
        registers = np.zeros((chunks_per_lane * self.height, self.width), np.uint8)
        for row in _rows(batches):
            task_id = row["task"]
            source_registers = self._matrix(row["registers"])
            source_indices, deltas = (
                _decompress_array(row[name], "<i4") for name in _ARC_FIELDS
            )
            # Targets are unique within a run, and each run copies at most `height` rows.
            run_starts = np.flatnonzero(
                (deltas <= 0) | (np.arange(len(deltas)) % self.height == 0)
            )
            for source, target in zip(
                np.split(source_indices, run_starts),
                np.split(deltas.cumsum(), run_starts),
            ):
                registers[target] = np.maximum(
                    registers[target], source_registers[source]
                )
        if task_id is not None:
            lane, slice_id = divmod(task_id, NUM_SLICES)
            for chunk_offset in range(chunks_per_lane):
                compressed = _compress_array(registers[chunk_offset::chunks_per_lane])
                yield pa.record_batch(
                    [[lane + chunk_offset * self.lanes], [slice_id], [compressed]],
                    _SLICE_SCHEMA,
                )

    def finish(self, slices: pa.Table) -> pa.Table:
        """Concatenate a chunk's slices into one serialized sketch per player."""
        parts = slices.sort_by("slice")["registers"].to_pylist()
        registers = np.hstack([self._matrix(part) for part in parts])
        vertex_ids = slices["chunk"][0].as_py() + self.chunks * np.arange(self.height)
        return pa.table(
            [vertex_ids, [_serialize_sketch(row, self.bits) for row in registers]],
            _SKETCH_SCHEMA,
        )

    def _matrix(self, compressed: bytes) -> np.ndarray:
        return _decompress_array(compressed, "u1").reshape(-1, self.width)


def _apply_per_chunk(
    rows: DataFrame, func: Callable, output_schema: pa.Schema, *extra_keys: str
) -> DataFrame:
    # Wrap `func`, or Spark would count a bound method's `self` and also pass the grouping key.
    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return rows.groupBy("chunk", *extra_keys).applyInArrow(
        apply_to_group, from_arrow_schema(output_schema)
    )


def _serialize_sketch(registers: np.ndarray, bits: int) -> bytes:
    """Serialize registers as a merged HLL_8 sketch in the DataSketches format that Spark reads."""
    counts = np.bincount(registers, minlength=64)
    weighted_sums = (
        counts[:32] @ _REGISTER_WEIGHTS[:32],
        counts[32:] @ _REGISTER_WEIGHTS[32:],
    )
    preamble_ints = 10
    version = 1
    family_id = 7
    merged_flag = 16
    hll8_mode = 10
    header = bytes(
        [preamble_ints, version, family_id, bits, 0, merged_flag, 0, hll8_mode]
    )
    return (
        header
        + struct.pack("<3d2i", 0, *weighted_sums, counts[0], 0)
        + registers.tobytes()
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _compress_array(array: np.ndarray) -> bytes:
    return array.nbytes.to_bytes(8, "little") + pa.compress(
        array.tobytes(), "zstd", asbytes=True
    )


def _decompress_array(compressed: bytes, dtype: str) -> np.ndarray:
    size = int.from_bytes(compressed[:8], "little")
    return np.frombuffer(pa.decompress(compressed[8:], size, "zstd"), dtype)
