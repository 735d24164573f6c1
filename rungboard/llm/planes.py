"""Shard file format: fixed-size blocks of token ids, split into separately compressed planes.

The high bytes of token ids vary far less than the low bytes. Each block is transposed so that a
plane holds the same byte or bit of every id, which lets zstandard adapt its entropy coding to each
plane. All numbers are little-endian.

    planes           per block: one zstandard frame per plane, least significant first
    chunk index      uint64 file offset of each frame, plus the end offset of the last frame
    document index   per document: int64 id, bool null-id flag, uint64 token count
    footer           see FOOTER

Any range of tokens can be read by decompressing only the blocks it overlaps.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from rungboard.llm.batches import Ragged, lengths_to_offsets

MAGIC = b"IDPLANE1"
# Chunk index offset, token and document counts, ids per block, bytes per id, bits per plane, magic.
FOOTER = struct.Struct("<QQQIHH8s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout of the token ids in a shard.

    Attributes:
        block_ids: Token ids per block. Only the last block of a shard may have fewer.
        id_bytes: Bytes per token id, either 2 or 4.
        plane_bits: 8 for byte planes or 1 for bit planes.
    """

    block_ids: int = 1 << 17
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"not a possible layout: {self}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Split a block of token ids into planes, one per row."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"id {ids.max()} does not fit in {self.id_bytes} bytes")
        planes = ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(len(ids), -1).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct a block of `count` token ids from its planes."""
        ids = np.zeros(count, "<u4")
        for plane_index, plane in enumerate(planes):
            values = (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            )
            ids |= values.astype("<u4") << plane_index * self.plane_bits
        return ids


class ShardWriter:
    """Appends documents to an output stream, buffering less than one block of tokens."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.n_tokens = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._frame_offsets, self._documents = [0], []

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        """Append one document for each row of `token_ids`."""
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), token_ids.lengths]
        self._documents.append(np.rec.fromarrays(columns, DOCUMENT_DTYPE).tobytes())
        self.n_tokens += len(token_ids.values)
        self.n_documents += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids.values])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write both indexes and the footer."""
        if len(self._waiting):
            self._write_block()
        self._stream.write(np.array(self._frame_offsets, "<u8").tobytes())
        self._stream.write(b"".join(self._documents))
        sizes = self._frame_offsets[-1], self.n_tokens, self.n_documents
        layout = self._layout.block_ids, self._layout.id_bytes, self._layout.plane_bits
        self._stream.write(FOOTER.pack(*sizes, *layout, MAGIC))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.split(block):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._frame_offsets.append(self._frame_offsets[-1] + bytes_written)


class ShardReader:
    """Random-access reader for one shard. Does not require Spark, so training loops can use it.

    Attributes:
        doc_ids: Document ids, in the order their tokens are stored.
        offsets: Starting token offset of each document, plus the end offset of the last one.
    """

    def __init__(self, file: pa.NativeFile):
        indexes_end = file.size() - FOOTER.size
        footer = file.read_at(FOOTER.size, indexes_end) if indexes_end >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        indexes_start, self.n_tokens, n_documents, *layout, _ = FOOTER.unpack(footer)
        indexes = file.read_at(indexes_end - indexes_start, indexes_start)
        doc_index_start = len(indexes) - n_documents * DOCUMENT_DTYPE.itemsize
        documents = np.frombuffer(indexes[doc_index_start:], DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.offsets = lengths_to_offsets(documents["n_tokens"].astype(np.int64))
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._frame_offsets = np.frombuffer(indexes[:doc_index_start], "<u8")
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions `[start, end)` as unsigned 32-bit integers."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {end} are not among the shard's {self.n_tokens}"
            )
        block_size = self._layout.block_ids
        blocks = [
            self._block(i) for i in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : end - start
        ]

    def documents(self, rows: slice) -> Ragged:
        """Read the token ids of a contiguous range of documents."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(
            self.read(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )

    def _block(self, index: int) -> np.ndarray:
        layout = self._layout
        offsets = self._frame_offsets[index * layout.planes :][
            : layout.planes + 1
        ].tolist()
        chunk = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(chunk, [offset - offsets[0] for offset in offsets[1:-1]])
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return layout.join(
            planes, min(layout.block_ids, self.n_tokens - index * layout.block_ids)
        )
