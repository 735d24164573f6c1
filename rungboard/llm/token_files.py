"""Write a corpus as shards of token ids, sorted by ascending `doc_id`, and read it back.

    <folder>/shards/    shard files in the `planes` format
    <folder>/manifest/  a committed table with one row per shard, which defines the shard order

Texts are range-partitioned by id in a single shuffle, and each task streams its partition into
shards. Every task attempt uses unique file names and readers only see files listed in the manifest,
so neither a lost executor nor an interrupted run can expose a partial corpus.
"""

from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.llm.batches import bounded_slices, split_text_batches
from rungboard.llm.planes import PlaneLayout, ShardReader, ShardWriter
from rungboard.llm.subwords import ENCODE_BYTES, SubwordEncoder
from rungboard.llm.tasks import Batches, select_id_and_text, map_batches
from rungboard.operators.ranking import with_prefix_sum
from rungboard.sources.scratch import Scratch
from rungboard.sources.store import TableStore

IDS_PER_READ = 1 << 21

_SHARD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "bytes": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: SubwordEncoder,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
    shard_ids: int = 1 << 28,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write shards and return the committed manifest.

    A null or empty text is encoded as just `end_id`. Duplicate rows are preserved. Null document
    ids sort first, and ties on `doc_id` are broken by a hash of the text. Empty input produces an
    empty manifest. Writing to the same folder again overwrites its corpus. Columns other than
    `doc_id` and `text` are ignored, regardless of name.

    Args:
        folder: Output directory, accessible to both Spark and `pyarrow.fs` on every executor.
        shard_ids: Token count at which a task rolls over to a new shard.
    """
    spark = documents.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    store = TableStore(spark, folder)
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards, f"{store.root}/shards", encoder, end_id, layout, shard_ids
    )
    with Scratch(spark) as scratch:
        shards = scratch.keep(
            map_batches(sorted_documents, write_partition, _SHARD_SCHEMA)
        )
        manifest = with_prefix_sum(shards, "start", "n_tokens", ["file"])
        return store.publish("manifest", manifest.select(*_SHARD_SCHEMA.names, "start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document in the corpus.

    `start` is the document's global token offset. `ids` holds its token ids, including the end id,
    as little-endian unsigned 32-bit integers. A corrupt shard fails the job.
    """
    store = TableStore(spark, folder)
    manifest = store.read("manifest")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = manifest.select("file", "start").repartitionByRange(n_partitions, "start")
    return map_batches(
        shards, partial(_read_shards, f"{store.root}/shards"), _DOCUMENT_SCHEMA
    )


def _write_shards(
    folder: str,
    encoder: SubwordEncoder,
    end_id: int,
    layout: PlaneLayout,
    shard_ids: int,
    batches: Batches,
) -> Batches:
    file_system, path = _resolve_filesystem(folder)
    chunks = split_text_batches(batches, ENCODE_BYTES)
    for shard_index, first_chunk in enumerate(chunks):
        # File names sort in corpus order.
        file_name = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}-{uuid4().hex}.planes"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            writer = ShardWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                writer.add(
                    chunk["doc_id"], encoder.encode(chunk["text"]).followed_by(end_id)
                )
                if writer.n_tokens >= shard_ids:
                    break
            writer.finish()
            row = file_name, writer.n_documents, writer.n_tokens, stream.tell()
        yield pa.record_batch([[value] for value in row], _SHARD_SCHEMA)


def _read_shards(folder: str, batches: Batches) -> Batches:
    file_system, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            reader = ShardReader(file)
            for row_slice in bounded_slices(np.diff(reader.offsets), IDS_PER_READ):
                ids, starts = (
                    reader.documents(row_slice),
                    entry["start"] + reader.offsets[row_slice],
                )
                columns = [
                    reader.doc_ids[row_slice],
                    starts,
                    ids.lengths,
                    ids.to_bytes(),
                ]
                yield pa.record_batch(columns, _DOCUMENT_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme in ("s3a", "s3n") else uri)
