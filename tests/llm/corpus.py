"""Helpers for building small document tables. All texts are synthetic test data."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score size key cell label draw band first count word words place license spans sketch
    taken target document row weight round ids component_id kept item_id coverage start""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Émile ÉMILE 😀\x00\x1c x y\vz\r\n",
    "a" * 70_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(arrow_table(table_name, list(rows))).repartition(3)
    return df.withColumns(
        {c: F.lit("extra") for c in CONFLICTING_COLUMNS if c not in df.columns}
    )


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write all three tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, list(tables.get(name, []))), folder / f"{name}.parquet"
        )
    return str(folder)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(num_words)]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a small vocabulary with Zipf-like word frequencies."""
    return " ".join(f"word{int(400 ** rng.random())}" for _ in range(num_words))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles_of(text: str | None) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[i : i + 5]) for i in range(min(len(words), max(len(words) - 4, 1)))
    }


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets
