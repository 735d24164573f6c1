"""The order of rows in text files, which a scan does not expose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.joins import lookup
from rungboard.operators.ranking import with_prefix_sum
from rungboard.sources.scratch import materialize

FILE_BLOCK_EXPRS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _block",
)

_BLOCK_KEY = ["_file", "_block"]


def with_file_blocks(scan: DataFrame) -> DataFrame:
    """Note for each row of a file scan, or of a file stream, the block that it was read from."""
    return scan.selectExpr("*", *FILE_BLOCK_EXPRS)


def with_row_seq(scan: DataFrame) -> DataFrame:
    """Turn the notes of `with_file_blocks` into `row_seq`: from 0, by file path and then by line.

    A large file is still read by many tasks. Rows are counted per block of a file, and only those
    counts are put in order.
    """
    rows = in_fixed_order(scan)
    return assign_row_seq(rows, get_file_blocks(rows), "_file")


def in_fixed_order(scan: DataFrame) -> DataFrame:
    """Give the rows ids that count up within a block, and stay the same whenever they are read."""
    return materialize(scan.selectExpr("*", "monotonically_increasing_id() AS _id"))


def get_file_blocks(rows: DataFrame) -> DataFrame:
    """One row for each block of rows `in_fixed_order`."""
    return rows.groupBy(_BLOCK_KEY).agg(
        F.min("_id").alias("_first_id"), F.count("*").alias("_rows")
    )


def assign_row_seq(rows: DataFrame, blocks: DataFrame, file_order: str) -> DataFrame:
    """The rows of the given blocks with `row_seq`, and with any columns added to those blocks."""
    blocks = materialize(
        with_prefix_sum(blocks, "_before", "_rows", [file_order, "_block"])
    )
    placed = lookup(rows, blocks, _BLOCK_KEY, "inner")
    placed = placed.selectExpr("_before + _id - _first_id AS row_seq", "*")
    return placed.drop(
        *_BLOCK_KEY, "_id", "_first_id", "_rows", "_before", "group_total"
    )
