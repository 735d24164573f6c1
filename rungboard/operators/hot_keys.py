"""Skew-aware lookups: a broadcast join for the few hot keys and a shuffle join for the rest.

Unlike `salting`, this reads the rows once and leaves the lookup table's key unchanged, so a table
already partitioned by that key is not reshuffled. It does not depend on adaptive query execution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.operators.joins import Keys, as_key_list, lookup
from rungboard.session import shuffle_partitions

# Fewer rows cannot cause a straggler task, and any key beyond the cap has under 0.1% of the rows.
MIN_HOT_ROWS = 1_000
MAX_HOT_KEYS = 1_000

HotKeys = Sequence[str | int | None]


def hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Return the values of `columns` that have more rows than an average shuffle partition."""
    keys = rows.select(F.explode(F.array(*columns)).alias("key"))
    counts = keys.rollup("key").agg(
        F.count("*").alias("n"), F.grouping("key").alias("is_total")
    )
    candidates = counts.where(F.col("n") >= MIN_HOT_ROWS).orderBy(
        F.desc("is_total"), F.desc("n")
    )
    top_counts = candidates.take(1 + MAX_HOT_KEYS)
    total_partitions = shuffle_partitions(rows.sparkSession) * len(columns)
    return [
        row.key for row in top_counts[1:] if row.n * total_partitions > top_counts[0].n
    ]


def hot_keys_by_piece(
    rows: DataFrame, piece: str, piece_rows: float, *columns: str
) -> HotKeys:
    """Find hot keys for rows joined in chunks of about `piece_rows`, split by the column `piece`.

    A key is hot if it would cause a straggler task in any chunk, however rare it is in the others.
    """
    rows_per_partition = piece_rows / shuffle_partitions(rows.sparkSession)
    keys = rows.select(piece, F.explode(F.array(*columns)).alias("key"))
    counts = keys.groupBy(piece, "key").agg(F.count("*").alias("n"))
    hot_counts = counts.where(
        (F.col("n") >= MIN_HOT_ROWS) & (F.col("n") > rows_per_partition)
    )
    max_counts = hot_counts.groupBy("key").agg(F.max("n").alias("n"))
    return [
        row.key for row in max_counts.orderBy(F.desc("n"), "key").take(MAX_HOT_KEYS)
    ]


def is_in_keys(column: str, keys: HotKeys) -> Column:
    """Return a predicate that checks whether `column` is in `keys`, which may include null."""
    matches_non_null = F.col(column).isin([key for key in keys if key is not None])
    return matches_non_null | F.isnull(column) if None in keys else matches_non_null


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    hot: HotKeys | None = None,
    where: str | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    """Run a left `lookup`, distributing rows whose first join key is `hot` across partitions.

    The first key must be a string or integer. The table's rows for hot keys are broadcast, so any
    other join keys must have low cardinality. Rows handled by the broadcast join go through the
    shuffle with a hash of `row_seq` in place of their key. Without that column, all columns are
    hashed, so collapse exact duplicates first.

    The choice of `hot` keys does not affect the result. If omitted, they are detected from `rows`.
    """
    key, *other_keys = as_key_list(on)
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return lookup(rows, table, on, "left", where, nulls_match)
    is_hot = is_in_keys(key, hot)
    hash_cols = ["row_seq"] if "row_seq" in rows.columns else rows.columns
    hot_aliases = {
        name: f"_hot_{name}" for name in table.columns if name not in as_key_list(on)
    }
    synthetic_key = F.hash(*hash_cols).cast(rows.schema[key].dataType)
    routed = rows.withColumn(
        "_route", F.when(is_hot, synthetic_key).otherwise(F.col(key))
    )
    hot_joined = lookup(
        routed, F.broadcast(table.where(is_hot)), on, "left", where, nulls_match
    )
    hot_joined = hot_joined.withColumnsRenamed(hot_aliases)
    routed_table = table.withColumnRenamed(key, "_route")
    joined = lookup(
        hot_joined, routed_table, ["_route", *other_keys], "left", where, nulls_match
    )
    merged_cols = {
        name: F.when(is_hot, F.col(hot_aliases[name])).otherwise(F.col(name))
        for name in hot_aliases
    }
    return joined.withColumns(merged_cols).drop("_route", *hot_aliases.values())
