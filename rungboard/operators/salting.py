"""Salted joins that handle key skew independently of adaptive query execution.

Each row gets one of `salt_count` salts, hashed from columns that vary within its key. The result
for a key is computed once and replicated only to the salts present in its rows, so rare keys avoid
replication. All functions scan `rows` twice. Joins are null-safe.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.operators.joins import Keys, as_key_list, lookup
from rungboard.session import shuffle_partitions
from rungboard.sources.scratch import materialize

# Use several salts per partition so that hash partitioning distributes a key evenly.
SALTS_PER_PARTITION = 4


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to distribute one key across all shuffle partitions."""
    return SALTS_PER_PARTITION * shuffle_partitions(spark)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    salt_columns: Keys,
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df` to `rows`, salting the join key with a hash of `salt_columns`."""
    salted = _with_salt(rows, salt_columns)
    return _join_on_salt(salted, _lookup_salted_keys(salted, lookup_df, on), on, how)


def salted_filter(
    rows: DataFrame, other: DataFrame, on: Keys, present: bool
) -> DataFrame:
    """Filter `rows` against `other` with a salted semi join if `present`, else an anti join.

    Rows are salted by `row_seq`, which also distributes exact duplicates, or by all columns if it
    is missing. Only keys found on both sides are materialized; if there are few, `rows` is filtered
    without being shuffled, regardless of the size of `other`.
    """
    salted = _with_salt(rows, "row_seq" if "row_seq" in rows.columns else rows.columns)
    matched_keys = _lookup_salted_keys(
        salted, other.select(as_key_list(on)).distinct(), on
    )
    # Rehash the salts: raw values compress so well that Spark might broadcast an oversized table.
    rehashed_salt = {"_salt": F.xxhash64("_salt", *as_key_list(on))}
    salted = salted.withColumns(rehashed_salt)
    matched_keys = materialize(matched_keys.withColumns(rehashed_salt))
    return _join_on_salt(
        salted, matched_keys, on, "left_semi" if present else "left_anti"
    )


def salted_group_totals(
    rows: DataFrame,
    by: Keys,
    salt_columns: Keys,
    having: str = "true",
    **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`."""
    salted = _with_salt(rows, salt_columns)
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    aggregated = (
        salted.groupBy(as_key_list(by)).agg(_collect_salts(), *agg_exprs).where(having)
    )
    return _join_on_salt(salted, _replicate_per_salt(aggregated), by, "inner")


def _with_salt(rows: DataFrame, salt_columns: Keys) -> DataFrame:
    num_salts = F.lit(salt_count(rows.sparkSession))
    return rows.withColumn(
        "_salt", F.pmod(F.hash(*as_key_list(salt_columns)), num_salts)
    )


def _collect_salts() -> Column:
    return F.collect_set("_salt").alias("_salts")


def _lookup_salted_keys(salted: DataFrame, lookup_df: DataFrame, on: Keys) -> DataFrame:
    salts_by_key = salted.groupBy(as_key_list(on)).agg(_collect_salts())
    return _replicate_per_salt(lookup(salts_by_key, lookup_df, on, "inner"))


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_salt", F.explode("_salts")).drop("_salts")


def _join_on_salt(
    salted: DataFrame, replicated: DataFrame, on: Keys, how: str
) -> DataFrame:
    return lookup(salted, replicated, [*as_key_list(on), "_salt"], how).drop("_salt")
