"""Null-safe joins that avoid sending all rows of a hot key to a single task.

The right side always has one row per key, so only the left can be skewed. No join hints are used:
Spark broadcasts the right side if it is small enough, and otherwise adaptive query execution (AQE)
splits the skewed left partitions. AQE only splits a join that has its own shuffle on both sides and
whose partitioning is not reused downstream. Null-safe keys ensure both, because they are hashed
differently from the plain keys of upstream and downstream aggregations. Two consecutive lookups on
the same key would share a partitioning, so join their lookup tables first.

AQE measures skew in compressed bytes, which underestimates skew from duplicate rows. If a key is
expected to be hot, use `hot_keys` or `salting`, which handle the skew explicitly.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


class CardinalityError(ValueError):
    """Raised when a lookup key matches more than one row."""


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    where: str | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    """Join `rows` to `table`, which must have at most one row per key that satisfies `where`.

    The join can reuse the table's existing partitioning only when `nulls_match` is False.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in as_key_list(on)}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    ]
    join_condition = F.expr(
        " AND ".join([*conditions, f"({where})"] if where else conditions)
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def present_in(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in `other` (null-safe semi join)."""
    return lookup(rows, other.select(as_key_list(on)).distinct(), on, "left_semi")


def absent_from(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in `other` (null-safe anti join)."""
    return lookup(rows, other.select(as_key_list(on)).distinct(), on, "left_anti")


def with_group_totals(
    rows: DataFrame, group_by: Keys, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, without sending the group to one task as a window would."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return lookup(rows, rows.groupBy(as_key_list(group_by)).agg(*agg_exprs), group_by)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def find_cardinality_violations(
    rows: DataFrame, table: DataFrame, on: Keys
) -> DataFrame:
    """Return the duplicate keys in `table` that `rows` references, with their count as `copies`.

    A join is many-to-one if there are none, and one-to-one if there are none in either direction.
    """
    duplicate_keys = (
        table.groupBy(as_key_list(on))
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return present_in(duplicate_keys, rows, on)


def require_no_violations(violations: DataFrame) -> None:
    """Raise `CardinalityError` with a few examples if `violations` is not empty."""
    if examples := violations.take(3):
        example_dicts = [row.asDict() for row in examples]
        raise CardinalityError(
            f"lookups match several rows, for example {example_dicts}"
        )
