"""Helpers that limit how often Spark evaluates an expression."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that downstream filters do not re-evaluate it.

    Spark pushes a predicate through a projection by inlining the expression, but cannot do so
    through a generator. Predicates on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expr))


def interval_index_sql(
    expr: str, lower_bounds: Sequence[float], offset: int = 0
) -> str:
    """Build SQL that binary-searches sorted `lower_bounds` for the index of the last one <= `expr`.

    Values below every bound map to index 0, and null maps to the last index.
    """
    if len(lower_bounds) <= 1:
        return str(offset)
    mid = len(lower_bounds) // 2
    left_sql = interval_index_sql(expr, lower_bounds[:mid], offset)
    right_sql = interval_index_sql(expr, lower_bounds[mid:], offset + mid)
    return f"IF({expr} < {lower_bounds[mid]}, {left_sql}, {right_sql})"
