"""Summaries of date columns, whose cardinality stays low regardless of the row count."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_date_bounds(rows: DataFrame, date_col: str) -> tuple[date | None, date | None]:
    """Return the earliest and latest date in a column, or `(None, None)` if it has no dates."""
    return tuple(rows.agg(F.min(date_col), F.max(date_col)).first())


def get_max_date(rows: DataFrame, date_col: str) -> date | None:
    """Return the latest date in a column. Filtering on it as a literal enables file pruning."""
    return get_date_bounds(rows, date_col)[1]


def distinct_dates(rows: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates, each with a 1-based `date_index` and the total `date_count`."""
    dates = rows.agg(F.sort_array(F.collect_set(date_col)).alias("dates"))
    indexed = dates.select(F.posexplode("dates"), F.size("dates").alias("date_count"))
    return indexed.selectExpr(
        f"col AS {date_col}", "pos + 1 AS date_index", "date_count"
    )
