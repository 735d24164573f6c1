"""Deduplication by key. Rows are reduced map-side, so a hot key shuffles one row per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.joins import Keys, as_key_list, with_group_totals

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date"}


def first_per_key(rows: DataFrame, keys: Keys, order_by: str = "row_seq") -> DataFrame:
    """Return the entire first row for each key, including any null values.

    `order_by` is a SQL ordering, such as 'version DESC, row_seq'. It must never be null and must
    leave no ties between distinct rows with the same key.
    """
    keys, dtypes = as_key_list(keys), dict(rows.dtypes)
    value_cols = [name for name in dtypes if name not in keys]
    if order_by in value_cols and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in value_cols
    ):
        # Fixed-width types allow a hash aggregation, which avoids a sort.
        agg_exprs = (
            F.expr(f"min_by({name}, {order_by}) AS {name}") for name in value_cols
        )
        return rows.groupBy(keys).agg(*agg_exprs).selectExpr(*dtypes)
    # Spark rewrites this filter as a window group limit, applied before the shuffle.
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return rows.selectExpr("*", row_number_sql).where("_place = 1").drop("_place")


def latest_with_ties(rows: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return all rows that have the maximum `order_by` value for their key."""
    with_latest = with_group_totals(rows, keys, _latest=F.max(order_by))
    return with_latest.where(f"{order_by} = _latest").drop("_latest")
