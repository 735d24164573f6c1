"""Prefix sums, ranks and row positions over groups of any size.

A window function sends an entire group to one task. To avoid that, the rows are first range
partitioned into slices of similar size, regardless of groups and ties. The window then runs within
each slice, and a summary with one row per group and slice provides the offset from earlier slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rungboard.sources.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# Structs compare equal even when their fields are null, so an equi-join on these two columns is
# null-safe and reuses the window's shuffle. Slices are balanced, so neither step is skewed.
GROUP, SLICE = "_group", "_slice"

_ACROSS_SLICES_WINDOW = f"OVER (PARTITION BY {GROUP} ORDER BY {SLICE})"

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column | str,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the column `name`: the sum of `amount` over the preceding rows in each row's group.

    Also adds `group_total`, the sum over the whole group.
    """
    return with_prefix_sum_by_slice(
        _assign_slices(rows, group_by, order_by), name, amount, order_by
    )


def with_prefix_sum_by_slice(
    sliced: DataFrame, name: str, amount: Column | str, order_by: Order
) -> DataFrame:
    """Like `with_prefix_sum`, for rows with a `GROUP` and a `SLICE` that follows the sort order."""
    summary = sliced.groupBy(GROUP, SLICE).agg(F.sum(amount).alias("total"))
    summary = summary.selectExpr(
        GROUP,
        SLICE,
        f"sum(total) {_ACROSS_SLICES_WINDOW} - total AS _offset",
        f"sum(total) OVER (PARTITION BY {GROUP}) AS group_total",
    )
    local_sums = sliced.withColumn(name, _prefix_sum(amount, order_by))
    joined = local_sums.join(summary, [GROUP, SLICE], "left")
    return joined.withColumn(name, F.expr(f"{name} + _offset")).drop(
        GROUP, SLICE, "_offset"
    )


def with_rank(
    rows: DataFrame, score: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank` by descending `score` within each group, leaving gaps after ties (1, 2, 2, 4).

    A null score gets a null rank. To break ties by additional columns, pass a struct.
    """
    order_by = [F.desc("_merit")]
    sliced = _assign_slices(rows.withColumn("_merit", score), group_by, order_by)
    local_ranks = sliced.withColumn("_place", F.rank().over(_slice_window(order_by)))
    rank_sql = "IF(_merit IS NULL, NULL, int(IF(_place = 1, _top_rank, _offset + _place))) AS rank"
    joined = local_ranks.join(_rank_offsets(local_ranks), [GROUP, SLICE], "left")
    return joined.selectExpr(*rows.columns, rank_sql)


def sort_by_rank(rows: DataFrame, score_col: str, then_by: str) -> DataFrame:
    """Rank by a numeric column as `with_rank` does, then sort by rank (nulls last) and `then_by`.

    The rows are range partitioned by score in one shuffle, and writing the result preserves their
    order. Tied rows stay in one partition, where a window finds the first of them. The largest ties
    are instead split by `then_by`; there is at most one per partition, so their start positions are
    small enough to broadcast.
    """
    keyed = materialize(rows.withColumn("_merit", _to_sortable_long(score_col)))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ties = keyed.groupBy("_merit").count().where("count > 1 AND _merit IS NOT NULL")
    hot_scores = [
        value for value, _ in ties.orderBy(F.desc("count")).take(n_partitions)
    ]
    should_split = F.isnull("_merit") | F.col("_merit").isin(hot_scores)
    partitioned = keyed.withColumn("_lane", F.when(should_split, F.col(then_by)))
    partitioned = partitioned.repartitionByRange(F.desc("_merit"), "_lane")
    index_in_tie = (
        F.row_number().over(Window.partitionBy("_merit", "_lane").orderBy(then_by)) - 1
    )
    order_by = [F.desc("_merit"), then_by, "_in_tie"]
    positioned = _with_position(
        partitioned.withColumn("_in_tie", index_in_tie), order_by
    )
    tie_starts = (
        positioned.where(should_split)
        .groupBy("_merit")
        .agg(F.min("position").alias("_start"))
    )
    rank_sql = (
        "IF(_merit IS NULL, NULL, int(coalesce(_start, position - _in_tie))) AS rank"
    )
    return positioned.join(F.broadcast(tie_starts), "_merit", "left").selectExpr(
        *rows.columns, rank_sql
    )


def _to_sortable_long(number: str) -> Column:
    """Encode a double as an order-preserving long. A window keyed on the double would reshuffle."""
    bits_sql = f"bigint(java_method('java.lang.Double', 'doubleToLongBits', abs(double({number}))))"
    return F.expr(f"IF({number} IS NULL, NULL, IF({number} < 0, -1, 1) * {bits_sql})")


def _rank_offsets(local_ranks: DataFrame) -> DataFrame:
    """Return each slice's row offset and top rank, accounting for ties that span slices."""
    summary = local_ranks.groupBy(GROUP, SLICE).agg(
        F.expr("count(*) AS size"),
        F.expr("max(_merit) AS top"),
        F.expr("max_by(_merit, _place) AS bottom"),
        F.expr("max(_place) AS bottom_place"),
    )
    bottom_rank_sql = f"min(_offset + bottom_place) OVER (PARTITION BY {GROUP}, bottom)"
    tied_rank_sql = f"IF(top = lag(bottom) {_ACROSS_SLICES_WINDOW}, lag(bottom_rank) {_ACROSS_SLICES_WINDOW}, NULL)"
    return (
        summary.selectExpr("*", f"sum(size) {_ACROSS_SLICES_WINDOW} - size AS _offset")
        .selectExpr("*", f"{bottom_rank_sql} AS bottom_rank")
        .selectExpr(
            GROUP,
            SLICE,
            "_offset",
            f"coalesce({tied_rank_sql}, _offset + 1) AS _top_rank",
        )
    )


def top_per_group(
    rows: DataFrame, rank_expr: Column, name: str, limit: int
) -> DataFrame:
    """Keep the rows whose `rank_expr`, a windowed rank or row number, is at most `limit`.

    Spark applies this limit in every task before the shuffle, so large groups need no slicing.
    """
    return rows.withColumn(name, rank_expr).where(F.col(name) <= limit)


def sort_with_position(rows: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and add a 1-based `position`. Writing the result preserves the order."""
    return _with_position(_range_partition(rows, order_by), order_by)


def _with_position(partitioned: DataFrame, order_by: Order) -> DataFrame:
    ordered = partitioned.sortWithinPartitions(*order_by)
    ordered = checkpoint(ordered.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    partition_starts = [1]
    for index in range(max(partition_sizes, default=0)):
        partition_starts.append(partition_starts[-1] + partition_sizes.get(index, 0))
    start = F.expr(f"array({', '.join(f'{value}L' for value in partition_starts)})")[
        partition_id
    ]
    row_index = F.col("_id").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return ordered.withColumn("position", start + row_index).drop("_id")


def _range_partition(rows: DataFrame, order_by: Order) -> DataFrame:
    """Range partition by `order_by`, using the source partition id to split oversized ties."""
    with_source = rows.withColumn("_source", F.spark_partition_id())
    return with_source.repartitionByRange(*order_by, "_source").drop("_source")


def _assign_slices(
    rows: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    group_key = F.struct(*group_by) if group_by else F.lit(True)
    partitioned = _range_partition(rows, [*group_by, *order_by])
    # Range bounds are sampled, so materialize the slices to keep them stable across both reads.
    return materialize(
        partitioned.withColumns({GROUP: group_key, SLICE: F.spark_partition_id()})
    )


def _slice_window(order_by: Order) -> WindowSpec:
    return Window.partitionBy(GROUP, SLICE).orderBy(*order_by)


def _prefix_sum(amount: Column | str, order_by: Order) -> Column:
    preceding_window = _slice_window(order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))
