"""As-of joins: look up the history row that was in effect on a given date.

Each key's history is split into non-overlapping intervals that cover all time, and a left row joins
the one interval that contains its date. Left rows are therefore never duplicated, sorted by time or
grouped by key, and the intervals of hot keys are broadcast.

Time is also split into buckets (`_era`) of a few history dates each, and the bucket is part of the
join key. Each row is thus compared with only a few intervals, however long the history grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.functions.evaluation import interval_index_sql
from rungboard.operators.hot_keys import HotKeys, skew_aware_lookup
from rungboard.operators.joins import Keys, as_key_list
from rungboard.sources.scratch import materialize

DATES_PER_BUCKET = 4


class AsOfTable:
    """A history table, prepared once and reused across as-of joins.

    Each join adds the matching history row to `rows` as the struct `output_col`, or null if there
    is no match. `hot` is passed to `skew_aware_lookup`.

    Args:
        history: One row per key and date, with the columns `keys`, `date_col` and any values.
    """

    def __init__(self, history: DataFrame, keys: Keys, date_col: str):
        self._keys = as_key_list(keys)
        # Safe to collect: the number of distinct dates does not grow with the row count.
        dates = history.agg(F.sort_array(F.collect_set(F.unix_date(date_col)))).first()[
            0
        ]
        self._era_starts = dates[::DATES_PER_BUCKET]
        record_sql = f"struct({', '.join(name for name in history.columns if name not in self._keys)})"
        window_sql = f"OVER (PARTITION BY {', '.join(self._keys)} ORDER BY {date_col})"
        intervals = history.selectExpr(
            *self._keys,
            f"{date_col} AS _from",
            f"lead({date_col}) {window_sql} AS _until",
            f"lag({date_col}) {window_sql} IS NULL AS _is_first",
            f"{record_sql} AS _own",
            f"lead({record_sql}) {window_sql} AS _next",
        )
        first_bucket = f"IF(_is_first, 0, {self._era('_from')})"
        last_bucket = self._era("_until - 1")
        self.spans = materialize(
            intervals.selectExpr(
                "*", f"explode(sequence({first_bucket}, {last_bucket})) _era"
            )
        )

    def backward(
        self,
        rows: DataFrame,
        on: Keys,
        as_of: Column,
        output_col: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join the latest history row on or before `as_of`, matching on the key columns `on`."""
        joined = self._with_neighbours(rows, on, as_of, hot)
        return joined.withColumnRenamed("_backward", output_col).drop("_forward")

    def forward(
        self,
        rows: DataFrame,
        on: Keys,
        as_of: Column,
        output_col: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join the earliest history row on or after `as_of`."""
        joined = self._with_neighbours(rows, on, as_of, hot)
        return joined.withColumnRenamed("_forward", output_col).drop("_backward")

    def with_fallback(
        self,
        rows: DataFrame,
        on: Keys,
        as_of: Column,
        output_col: str,
        value_col: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join backward, then forward only if `value_col` is null. This is not a "nearest" join.

        The struct holds the resolved value and the `backward` and `forward` rows that were checked.
        """
        result_sql = f"""struct(
            coalesce(_backward.{value_col}, _forward.{value_col}) AS {value_col},
            _backward AS backward,
            IF(_backward.{value_col} IS NULL, _forward, NULL) AS forward) AS {output_col}"""
        joined = self._with_neighbours(rows, on, as_of, hot)
        return joined.selectExpr("*", result_sql).drop("_backward", "_forward")

    def _era(self, date_sql: str) -> str:
        """Return SQL for a date's time bucket. Null, such as an open end date, maps to the last."""
        return interval_index_sql(f"unix_date({date_sql})", self._era_starts)

    def _with_neighbours(
        self, rows: DataFrame, on: Keys, as_of: Column, hot: HotKeys | None
    ) -> DataFrame:
        """Add the nearest history row in each direction, as `_backward` and `_forward`."""
        left = rows.withColumn("_day", as_of).selectExpr(
            "*", f"{self._era('_day')} AS _era"
        )
        intervals = self.spans.withColumnsRenamed(
            dict(zip(self._keys, as_key_list(on)))
        )
        in_interval = (
            "(_is_first OR _day >= _from) AND (_until IS NULL OR _day < _until)"
        )
        return skew_aware_lookup(
            left, intervals, [*as_key_list(on), "_era"], hot, in_interval
        ).selectExpr(
            "* EXCEPT (_day, _era, _from, _until, _is_first, _own, _next)",
            "IF(_day >= _from, _own, NULL) AS _backward",
            "CASE WHEN _day <= _from THEN _own WHEN _day > _from THEN _next END AS _forward",
        )
