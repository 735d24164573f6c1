"""Typed access to the ladder's tables, partitioned so that runs avoid scanning the full history.

`ratings` is partitioned by version and `entries` by event month. `tournament_index` holds the
tournament IDs in `entries`, partitioned by the month encoded in the ID. Undated rows use month 0.
"""

from collections import ChainMap
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rungboard.functions.dates import date_literal, month_number, parse_tournament_date
from rungboard.session import run_in_parallel
from rungboard.sources import files
from rungboard.sources.schemas import INT, SCHEMAS, STORED_TABLES, check_schema
from rungboard.sources.store import Changes, TableStore, Written

INDEX = "tournament_index"


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The `{name}` table.")


class Tables(TableStore):
    """A store that reads and writes the ladder's tables with their declared schemas.

    The folder may contain committed state or plain `<table>.parquet` files. If `start_from` is
    given and the folder has no commits, the store starts as a shallow clone of that state: data
    files are shared rather than copied, and all changes are written to this folder.
    """

    raw_matches = _table_property("raw_matches")
    export_lines = _table_property("export_lines")
    players = _table_property("players")
    entries = _table_property("entries")
    results = _table_property("results")
    ratings = _table_property("ratings")
    ledger = _table_property("ledger")
    stores = _table_property("stores")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        start_from: "Tables | None" = None,
    ):
        super().__init__(spark, folder)
        if start_from is not None and self.commit_no == 0:
            shared_tables = (name for name in STORED_TABLES if name in start_from)
            self._tables = {name: start_from.written(name) for name in shared_tables}
            if start_from.is_indexed:
                self._tables[INDEX] = start_from.written(INDEX)

    def __contains__(self, name: str) -> bool:
        if super().__contains__(name):
            return True
        return name in SCHEMAS and files.exists(self.spark, self._plain_path(name))

    def written(self, name: str) -> Written:
        if name in SCHEMAS and name not in self._tables:
            return Written(SCHEMAS[name], (self._plain_path(name),))
        return super().written(name)

    def branch(self, folder: str | None = None) -> "Tables":
        """Create a shallow clone of these tables that writes its changes to another folder."""
        return Tables(self.spark, folder, start_from=self)

    @property
    def is_indexed(self) -> bool:
        """Whether the tournament index is up to date. True after any commit to `entries`."""
        return INDEX in self and self.changed_in(INDEX) >= self.changed_in("entries")

    def known_tournaments(self, matches: DataFrame) -> DataFrame:
        """Return stored tournament IDs, including at least those that also appear in `matches`.

        If an index is available, only the partitions for the months in `matches` are read.
        """
        if not self.is_indexed:
            return self.entries.select("tournament_id")
        # Safe to collect: there is at most one row per calendar month.
        months = [
            month
            for (month,) in matches.select(_partition_month(INDEX)).distinct().collect()
        ]
        return self._with_month(INDEX).where(F.col("month").isin(months)).drop("month")

    def entries_since(self, start_date: Column) -> DataFrame:
        """Read entries on or after a constant `start_date`, pruning earlier month partitions."""
        # Plain Parquet files are unpartitioned, so their month is null.
        partition_filter = F.isnull("month") | (
            F.col("month") >= month_number(start_date)
        )
        recent_entries = self._with_month("entries").where(partition_filter)
        return recent_entries.where(F.col("event_date") >= start_date).drop("month")

    def stage_without_version(self, version: date) -> Written:
        """Stage the rating history without `version`. Only plain files containing it are rewritten."""
        retained_paths, version_suffix = [], f"/version={version}"
        is_excluded = F.col("version").eqNullSafe(date_literal(version))
        for path in self.written("ratings").paths:
            if path.endswith(".parquet"):
                ratings = self.scan(Written(SCHEMAS["ratings"], (path,)))
                can_reuse = ratings.where(is_excluded).isEmpty()
                retained_paths += (
                    [path]
                    if can_reuse
                    else self.stage("ratings", ratings.where(~is_excluded)).paths
                )
            elif files.exists(self.spark, path + version_suffix):
                retained_paths += files.glob(
                    self.spark, f"{files.escape_glob(self.spark, path)}/version=*"
                )
            else:
                retained_paths.append(path)
        return Written(
            SCHEMAS["ratings"],
            tuple(path for path in retained_paths if not path.endswith(version_suffix)),
        )

    def check_files(self, name: str) -> None:
        """Raise `SchemaMismatchError` if a plain Parquet table differs from its declared schema.

        Reading with the declared schema would silently fill a missing column with nulls. Run
        folders are skipped because they were validated on write.
        """
        for path in self.written(name).paths:
            if path.endswith(".parquet"):
                check_schema(name, self.spark.read.parquet(path))

    def stage(self, name: str, rows: DataFrame | Written) -> Written:
        """Validate rows against any declared schema and stage them, adding `row_seq` if needed."""
        if name in SCHEMAS and isinstance(rows, DataFrame):
            declared_columns = SCHEMAS[name].names
            if "row_seq" in declared_columns and "row_seq" not in rows.columns:
                rows = rows.withColumn("row_seq", F.monotonically_increasing_id())
            check_schema(name, rows)
            rows = rows.selectExpr(*declared_columns)
        return super().stage(name, rows)

    def run_folder(self, name: str, run_id: str) -> str:
        # Existing state may have unpartitioned entries, and one scan cannot mix partition layouts.
        return super().run_folder(
            "entries_by_month" if name == "entries" else name, run_id
        )

    def commit(
        self,
        replace: Changes | None = None,
        append: Changes | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit changes, updating the tournament index in the same commit if `entries` changes."""
        replace, append = replace or {}, append or {}
        if ("entries" in replace) != ("entries" in append):
            changes = {**replace, **append}
            rebuild_index = (
                "entries" in append and "entries" in self and not self.is_indexed
            )
            stage_entries = partial(
                self._stage_with_index, changes.pop("entries"), rebuild_index
            )
            staged = ChainMap(
                *run_in_parallel(
                    self.spark, [stage_entries, partial(self.stage_all, changes)]
                )
            )
            replace, append = (
                {name: staged[name] for name in tables} for tables in (replace, append)
            )
            (append if "entries" in append and self.is_indexed else replace)[INDEX] = (
                staged[INDEX]
            )
        super().commit(replace, append, notes)

    def _stage_with_index(
        self, entries: DataFrame | Written, rebuild_index: bool
    ) -> Changes:
        staged = self.stage("entries", entries)
        to_index = self.scan(
            self.written("entries").plus(staged) if rebuild_index else staged
        )
        return {
            "entries": staged,
            INDEX: self.stage(INDEX, to_index[["tournament_id"]].distinct()),
        }

    def _with_month(self, name: str) -> DataFrame:
        written = self.written(name)
        schema = StructType([*written.schema, StructField("month", INT)])
        return self.scan(Written(schema, written.paths))

    def _plain_path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _writer(self, name: str, rows: DataFrame) -> DataFrameWriter:
        if name in ("entries", INDEX):
            rebalanced = rows.withColumn("month", _partition_month(name)).hint(
                "rebalance", "month"
            )
            return super()._writer(name, rebalanced).partitionBy("month")
        writer = super()._writer(name, rows)
        return writer.partitionBy("version") if name == "ratings" else writer


def _partition_month(name: str) -> Column:
    return month_number(
        parse_tournament_date("tournament_id") if name == INDEX else "event_date"
    )
