"""A file-based table store with atomic multi-table commits.

    <root>/<table>/run=<id>/      immutable data files written by one run
    <root>/_commits/<n>.json      manifest listing the run folders of each table

A run writes its data to new folders and then creates the next manifest. Readers use the latest
commit, so they see all of a run or none of it, a run can overwrite a table it is reading, and
files orphaned by an interrupted run are never read. Appends write only the new rows.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rungboard.session import run_in_parallel
from rungboard.sources import files
from rungboard.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Raised when another run has committed since this run loaded its snapshot."""


@dataclass(frozen=True)
class Written:
    """A reference to data already on disk, which can be committed without copying it."""

    schema: StructType
    paths: tuple[str, ...]

    def plus(self, other: "Written") -> "Written":
        """Combine both sets of files using `other`'s schema. New columns are null in old rows."""
        return Written(other.schema, self.paths + other.paths)

    def without(self, *columns: str) -> "Written":
        """Return a reference to the same files with `columns` dropped from the schema."""
        remaining_fields = [field for field in self.schema if field.name not in columns]
        return Written(StructType(remaining_fields), self.paths)


Changes = Mapping[str, DataFrame | Written]


class TableStore:
    """A snapshot of the tables in a folder, as of the latest commit when the store was opened.

    If no folder is given, the store uses a new one under `spark.checkpoint.dir`.

    Attributes:
        notes: Small JSON metadata values committed with the tables, such as stream progress.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, str(folder or new_scratch_path(spark)))
        self.commit_no = 0
        self.notes: dict = {}
        self._tables: dict[str, Written] = {}
        self._changed_in: dict[str, int] = {}
        if commits := files.glob(spark, f"{self.root}/_commits/*.json"):
            self._load(json.loads(files.read_text(spark, commits[-1])))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def written(self, name: str) -> Written:
        """Return the schema and data paths of a table."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name!r}")
        return self._tables[name]

    def changed_in(self, name: str) -> int:
        """Return the number of the commit that last modified a table, or 0 if there is none."""
        return self._changed_in.get(name, 0)

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        return self.scan(self.written(name))

    def read_numbered(self, name: str) -> DataFrame:
        """Read a keyless table, adding `row_seq` to distinguish duplicate rows within each file."""
        return self.scan(self.written(name), "_metadata.row_index AS row_seq")

    def scan(self, written: Written, *extra_exprs: str) -> DataFrame:
        """Read staged or committed data, using one scan for all runs under each table folder."""
        paths_by_folder = defaultdict(list)
        for path in written.paths:
            paths_by_folder[path.rpartition("/run=")[0]].append(path)
        scans = []
        columns = [f"`{name}`" for name in written.schema.names]
        for table_folder, paths in paths_by_folder.items():
            reader = self._reader().schema(written.schema)
            if table_folder:
                reader = reader.option("basePath", table_folder)
            scans.append(reader.load(paths).selectExpr(*columns, *extra_exprs))
        if not scans:
            return (
                self._reader()
                .schema(written.schema)
                .load([])
                .selectExpr(*columns, *extra_exprs)
            )
        return reduce(DataFrame.union, scans)

    def stage(self, name: str, rows: DataFrame | Written) -> Written:
        """Write rows for a table. They are not visible to readers until committed."""
        if isinstance(rows, Written):
            return rows
        path = self.run_folder(name, uuid4().hex)
        self._write(name, rows, path)
        return Written(rows.schema, (path,))

    def stage_parts(
        self, name: str, rows: DataFrame, partition_col: str, values: list[str]
    ) -> list[Written]:
        """Stage rows in one partitioned write and return a `Written` for each of `values`."""
        path = self.run_folder(name, uuid4().hex)
        self._writer(name, rows).partitionBy(partition_col).save(path)
        folders = (f"{path}/{partition_col}={value}" for value in values)
        return [
            Written(rows.schema, (f,) if files.exists(self.spark, f) else ())
            for f in folders
        ]

    def stage_all(self, tables: Changes) -> dict[str, Written]:
        """Stage multiple tables in parallel."""
        writes = (partial(self.stage, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, writes)))

    def run_folder(self, name: str, run_id: str) -> str:
        """Return a run's output path for a table."""
        # The "r" prefix stops partition discovery from inferring a numeric type for the ID.
        return f"{self.root}/{name}/run=r{run_id}"

    def commit(
        self,
        replace: Changes | None = None,
        append: Changes | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Atomically overwrite or append to the given tables, leaving all others unchanged."""
        replace, append = replace or {}, append or {}
        if conflicts := replace.keys() & append.keys():
            raise ValueError(f"cannot both replace and append to {sorted(conflicts)}")
        commit_no = self.commit_no + 1
        tables = dict(self._tables)
        changed_in = dict(self._changed_in)
        for name, staged in self.stage_all({**replace, **append}).items():
            if name in append and name in self:
                staged = self.written(name).plus(staged)
            tables[name], changed_in[name] = staged, commit_no
        manifest = {
            "number": commit_no,
            "notes": {**self.notes, **(notes or {})},
            "tables": {
                name: {
                    "changed_in": changed_in.get(name, 0),
                    "paths": [
                        path.removeprefix(f"{self.root}/") for path in table.paths
                    ],
                    "schema": table.schema.jsonValue(),
                }
                for name, table in tables.items()
            },
        }
        path = f"{self.root}/_commits/{commit_no:012d}.json"
        try:
            files.create_text(self.spark, path, json.dumps(manifest))
        except FileExistsError:
            raise ConcurrentCommitError(
                f"{self.root} has changed since it was read"
            ) from None
        self._load(manifest)
        log.info(
            "commit %d of %s changed %s",
            commit_no,
            self.root,
            sorted({*replace, *append}),
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return its committed contents."""
        self.commit(replace={name: rows})
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List run folders not referenced by the current commit, for use by a retention job.

        This includes the folders of runs that are still writing or have yet to be resumed.
        """
        referenced = [
            f"{path}/" for table in self._tables.values() for path in table.paths
        ]
        runs = files.glob(self.spark, f"{self.root}/*/run=*")
        return [
            run
            for run in runs
            if not any(path.startswith(f"{run}/") for path in referenced)
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _write(self, name: str, rows: DataFrame, path: str) -> None:
        self._writer(name, rows).save(path)

    def _writer(self, name: str, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").option("compression", "zstd")

    def _load(self, manifest: dict) -> None:
        self.commit_no, self.notes = manifest["number"], manifest["notes"]
        for name, table in manifest["tables"].items():
            paths = (
                path if ":/" in path else f"{self.root}/{path}"
                for path in table["paths"]
            )
            self._tables[name] = Written(
                StructType.fromJson(table["schema"]), tuple(paths)
            )
            self._changed_in[name] = table["changed_in"]
