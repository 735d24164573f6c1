"""Discover and read uploaded files, assigning export dates and accounting for every file.

Spark scans skip empty files and names that start with '_' or '.', so the folder is also listed and
the listing is reconciled with the scan. Each file is identified by its full path, which also
determines its export date. Files without a date are rejected without being opened.
"""

import json
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rungboard.functions.dates import date_literal, parse_upload_date
from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.operators.joins import absent_from, lookup
from rungboard.sources import files
from rungboard.sources.exports import parse_file_headers
from rungboard.sources.file_order import (
    get_file_blocks,
    in_fixed_order,
    assign_row_seq,
    with_file_blocks,
)
from rungboard.sources.scratch import new_materialization_path, materialize

# Matches the temporary paths that Hadoop tools use for in-progress writes.
_IN_PROGRESS_PATH_PATTERN = r"(\A|/)_temporary/|\._COPYING_\z"


@dataclass(frozen=True)
class Uploads:
    """The metadata and contents of a set of uploaded files.

    Attributes:
        files: One row per file, with `file_name` (relative to the upload folder), `full_path`,
            `size`, `export_date` and a rejection `reason` if the file is unusable.
        lines: The lines of the files that have an export date, as an `export_lines` table.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Uploads":
        """Build uploads from an `export_lines` table, taking each file's date from its header row."""
        headers = materialize(parse_file_headers(lines))
        dated_lines = skew_aware_lookup(
            lines.drop("export_date"), headers.drop("reason"), "file_name"
        )
        file_exprs = "file_name", "file_name AS full_path", "bigint(NULL) AS size"
        return cls(
            headers.selectExpr(*file_exprs, "export_date", "reason"), dated_lines
        )


class UploadFolder:
    """A folder of uploaded files, read recursively regardless of extension, or a single file.

    Compressed files, such as `.csv.gz`, are decompressed. A corrupt one fails the read, because a
    partially rated export cannot be corrected by uploading the rest later.

    Args:
        export_date: Fallback date for files whose path contains no date.
    """

    def __init__(self, spark: SparkSession, path: str, export_date: date | None = None):
        self._spark = spark
        self._export_date = export_date
        self._path = files.qualify_path(spark, str(path))

    def listing(self) -> DataFrame:
        """List all files with the `Uploads.files` schema, setting only path-based rejection reasons."""
        is_file = files.is_file(self._spark, self._path)
        folder = self._path.rpartition("/")[0] if is_file else self._path.rstrip("/")
        file_records = [
            {
                "file_name": path.removeprefix(f"{folder}/"),
                "full_path": path,
                "size": size,
            }
            for path, size in files.walk(self._spark, self._path)
        ]
        listing = self._as_table(
            file_records, "file_name string, full_path string, size long"
        )
        reason = F.when(F.isnull("export_date"), "no_date_in_path")
        reason = reason.when(
            F.col("file_name").rlike(_IN_PROGRESS_PATH_PATTERN), "unfinished_copy"
        )
        dated_listing = listing.withColumn("export_date", self._date("full_path"))
        return dated_listing.withColumn("reason", reason)

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Scan the lines of dated files with a batch or streaming reader, as input for `read`."""
        return self._lines(reader).where(self._date(_plain_path("_file")).isNotNull())

    def read(
        self, listing: DataFrame | None = None, scanned_lines: DataFrame | None = None
    ) -> Uploads:
        """Read the files in `listing` (default: all), reusing lines from `scan` where possible.

        `row_seq` is ordered by path and then by line, even when a large file is split across tasks.
        """
        listing = self.listing() if listing is None else listing
        rows = in_fixed_order(
            self._scan_listed(listing) if scanned_lines is None else scanned_lines
        )
        blocks = get_file_blocks(rows).withColumn("full_path", _plain_path("_file"))
        expected_files = listing.where("reason IS NULL AND size > 0").drop(
            "size", "reason"
        )
        if skipped_paths := [
            row.full_path
            for row in absent_from(expected_files, blocks, "full_path").collect()
        ]:
            skipped_rows, skipped_blocks = self._read_under_other_names(skipped_paths)
            rows, blocks = rows.union(skipped_rows), blocks.union(skipped_blocks)
        lines = assign_row_seq(
            rows, lookup(blocks, expected_files, "full_path", "inner"), "file_name"
        )
        lines = lines.select("row_seq", "export_date", "file_name", "line")

        headers = parse_file_headers(lines).selectExpr(
            "file_name", "reason AS fault", "true AS seen"
        )
        reason = F.expr("coalesce(reason, IF(seen, fault, 'empty_file'))")
        validated_files = lookup(listing, headers, "file_name").withColumn(
            "reason", reason
        )
        return Uploads(validated_files.select(listing.columns), lines)

    def _scan_listed(self, listing: DataFrame) -> DataFrame:
        """Like `scan`, but use the listing's dates to avoid parsing a date for every line."""
        dated_paths = [
            row.full_path for row in listing.dropna(subset="export_date").collect()
        ]
        return self._lines(self._spark.read).where(
            _plain_path("_file").isin(dated_paths)
        )

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        pattern = files.escape_glob(self._spark, self._path)
        return _as_lines(reader.option("recursiveFileLookup", True).text(pattern))

    def _read_under_other_names(self, paths: list[str]) -> tuple[DataFrame, DataFrame]:
        """Return the lines and blocks of files that a scan skips, read in place by the executors.

        A Hadoop ViewFs mount table gives each file a non-hidden alias that keeps its extension.
        """
        mount_table, mounts, aliases = uuid4().hex, {}, []
        for index, path in enumerate(paths):
            suffix = path.rpartition(".")[2]
            name = f"{index}.{suffix if suffix.isalnum() else 'csv'}"
            mounts[f"fs.viewfs.mounttable.{mount_table}.link./{name}"] = files.to_uri(
                self._spark, path
            )
            aliases.append(
                {"_file": f"viewfs://{mount_table}/{name}", "full_path": path}
            )
        text = self._spark.read.options(**mounts).text(
            [alias["_file"] for alias in aliases]
        )
        rows = in_fixed_order(_as_lines(text))
        original_paths = self._as_table(aliases, "_file string, full_path string")
        return rows, lookup(get_file_blocks(rows), original_paths, "_file")

    def _date(self, full_path: Column | str) -> Column:
        return F.coalesce(parse_upload_date(full_path), date_literal(self._export_date))

    def _as_table(self, records: list[dict], schema: str) -> DataFrame:
        path = new_materialization_path(self._spark)
        files.create_text(self._spark, path, "\n".join(map(json.dumps, records)))
        return self._spark.read.schema(schema).json(path)


def _as_lines(text: DataFrame) -> DataFrame:
    return with_file_blocks(text).withColumnRenamed("value", "line")


def _plain_path(uri_col: str) -> Column:
    """Normalize a file URI from a Spark scan to the path format used in file listings."""
    decoded = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    return F.replace(decoded, F.lit(":///"), F.lit(":/"))
