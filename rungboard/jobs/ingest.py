"""Jobs that ingest CSV files into typed tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rungboard.operators.joins import union_by_name
from rungboard.operators.ranking import sort_with_position
from rungboard.reports.uploads import upload_manifest, upload_quarantine
from rungboard.session import run_in_parallel
from rungboard.sources import files
from rungboard.sources.exports import parse_export_lines, get_valid_matches
from rungboard.sources.schemas import (
    LISTING_COLUMN_ALIASES,
    MATCH_FIELDS,
    SCHEMAS,
    STORED_TABLES,
)
from rungboard.sources.scratch import Scratch, job_scratch
from rungboard.sources.sheets import read_csv_files
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from rungboard.sources.uploads import UploadFolder

_IMPORT_REPORT_SCHEMA = """row_seq long, tournament_id string, player string, name string, row_date date,
    rating double"""


def read_match_export(
    spark: SparkSession,
    csv_folder: str,
    header_mapping: Mapping[str, str] | None = None,
    export_date: date | None = None,
) -> DataFrame:
    """Read an `UploadFolder` into a `raw_matches` DataFrame, dropping malformed lines.

    Nothing is quarantined, so this raises `ValueError` for a non-empty file that `run_ingest`
    would reject.
    """
    uploads = UploadFolder(spark, csv_folder, export_date).read()
    if rejected_files := uploads.files.where("reason IS NOT NULL AND size > 0").take(3):
        raise ValueError(
            f"cannot use {({file.full_path: file.reason for file in rejected_files})}"
        )
    return get_valid_matches(parse_export_lines(uploads.lines, header_mapping))


def run_ingest(
    spark: SparkSession,
    csv_folder: str,
    out_folder: str | None,
    header_mapping: Mapping[str, str] | None = None,
    export_date: date | None = None,
) -> Tables:
    """Run `ingest_lines` on an `UploadFolder`, listing accepted and rejected files in `uploads`."""
    with job_scratch(spark):
        uploads = UploadFolder(spark, csv_folder, export_date).read()
        return ingest_lines(
            uploads.lines, out_folder, header_mapping, uploads=uploads.files
        )


def ingest_lines(
    lines_df: DataFrame,
    out_folder: str | None,
    header_mapping: Mapping[str, str] | None = None,
    **extra_tables: DataFrame,
) -> Tables:
    """Commit valid lines to `raw_matches` and malformed lines, with reasons, to `broken_lines`.

    Both tables are written in a single pass. `extra_tables` are included in the same commit.
    """
    store = Tables(lines_df.sparkSession, out_folder)
    with job_scratch(store.spark):
        outcome = F.expr("IF(reason IS NULL, 'sound', 'broken')")
        parsed_df = parse_export_lines(lines_df, header_mapping).withColumn(
            "outcome", outcome
        )
        valid, malformed = store.stage_parts(
            "split_lines", parsed_df, "outcome", ["sound", "broken"]
        )
        matches = valid.without("file_name", "line", "reason", "outcome")
        malformed = malformed.without(*MATCH_FIELDS, "outcome")
        store.commit(
            {"raw_matches": matches, "broken_lines": malformed, **extra_tables}
        )
    return store


def run_manifest(
    csv_folder: str, store: TableStore, header_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Build and return a manifest of all files in an `UploadFolder` without changing ladder state.

    Overwrites `upload_manifest` and `quarantine`. The latter lists rejected files and malformed
    lines, each with its full path and rejection reason.
    """
    with job_scratch(store.spark) as scratch:
        uploads = UploadFolder(store.spark, csv_folder).read()
        parsed_df = parse_export_lines(uploads.lines, header_mapping)
        input_dfs = uploads.files, parsed_df.drop(
            *MATCH_FIELDS.keys() - {"score_a", "score_b"}
        )
        materialized = run_in_parallel(
            store.spark, (partial(scratch.keep, df) for df in input_dfs)
        )
        manifest_df = upload_manifest(*materialized)
        quarantine_df = upload_quarantine(*materialized)
        store.commit({"upload_manifest": manifest_df, "quarantine": quarantine_df})
    return store.read("upload_manifest")


def import_sheets(csv_folder: str, state: Tables) -> list[str]:
    """Overwrite stored tables from matching CSV sheets in a single commit and return their names.

    Use this to migrate a ladder from a spreadsheet or refresh manually maintained tables. A sheet
    is a `<table>.csv` file or a `<table>` folder of files read in name order; see `read_csv_files`.
    Invalid rows overwrite `rejected_<table>`, with their `sheet` and `reason`. Where present,
    `row_seq` is a zero-based index over all the sheet's rows, so the first of any duplicate rows
    still takes precedence.
    """
    candidates = (
        (name, f"{csv_folder}/{name}{suffix}")
        for name in STORED_TABLES
        for suffix in ("", ".csv")
    )
    paths = {name: path for name, path in candidates if files.exists(state.spark, path)}
    if not paths:
        raise FileNotFoundError(
            f"{csv_folder} has nothing that is named after a stored table"
        )
    with job_scratch(state.spark) as scratch:
        read_tasks = (
            partial(_read_typed_sheet, state.spark, *sheet, scratch)
            for sheet in paths.items()
        )
        tables = {}
        for name, sheet_df in zip(paths, run_in_parallel(state.spark, read_tasks)):
            tables[name] = sheet_df.where("reason IS NULL").select(SCHEMAS[name].names)
            rejected_df = sheet_df.where("reason IS NOT NULL")
            tables[f"rejected_{name}"] = rejected_df.select(
                F.lit(name).alias("sheet"), "*"
            )
        state.commit(tables)
    return list(paths)


def build_import_report(state: Tables, table_names: Sequence[str]) -> DataFrame:
    """List every row of the given sheets with its `table_name` and an `imported` flag.

    `position` is the one-based row number for order-sensitive sheets. Each row includes the
    tournament, player, name, date and rating where its table has those columns.
    """
    report_dfs = [
        state.read(prefix + name)
        .select(*SCHEMAS[name].names, F.lit(not prefix).alias("imported"))
        .withColumnsRenamed(
            {"store": "name"} if name == "stores" else LISTING_COLUMN_ALIASES
        )
        .withColumn("table_name", F.lit(name))
        for name in table_names
        for prefix in ("", "rejected_")
    ]
    empty_df = state.spark.read.schema(_IMPORT_REPORT_SCHEMA).parquet()
    combined_df = union_by_name(empty_df, *report_dfs).withColumn(
        "position", F.col("row_seq") + 1
    )
    return combined_df.select(
        "table_name", "position", "imported", *empty_df.columns[1:]
    )


def _read_typed_sheet(
    spark: SparkSession, name: str, path: str, scratch: Scratch
) -> DataFrame:
    table_schema = SCHEMAS[name]
    csv_schema = StructType(
        [field for field in table_schema if field.name != "row_seq"]
    )
    sheet_df = scratch.keep(read_csv_files(spark, [path], csv_schema))
    if "row_seq" not in table_schema.names:
        return sheet_df
    numbered_df = sort_with_position(sheet_df, ["row_seq"])
    return numbered_df.withColumn("row_seq", F.col("position") - 1).drop("position")
