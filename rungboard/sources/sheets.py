"""Read and write tables as CSV with headers, where unquoted NA is null and quoted NA is a string.

Spark's CSV source cannot distinguish the two on read or write, and it reads each file in a single
task when fields may be multiline. These files are therefore read and written as lines of text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rungboard.functions import csv_fields
from rungboard.functions.evaluation import with_pushdown_barrier
from rungboard.operators.dedupe import first_per_key
from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.sources import files
from rungboard.sources.file_order import with_file_blocks, with_row_seq
from rungboard.sources.schemas import TEXT
from rungboard.sources.scratch import materialize

# A quote still open after this many lines is treated as unmatched, and its line as malformed.
MAX_RECORD_LINES = 100_000

# `monotonically_increasing_id` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 1 << 33


class UnknownHeaderError(ValueError):
    """Raised when a file's header cannot be mapped to the table's columns."""


def write_csv_folder(df: DataFrame, folder: str, quote_all_text: bool = False) -> None:
    """Write a new folder of CSV files with headers, named in partition order."""
    spark = df.sparkSession
    header = ",".join(df.columns)
    fields = (
        csv_fields.encode_field(
            F.col(name).cast("string"), quote_all_text and dtype == "string"
        )
        for name, dtype in df.dtypes
    )
    record = F.concat_ws(",", *fields)
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = F.when(is_first_row, F.array(F.lit(header), record)).otherwise(
        F.array(record)
    )
    staging = files.ManagedFolder(spark, folder)
    writer = df.select(F.explode(lines)).write.option("maxRecordsPerFile", 0)
    writer.text(staging.path, compression="none", lineSep="\n")
    parts = [
        path
        for path, size in files.walk(spark, staging.path)
        if size and path.endswith(".txt")
    ]
    for index, path in enumerate(sorted(parts, key=lambda path: (len(path), path))):
        files.rename(spark, path, f"{folder}/part-{index:07d}.csv")
    if not parts:
        files.create_text(spark, f"{folder}/part-{0:07d}.csv", f"{header}\n")
    staging.remove()


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files or folders into typed rows, with a `row_seq` that increases in file order.

    Columns are resolved from each file's header. A header with the expected field count and no
    known name out of position is treated as a translation and read by position. Missing columns are
    null. Whitespace and line breaks in strings are preserved, and empty lines are skipped.

    A field that cannot be cast to its type is null. Rows that fail casting or parsing have a
    `reason`, along with the source `file` and raw `record` so that they can be fixed.

    Raises:
        UnknownHeaderError: If a header is malformed, or has neither a known column name nor the
            expected field count.
    """
    records = _read_records(spark, paths)
    layouts = materialize(
        _resolve_column_positions(first_per_key(records, "file"), schema.names)
    )
    if unresolved := layouts.where("places IS NULL").take(1):
        raise UnknownHeaderError(
            f"the header of {unresolved[0].file} has none of {schema.names}"
        )
    ordered_fields = F.transform("places", lambda position: F.get("fields", position))
    tokenized = (
        skew_aware_lookup(records, layouts, "file")
        .where("row_seq > header_seq")
        .withColumn(
            "fields", with_pushdown_barrier(csv_fields.split_fields(F.col("record")))
        )
        .withColumn(
            "reason", csv_fields.get_structure_error(F.col("fields"), F.col("width"))
        )
        .withColumn("fields", F.when(F.isnull("reason"), ordered_fields))
    )
    values, cast_errors = [], []
    for index, column in enumerate(schema):
        field = F.col("fields")[index]
        if column.dataType == TEXT:
            values.append(csv_fields.unquote_field(field).alias(column.name))
        else:
            text = csv_fields.normalize_null_text(csv_fields.field_text(field))
            value = csv_fields.try_cast_text(text, column.dataType)
            values.append(value.alias(column.name))
            cast_errors.append(
                F.when(text.isNotNull() & value.isNull(), f"bad_{column.name}")
            )
    parsed = tokenized.select(
        "row_seq", *values, F.coalesce("reason", *cast_errors), "file", "record"
    )
    error_context = {
        name: F.when(F.isnotnull("reason"), F.col(name)) for name in ("file", "record")
    }
    return parsed.toDF("row_seq", *schema.names, "reason", *error_context).withColumns(
        error_context
    )


def _read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each raw `record` with its `file` and the `row_seq` of its first line."""
    text = spark.read.text(
        [files.escape_glob(spark, str(path)) for path in paths], lineSep="\n"
    )
    scan = with_file_blocks(text).withColumn("file", F.col("_file"))
    lines = with_row_seq(scan).selectExpr("row_seq", "file", "value AS record")
    multiline = materialize(_merge_multiline_records(lines))
    merged_seqs = multiline.selectExpr(
        "explode(sequence(row_seq, last_seq)) AS row_seq"
    )
    records = lines.join(merged_seqs, "row_seq", "left_anti").unionByName(
        multiline.drop("last_seq")
    )
    return records.withColumn("record", _strip_carriage_return(F.col("record"))).where(
        "record <> ''"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines from an unclosed quoted field through the next line with an odd quote count.

    Only the sequence numbers of lines with an odd quote count are sorted. Such a line closes any
    open field, and otherwise opens one if it can, so a stray quote corrupts only its own row.
    """
    record = F.col("record")
    file_window = "OVER (PARTITION BY file ORDER BY row_seq)"
    odd_quote_lines = lines.where(F.regexp_count(record, F.lit('"')) % 2 == 1)
    spans = (
        odd_quote_lines.select(
            "file", "row_seq", csv_fields.ends_in_open_field(record).alias("may_open")
        )
        .selectExpr(
            "*",
            f"row_number() {file_window} AS n",
            f"lead(row_seq) {file_window} AS last_seq",
        )
        .selectExpr("*", f"n - max(IF(may_open, 0, n)) {file_window} AS turn")
        .where(f"turn % 2 = 1 AND last_seq - row_seq < {MAX_RECORD_LINES}")
    )
    span_seqs = spans.selectExpr(
        "row_seq AS first_seq", "explode(sequence(row_seq, last_seq)) seq"
    )
    merged = (
        lines.join(span_seqs, F.expr("row_seq = seq"))
        .groupBy("first_seq", "file")
        .agg(
            F.expr(
                "concat_ws('\\n', sort_array(collect_list(struct(seq, record))).record) AS record"
            ),
            F.max("seq").alias("last_seq"),
        )
    )
    valid_records = merged.where(
        csv_fields.split_fields(_strip_carriage_return(record)).isNotNull()
    )
    return valid_records.withColumnRenamed("first_seq", "row_seq")


def _strip_carriage_return(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def _resolve_column_positions(headers: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's header field count and the position of each column."""
    names = F.transform(csv_fields.split_fields(F.col("record")), csv_fields.field_text)
    positions_by_name = F.transform(
        F.lit(columns), lambda name: F.array_position("names", name) - 1
    )
    in_schema_order = "size(filter(named, (place, own) -> place NOT IN (-1, own))) = 0"
    positions_expr = f"""CASE
        WHEN size(names) = {len(columns)} AND {in_schema_order} THEN sequence(0, {len(columns) - 1})
        WHEN array_max(named) >= 0 THEN CAST(named AS ARRAY<INT>) END AS places"""
    parsed_headers = headers.withColumn("names", names).withColumn(
        "named", positions_by_name
    )
    return parsed_headers.selectExpr(
        "file", "row_seq AS header_seq", "size(names) AS width", positions_expr
    )
