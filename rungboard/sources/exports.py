"""Parse the CSV exports that organisers upload.

Each file has one record per line and a header that lists its columns in any order. Malformed lines
are never repaired: they are tagged with a reason and quarantined.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.functions import csv_fields
from rungboard.functions.csv_fields import field_text, split_fields
from rungboard.functions.evaluation import with_pushdown_barrier
from rungboard.operators.dedupe import first_per_key
from rungboard.operators.hot_keys import hot_keys, skew_aware_lookup
from rungboard.session import run_in_parallel
from rungboard.sources.schemas import INT, MATCH_FIELDS
from rungboard.sources.scratch import materialize

# Maps the headers of a Spanish-language export to column names.
SPANISH_HEADERS = {
    "id_torneo": "tournament_id",
    "nombre_torneo": "tournament_name",
    "tienda": "store",
    "estado": "status",
    "juego": "game",
    "formato": "format",
    "ronda": "round_no",
    "tor_a": "player_a",
    "tor_b": "player_b",
    "jugador_a": "name_a",
    "jugador_b": "name_b",
    "raza_a": "faction_a",
    "raza_b": "faction_b",
    "resultado_a": "score_a",
    "resultado_b": "score_b",
}


def parse_export_lines(
    lines: DataFrame, header_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse lines into typed columns for `get_valid_matches` and `broken_lines`.

    Valid header lines are dropped. `header_mapping` maps header names to column names where they
    differ.
    """
    read_headers = partial(materialize, _file_layouts(lines, header_mapping))
    find_hot_files = partial(hot_keys, lines, "file_name")
    layouts, hot_files = run_in_parallel(
        lines.sparkSession, [read_headers, find_hot_files]
    )
    empty_line_error = F.when(F.col("line") == "", "empty_line")
    structure_error = csv_fields.get_structure_error(F.col("fields"), F.col("width"))
    tokenized = (
        skew_aware_lookup(lines, layouts, "file_name", hot_files)
        .where("row_seq <> header_seq OR header_fault IS NOT NULL")
        .withColumn("fields", with_pushdown_barrier(split_fields(F.col("line"))))
        .withColumn(
            "reason", F.coalesce("header_fault", empty_line_error, structure_error)
        )
        .withColumn("places", F.when(F.isnull("reason"), F.col("places")))
    )
    source_exprs = (
        "row_seq",
        "export_date",
        "file_name",
        "IF(reason IS NULL, NULL, line) AS line",
    )
    # Project each field as its own column so it gets codegen and unused fields are pruned.
    field_exprs = (
        f"get(fields, places[{index}]) AS {name}"
        for index, name in enumerate(MATCH_FIELDS)
    )
    text_cols = {name: field_text(F.col(name)) for name in MATCH_FIELDS}
    normalized_cols = {
        name: csv_fields.normalize_null_text(F.col(name)) for name in MATCH_FIELDS
    }
    int_names = (name for name, dtype in MATCH_FIELDS.items() if dtype == INT)
    int_cols = {name: csv_fields.int_value(F.col(name)) for name in int_names}
    raw_fields = tokenized.selectExpr(*source_exprs, "reason", *field_exprs)
    return (
        raw_fields.withColumns(text_cols)
        .withColumns(normalized_cols)
        .withColumns(int_cols)
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each `file_name` with its header's `export_date` and any rejection `reason`."""
    headers = first_per_key(lines, "file_name").withColumn(
        "names", split_fields(F.col("line"))
    )
    return headers.select(
        "file_name", "export_date", _header_error_reason().alias("reason")
    )


def _header_error_reason() -> Column:
    return F.when(F.col("line") == "", "empty_header").when(
        F.isnull("names"), "broken_header"
    )


def _file_layouts(
    lines: DataFrame, header_mapping: Mapping[str, str] | None
) -> DataFrame:
    """Return each file's header field count and the position of each match column."""
    headers = first_per_key(lines.select("file_name", "row_seq", "line"), "file_name")
    names = F.transform(split_fields(F.col("line")), field_text)
    if header_mapping:
        renames = F.create_map(
            *(F.lit(item) for pair in header_mapping.items() for item in pair)
        )
        names = F.transform(
            names, lambda name: F.coalesce(F.try_element_at(renames, name), name)
        )
    expected_names = F.lit(list(MATCH_FIELDS))
    positions = F.transform(
        expected_names, lambda name: F.array_position("names", name) - 1
    )
    return headers.withColumn("names", names).select(
        "file_name",
        F.col("row_seq").alias("header_seq"),
        _header_error_reason().alias("header_fault"),
        F.array_size("names").alias("width"),
        positions.cast("array<int>").alias("places"),
    )


def get_valid_matches(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as a `raw_matches` table. Columns missing from a header are null."""
    return parsed_lines.where("reason IS NULL").select(
        "row_seq", "export_date", *MATCH_FIELDS
    )


def broken_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source file and error reason."""
    malformed_lines = parsed_lines.where("reason IS NOT NULL")
    return malformed_lines.select(
        "row_seq", "export_date", "file_name", "line", "reason"
    )
