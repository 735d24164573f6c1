"""Upload manifest and quarantine reports, built from `Uploads.files` and `parse_export_lines`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.operators.joins import union_by_name, lookup

_COUNT_CONDITIONS = {
    "matches": "reason IS NULL",
    "wins_a": "reason IS NULL AND score_a > score_b",
    "broken_lines": "reason IN ('broken_quoting', 'wrong_field_count')",
}


def upload_manifest(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return one row per file with its `path`, `export_date`, `status` and line counts.

    The status is 'undated', 'unreadable' or 'read', and only files that were read have nonzero
    counts. `wins_a` is a sanity check that a file's score columns were parsed correctly.
    """
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    )
    status = """CASE WHEN export_date IS NULL THEN 'undated'
        WHEN reason IS NOT NULL THEN 'unreadable' ELSE 'read' END AS status"""
    file_stats = lookup(
        files, parsed_lines.groupBy("file_name").agg(*counts), "file_name"
    )
    return file_stats.selectExpr(
        "file_name AS path", "export_date", status, *_COUNT_CONDITIONS
    ).fillna(0)


def upload_quarantine(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return each rejected file and each malformed `line`, with its `full_path` and `reason`."""
    malformed_lines = parsed_lines.where("reason IS NOT NULL")
    lines_with_path = skew_aware_lookup(
        malformed_lines, files.select("file_name", "full_path"), "file_name"
    )
    rejected_files = files.where("reason IS NOT NULL")
    return union_by_name(rejected_files, lines_with_path).select(
        "full_path", "reason", "row_seq", "line"
    )
