from rungboard.sources import uploads
from tests.support import get_query_plan, crash_at_call


def test_file_date_is_not_parsed_per_line(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "results_2025-02-10.csv").write_text("score_a\n1\n")
    # Deliberately corrupt gzip file: the read fails if it is opened.
    (tmp_path / "undated.csv.gz").write_text("not an archive")
    scans = crash_at_call(monkeypatch, uploads, "in_fixed_order", 0)
    assert uploads.UploadFolder(spark, tmp_path).read().lines.count() == 2
    assert "regexp_extract" not in get_query_plan(scans[0][0], capsys)
