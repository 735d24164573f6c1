"""Tests for upload discovery, date parsing and the file manifest. All test data is synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rungboard.functions.dates import parse_upload_date
from rungboard.jobs.ingest import read_match_export, run_manifest
from rungboard.jobs.publish import run_update_and_publish
from rungboard.sources.schemas import STATE_TABLES
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from rungboard.streaming.inbox import Inbox
from rungboard.streaming.ladder import start_upload_updates
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    crash_at_call,
    collect_tuples,
    write_tables,
)

FIRST, SECOND, THIRD = map(day, ("2025-02-10", "2025-02-24", "2025-03-04"))

# The same result, a win for x, with two different column orders.
WIN_CSV = "tournament_id,status,game,player_a,player_b,score_a,score_b\n{},Reportado,Liga,x,{},2,0\n"
REORDERED_WIN_CSV = "score_b,score_a,tournament_id,status,game,player_a,player_b\n0,2,{},Reportado,Liga,x,{}"


def write_files(folder: Path, contents: dict[str, str | bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def test_upload_date_is_parsed_from_partition_with_filename_fallback(spark):
    dated_paths = """/r_25_03_04.csv /r_25_03_04_v0.csv /2025-03-04 /_20250304.csv.gz /r_2025_03_04.csv
        /v_01_25_03_04.csv /99999999_20250304.csv /export_date=2025-03-04/x/r_25_01_01.csv
        /export_date=2024-01-01/export_date=2025-03-04/r /export_date=2025-02-30/20250304""".split()
    undated_paths = """/r.csv /r_250304.csv /r_25_02_30.csv /r_202503041.csv /20250304/r.csv /00000304
        /2025-0304.csv /old_export_date=2025-03-04/r.csv""".split()
    expected = [(path, THIRD) for path in dated_paths] + [
        (path, None) for path in undated_paths
    ]
    paths = create_df(spark, "path string", expected)
    assert_same_rows(paths.select("path", parse_upload_date("path")), expected)


def test_every_file_is_ingested_or_quarantined(spread_spark, tmp_path):
    inbox_dir = tmp_path / "in [1] é"
    win_csv = WIN_CSV.format("T", "y")
    files = {
        "a/r_25_03_04.csv": (win_csv + '\nx"x\nshort\n', THIRD, "read", 1, 1, 2),
        "b/r_25_03_04.csv": (
            REORDERED_WIN_CSV.format("T", "y"),
            THIRD,
            "read",
            1,
            1,
            0,
        ),
        "_late {1} 5%+_20250304.csv": (win_csv + "T,,,,,0,2", THIRD, "read", 2, 1, 0),
        ".r_2025-03-04.csv.gz": (
            gzip.compress(win_csv.encode()),
            THIRD,
            "read",
            1,
            1,
            0,
        ),
        "_old/export_date=2025-02-10/r": (win_csv, FIRST, "read", 1, 1, 0),
        "header_20250304.csv": ("player_a\n", THIRD, "read", 0, 0, 0),
        "empty_20250304.csv": ("", THIRD, "unreadable", 0, 0, 0),
        "empty_20250304.csv.gz": (gzip.compress(b""), THIRD, "unreadable", 0, 0, 0),
        "quote_20250304.csv": ('"' + win_csv, THIRD, "unreadable", 0, 0, 0),
        "r_20250304.csv._COPYING_": (win_csv, THIRD, "unreadable", 0, 0, 0),
        "_late.csv": (win_csv, None, "undated", 0, 0, 0),
        "photo.gz": (b"not what its name says", None, "undated", 0, 0, 0),
    }
    write_files(inbox_dir, {name: content for name, (content, *_) in files.items()})
    output_store = TableStore(spread_spark, tmp_path / "out")
    assert_same_rows(
        run_manifest(inbox_dir, output_store),
        [(name, *row[1:]) for name, row in files.items()],
    )
    quarantined = [
        ("a/r_25_03_04.csv", "empty_line", ""),
        ("a/r_25_03_04.csv", "broken_quoting", 'x"x'),
        ("a/r_25_03_04.csv", "wrong_field_count", "short"),
        ("empty_20250304.csv", "empty_file", None),
        ("empty_20250304.csv.gz", "empty_file", None),
        *(
            ("quote_20250304.csv", "broken_header", line)
            for line in (None, *f'"{win_csv}'.split())
        ),
        ("r_20250304.csv._COPYING_", "unfinished_copy", None),
        ("_late.csv", "no_date_in_path", None),
        ("photo.gz", "no_date_in_path", None),
    ]
    expected = [(f"file:{inbox_dir}/{name}", *rest) for name, *rest in quarantined]
    assert_same_rows(output_store.read("quarantine").drop("row_seq"), expected)
    single_file_manifest = run_manifest(inbox_dir / "b/r_25_03_04.csv", output_store)
    assert collect_tuples(single_file_manifest) == [
        ("r_25_03_04.csv", THIRD, "read", 1, 1, 0)
    ]


def test_raises_when_all_files_are_undated(spark, tmp_path):
    write_files(tmp_path / "in", {"r.csv": WIN_CSV.format("T250301", "y")})
    with pytest.raises(ValueError, match="no_date_in_path"):
        read_match_export(spark, tmp_path / "in")
    with pytest.raises(ValueError, match="no_date_in_path"):
        run_update_and_publish(
            spark, tmp_path / "in", tmp_path / "state", tmp_path / "out", THIRD
        )
    assert not (tmp_path / "state").exists()


def test_restarted_upload_stream_produces_same_state_as_batch_runs(
    spark, tmp_path, monkeypatch
):
    exports = {
        FIRST: {
            f"export_date={FIRST}/matches.csv": WIN_CSV.format("T250208", "y"),
            "notes.csv": "x",
        },
        SECOND: {
            f"export_date={SECOND}/matches.csv": REORDERED_WIN_CSV.format(
                "T250222", "z"
            )
            + "\nshort",
            f"export_date={SECOND}/empty.csv": "",
        },
        THIRD: {"_late_25_03_04.csv": WIN_CSV.format("T250301", "w")},
    }
    stream_state_dir, batch_state_dir = (
        write_tables(tmp_path / name) for name in ("streamed", "batched")
    )

    def run_stream() -> None:
        stores = Tables(spark, stream_state_dir), TableStore(spark, tmp_path / "live")
        stream = start_upload_updates(
            Inbox(tmp_path / "in"), *stores, tmp_path / "stream"
        )
        stream.awaitTermination()

    write_files(tmp_path / "in", exports[FIRST] | exports[SECOND])
    crash_at_call(monkeypatch, TableStore, "commit", 2, after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    write_files(tmp_path / "in", exports[THIRD])
    run_stream()
    for export_date, contents in exports.items():
        write_files(tmp_path / str(export_date), contents)
        run_update_and_publish(
            spark,
            tmp_path / str(export_date),
            batch_state_dir,
            tmp_path / "boards",
            export_date,
        )
    for name in *STATE_TABLES, "broken_lines", "uploads":
        dfs = (
            Tables(spark, folder).read(name)
            for folder in (stream_state_dir, batch_state_dir)
        )
        assert_same_rows(*(df.drop("row_seq", "full_path") for df in dfs))

    write_files(
        tmp_path / "in", {f"again_{SECOND}.csv": WIN_CSV.format("T250223", "v")}
    )
    run_stream()
    run_stream()
    state = Tables(spark, stream_state_dir)
    winner_ratings = state.ratings.where("player = 'x'").selectExpr(
        "version", "int(rating)"
    )
    assert sorted(collect_tuples(winner_ratings)) == [
        (FIRST, 1420),
        (SECOND, 1439),
        (THIRD, 1458),
    ]
    rejected_uploads = (
        state.read("uploads").select("export_date", "reason").dropna(subset="reason")
    )
    expected_reasons = [
        (None, "no_date_in_path"),
        (SECOND, "empty_file"),
        (SECOND, "stale_date"),
    ]
    assert_same_rows(rejected_uploads, expected_reasons)
    archive = TableStore(spark, tmp_path / "live").read("board_archive")
    assert archive.where("board = 'full'").count() == 2 + 3 + 4
