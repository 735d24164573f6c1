"""Tests for CSV ingestion and table export. All file contents are synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rungboard.jobs.ingest import (
    import_sheets,
    build_import_report,
    read_match_export,
    run_ingest,
)
from rungboard.jobs.publish import export_csv
from rungboard.sources.csv_tables import CsvTableStore
from rungboard.sources.exports import SPANISH_HEADERS
from rungboard.sources.schemas import STATE_TABLES
from rungboard.sources.sheets import UnknownHeaderError, read_csv_files
from rungboard.sources.tables import Tables
from rungboard.sources.uploads import UploadFolder
from tests.support import assert_same_rows, day, create_df, collect_tuples, write_tables

UPLOAD_DATE = day("2025-02-10")


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    line_counts = {
        "a 100%+20250210.csv": 40,
        "b_25_02_17.csv": 900,
        "c_20250224.csv": 3,
    }
    lines = [
        (name, f"line {number}")
        for name, count in line_counts.items()
        for number in range(count)
    ]
    for name in line_counts:
        (tmp_path / name).write_text(
            "".join(f"{line}\r\n" for n, line in lines if n == name)
        )
    actual = sorted(collect_tuples(UploadFolder(session, tmp_path).read().lines))
    assert [(row[0], *row[2:]) for row in actual] == [
        (n, *line) for n, line in enumerate(lines)
    ]
    assert {row[1] for row in actual[40:]} == {day("2025-02-17"), day("2025-02-24")}


def test_reads_all_files_regardless_of_extension(spark, tmp_path):
    for name in "a.csv", "b.CSV", "c.txt":
        (tmp_path / name).write_text(f"player_a\n{name}\n")
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"player_a\nd.csv.gz\n"))
    matches = read_match_export(spark, tmp_path, export_date=UPLOAD_DATE)
    actual = matches.orderBy("row_seq").select("player_a")
    assert collect_tuples(actual) == [("a.csv",), ("b.CSV",), ("c.txt",), ("d.csv.gz",)]


def test_null_like_strings_round_trip(spark, tmp_path):
    names = [(name,) for name in (None, "NA", "\\NA", "\\\\NA", "NAN", "NA\n", "")]
    csv_store = CsvTableStore(spark, tmp_path)
    assert_same_rows(
        csv_store.publish("names", create_df(spark, "name string", names)), names
    )
    assert read_exported_records(csv_store, "names") == [["NA"], *map(list, names[1:])]
    assert (
        csv_store.publish("names", create_df(spark, "name string", [])).collect() == []
    )
    assert read_exported_records(csv_store, "names") == []


def test_reads_multiline_records_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    tokens = '"', ",", "\n", "\r\n", "\r", " ", "é", "NA"
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in "ab"]
        for _ in range(300)
    ]
    with open(tmp_path / "sheet.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([["a", "b"], *rows])
    parsed_df = read_csv_files(
        session, [tmp_path / "sheet.csv"], StructType.fromDDL("b string, a string")
    )
    sorted_df = parsed_df.orderBy("row_seq").select("a", "b", "reason")
    assert collect_tuples(sorted_df) == [(*row, None) for row in rows]


def test_import_parses_both_version_formats_and_quarantines_invalid_rows(
    spark, tmp_path
):
    lines = [
        ('1400.5,x,20240801," 007"', None),
        ('NA,x,2024-08-01,"NA"', None),
        ("1,x,pending,a", "bad_version"),
        ("1,x,20240230,b", "bad_version"),
        ("high,x,20240801,c", "bad_rating"),
        ('1,5" disk,20240801,d', "broken_quoting"),
        ("1,20240801", "wrong_field_count"),
        ('1,x,20240801,"open', "broken_quoting"),
        ("2,x,20240801,e", None),
    ]
    content = "\n".join(
        ["rating,note,version,player", *(line for line, _ in lines), "", ""]
    )
    (tmp_path / "ratings.csv").write_text(content)
    state = Tables(spark, tmp_path / "state")
    version = day("2024-08-01")
    for _ in range(2):
        import_sheets(tmp_path, state)
    expected = [
        (0, version, " 007", 1400.5),
        (1, version, "NA", None),
        (8, version, "e", 2.0),
    ]
    assert_same_rows(state.ratings, expected)
    rejected = state.read("rejected_ratings").select("sheet", "record", "reason")
    assert_same_rows(rejected, [("ratings", *line) for line in lines if line[1]])
    report_df = build_import_report(state, ["ratings"]).where("position = 5")
    assert collect_tuples(report_df) == [
        ("ratings", 5, False, None, "c", None, version, None)
    ]


def test_imports_sheet_from_directory_of_files(spark, tmp_path):
    (tmp_path / "players").mkdir()
    for number in range(3):
        (tmp_path / "players" / f"{number}.csv").write_text(
            f"id,name,team\np{number},Ana,\n"
        )
    state = Tables(spark, tmp_path / "state")
    assert import_sheets(tmp_path, state) == ["players"]
    assert_same_rows(
        state.players, [(number, f"p{number}", "Ana", None) for number in range(3)]
    )


def test_maps_columns_by_header_name(spark, tmp_path):
    content = '﻿resultado_a,mesa,tor_a,tienda,tor_a\n +2 ,9,007,"Club, ""Uno""",x\nNA,9,,NA,x\n'
    (tmp_path / "export.csv").write_text(content, encoding="utf-8")
    matches = read_match_export(spark, tmp_path, SPANISH_HEADERS, UPLOAD_DATE)
    actual = matches.select("row_seq", "score_a", "player_a", "store", "player_b")
    assert_same_rows(
        actual, [(1, 2, "007", 'Club, "Uno"', None), (2, None, None, None, None)]
    )


def test_every_data_line_is_parsed_or_quarantined(spark, tmp_path):
    (tmp_path / "a.csv").write_text('player_a,player_b\nx,y\n\nx"x,y\nx,y,z\n')
    (tmp_path / "b.csv").write_text("\nx,y\n")
    (tmp_path / "c.csv").write_text('"player_a\nx\n')
    upload = run_ingest(spark, tmp_path, None, export_date=UPLOAD_DATE)
    assert collect_tuples(upload.raw_matches.select("row_seq", "player_b")) == [
        (1, "y")
    ]
    assert sorted(
        collect_tuples(
            upload.read("broken_lines").select("row_seq", "file_name", "reason")
        )
    ) == [
        (2, "a.csv", "empty_line"),
        (3, "a.csv", "broken_quoting"),
        (4, "a.csv", "wrong_field_count"),
        (5, "b.csv", "empty_header"),
        (6, "b.csv", "empty_header"),
        (7, "c.csv", "broken_header"),
        (8, "c.csv", "broken_header"),
    ]


def read_exported_records(csv_store: CsvTableStore, name: str) -> list[list[str]]:
    """Read an exported table's data rows with a plain CSV reader, as an external tool would."""
    (folder,) = csv_store.written(name).paths
    records = []
    for path in sorted(Path(folder.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == csv_store.written(name).schema.names
        records += rows
    return records


def test_exported_files_are_sorted_and_round_trip(spread_spark, messy_folder, tmp_path):
    state = Tables(spread_spark, messy_folder)
    csv_store = CsvTableStore(spread_spark, tmp_path)
    exported = export_csv(state, csv_store)
    for name in STATE_TABLES:
        sorted_rows = collect_tuples(
            exported[name].orderBy("position").drop("position")
        )
        expected = [
            ["NA" if value is None else str(value) for value in row]
            for row in sorted_rows
        ]
        assert read_exported_records(csv_store, name) == expected
        source_df = state.read(name).drop("row_seq")
        assert_same_rows(
            CsvTableStore(spread_spark, tmp_path).read(name), source_df, tolerance=0
        )


def test_export_overwrites_previous_output_and_preserves_precision(spark, tmp_path):
    for rating in 1.0, 1400.1234567890124:
        ratings = [{"version": day("2024-08-01"), "player": "007", "rating": rating}]
        state = Tables(spark, write_tables(tmp_path / str(rating), ratings=ratings))
        export_csv(state, CsvTableStore(spark, tmp_path / "csv"))
    actual = collect_tuples(CsvTableStore(spark, tmp_path / "csv").read("ratings"))
    assert actual == [(day("2024-08-01"), "007", 1400.1234567890124)]


def test_sheets_with_translated_headers_are_imported_by_position_and_in_order(
    spark, tmp_path
):
    sheets = {
        "players": 'id,nombre,equipo\r\n007,"Ana\nMaría",NA\r\n007,Ana,\r\n',
        "ratings": "fecha,id,puntos\n2024-08-01,007,1400.5\n2024-08-01,007,\n",
    }
    for name, content in sheets.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    state = Tables(spark, tmp_path / "state")
    assert import_sheets(tmp_path, state) == ["players", "ratings"]
    assert_same_rows(
        state.players, [(0, "007", "Ana\nMaría", None), (1, "007", "Ana", None)]
    )
    assert_same_rows(
        state.ratings.drop("version"), [(0, "007", 1400.5), (1, "007", None)]
    )

    (tmp_path / "ledger.csv").write_text("id,fecha,nota\nT1,2024-08-01,x\n")
    with pytest.raises(UnknownHeaderError, match="ledger.csv"):
        import_sheets(tmp_path, state)
    assert Tables(spark, tmp_path / "state").commit_no == 1
