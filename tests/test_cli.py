import csv

import pytest

from rungboard.cli import main
from rungboard.ladder.history import get_snapshot
from rungboard.operators.joins import CardinalityError
from rungboard.plans import named_queries
from rungboard.sources.csv_tables import CsvLeaderboards, CsvTableStore
from rungboard.sources.exports import SPANISH_HEADERS
from rungboard.sources.schemas import STATE_TABLES
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from tests.season import SEASON, SUMMER_MATCHES, UPDATED_RATINGS
from tests.support import assert_same_rows, day, collect_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


def write_upload(
    folder, matches: list[dict], file_name: str = "r_24_11_19.csv", broken: tuple = ()
) -> None:
    folder.mkdir(exist_ok=True)
    with open(folder / file_name, "w", newline="", encoding="utf-8") as file:
        rows = (
            [match.get(column) for column in SPANISH_HEADERS.values()]
            for match in matches
        )
        csv.writer(file).writerows([SPANISH_HEADERS, *rows, *broken])


def test_end_to_end_from_upload_to_published_leaderboards(spark, tmp_path, run):
    write_upload(tmp_path / "summer", SUMMER_MATCHES)
    write_upload(tmp_path / "autumn", SEASON)
    run("ingest @summer @typed --spanish-headers")
    run("backfill @typed @state")
    run(
        "run @autumn @state @boards --run-date 2024-11-19 --spanish-headers --seasoned-games 9"
    )
    run("reconcile @state @report --backfill-date 2024-08-26 --seasoned-games 9")
    run("copy-state @state @state")
    run("export-csv @state @csv")
    run("query head_to_head @state --out @report")

    assert_same_rows(
        get_snapshot(Tables(spark, tmp_path / "state").ratings), UPDATED_RATINGS
    )
    leader = collect_tuples(TableStore(spark, tmp_path / "boards").read("active"))[0]
    assert leader == (1, "Name P2", "p2", "", 1439.5)
    assert CsvTableStore(spark, tmp_path / "csv").read("results").count() == 10
    assert TableStore(spark, tmp_path / "report").read("head_to_head").count() == 6
    assert TableStore(spark, tmp_path / "report").read("disagreements").isEmpty()


def test_streaming_csv_uploads_matches_batch_runs(spark, tmp_path, run):
    for name in "streamed", "batched":
        write_tables(tmp_path / name)
    for run_date, matches in ("2024-09-01", SUMMER_MATCHES), ("2024-11-19", SEASON):
        for folder in tmp_path / "inbox", tmp_path / run_date:
            write_upload(
                folder,
                matches,
                f"export_{run_date.replace('-', '')}.csv",
                broken=(["too", "short"],),
            )
        run("stream-csv @inbox @streamed @live @checkpoint --spanish-headers")
        run(
            f"run @{run_date} @batched @boards --run-date {run_date} --spanish-headers --csv-boards"
        )

    streamed = Tables(spark, tmp_path / "streamed")
    batched = Tables(spark, tmp_path / "batched")
    assert streamed.read("broken_lines").count() == 2 and streamed.results.count() == 10
    for name in *STATE_TABLES, "broken_lines":
        assert_same_rows(
            streamed.read(name).drop("row_seq"), batched.read(name).drop("row_seq")
        )
    stream_output = TableStore(spark, tmp_path / "live")
    batch_output = CsvLeaderboards(spark, tmp_path / "boards")
    assert_same_rows(batch_output.read("full").fillna(""), stream_output.read("full"))
    assert stream_output.read("board_archive").where("board = 'full'").count() == 5 + 6
    (leaderboard_uri,) = batch_output.read("full").inputFiles()
    with open(leaderboard_uri.removeprefix("file:"), encoding="utf-8") as file:
        assert [row["rank"] for row in csv.DictReader(file)] == list("123456")


def test_strict_run_raises_on_duplicate_ratings(tmp_path, run):
    duplicate_ratings = [
        {"version": day("2024-07-01"), "player": "p1", "rating": 1400.0}
    ] * 2
    write_tables(tmp_path / "state", ratings=duplicate_ratings)
    write_upload(tmp_path / "summer", SUMMER_MATCHES)
    with pytest.raises(CardinalityError):
        run(
            "run @summer @state @boards --run-date 2024-09-01 --spanish-headers --strict"
        )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)
