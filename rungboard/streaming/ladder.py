"""Keeping the ladder current from a stream of exports.

Rating a player needs the opponents' ratings, which keyed streaming state cannot reach. The state is
therefore the ladder's own tables, and each export is one run of the batch update.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rungboard.config import DEFAULT_ELIGIBILITY, UPDATE_RULE, Eligibility, RatingRule
from rungboard.functions.dates import date_literal
from rungboard.jobs.publish import TIE_DECIMALS, publish_boards
from rungboard.jobs.update import commit_period, get_stored_version
from rungboard.ladder.cleaning import clean_matches, undated_matches
from rungboard.ladder.rating import PeriodRater
from rungboard.operators.joins import absent_from, union_by_name
from rungboard.sources.exports import (
    broken_lines,
    parse_export_lines,
    get_valid_matches,
)
from rungboard.sources.scratch import job_scratch, materialize
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from rungboard.sources.uploads import UploadFolder, Uploads
from rungboard.streaming.inbox import Inbox

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ExportRater:
    """Commits the exports of a batch in date order, and calls `after_export` for each one rated."""

    state: Tables
    rater: PeriodRater
    eligibility: Eligibility
    strict: bool
    after_export: Callable[[], None] = lambda: None

    def rate(self, number: int, exports: DataFrame, **reports: DataFrame) -> None:
        """`reports` are further tables with an `export_date`, committed with the same exports."""
        state = self.state
        stream_id = state.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = f"{stream_id}/{number}"
        resumed = state.notes.get("stream_batch") == batch_id
        done_through = state.notes["stream_export"] if resumed else ""
        clean = clean_matches(exports, self.eligibility)
        undated = undated_matches(exports, self.eligibility)
        days = (
            union_by_name(exports, *reports.values()).select("export_date").distinct()
        )
        for (day,) in sorted(days.collect()):
            if day.isoformat() <= done_through:
                continue
            of_day = F.col("export_date") == date_literal(day)
            notes = {"stream_batch": batch_id, "stream_export": day.isoformat()}
            own = {name: rows.where(of_day) for name, rows in reports.items()}
            version = get_stored_version(state)
            if version and day <= version:
                log.warning(
                    "refused the export of %s: %s is stored already", day, version
                )
                state.commit(
                    append=_build_rejection_rows(exports.where(of_day), own, version),
                    notes=notes,
                )
            else:
                own["undated_matches"] = undated.where(of_day)
                commit_period(
                    clean.where(of_day), state, day, self.rater, own, notes, self.strict
                )
                self.after_export()


def start_rating_updates(
    inbox: Inbox,
    state: Tables,
    checkpoint_folder: str,
    rule: RatingRule = UPDATE_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
    strict: bool = False,
) -> StreamingQuery:
    """Rate each arriving export as one period, with its `export_date` as the version.

    An export that is not dated after the newest version changes nothing, and is listed in
    `refused_exports`. Every commit notes how far the stream has come, so a batch that stopped
    half-way goes on with its next export. With `strict`, an export that fails the check of
    `run_update` stops the stream; mend its files in place and start again.
    """
    rater = _ExportRater(state, PeriodRater(rule), eligibility, strict)

    def on_batch(batch: DataFrame, number: int) -> None:
        with job_scratch(state.spark) as scratch:
            rater.rate(number, scratch.keep(batch, "export_date"))

    return inbox.start(
        inbox.read(state.spark, "raw_matches"), on_batch, checkpoint_folder
    )


def start_upload_updates(
    inbox: Inbox,
    state: Tables,
    boards: TableStore,
    checkpoint_folder: str,
    rule: RatingRule = UPDATE_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
    strict: bool = False,
    header_names: Mapping[str, str] | None = None,
    as_parquet: bool = False,
) -> StreamingQuery:
    """`start_rating_updates` for dated CSV files, publishing both boards after each export.

    Files are found and dated as by the regular run, and those of one date are one export. Each is
    listed once in `uploads`, with a `reason` if it was refused or unreadable; one that comes back
    with another size counts as new. Unreadable lines go to `broken_lines`. With `as_parquet`, the
    inbox holds `export_lines`.
    """

    def publish() -> None:
        rated = state.notes.get("updated_on")
        if (
            "stream_batch" in state.notes
            and rated
            and rated > boards.notes.get("version", "")
        ):
            publish_boards(state, boards, tie_decimals=TIE_DECIMALS, archive=True)

    rater = _ExportRater(state, PeriodRater(rule), eligibility, strict, publish)

    def new_uploads(batch: DataFrame) -> Uploads | None:
        folder = UploadFolder(state.spark, inbox.path)
        listed = folder.listing()
        if "uploads" in state:
            listed = materialize(
                absent_from(listed, state.read("uploads"), ["full_path", "size"])
            )
        undated = listed.where(F.isnull("export_date"))
        dated = listed.dropna(subset="export_date")
        if not undated.isEmpty():
            log.warning("refused files without a date in %s", inbox.path)
            state.commit(append={"uploads": undated})
        return None if dated.isEmpty() else folder.read(dated, batch)

    def on_batch(batch: DataFrame, number: int) -> None:
        # A stop may have come between rating an export and publishing it.
        publish()
        with job_scratch(state.spark) as scratch:
            if uploads := Uploads.of_lines(batch) if as_parquet else new_uploads(batch):
                split = scratch.keep(
                    parse_export_lines(uploads.lines, header_names), "export_date"
                )
                listed = scratch.keep(uploads.files)
                broken = broken_lines(split)
                rater.rate(
                    number,
                    get_valid_matches(split),
                    uploads=listed,
                    broken_lines=broken,
                )

    spark = state.spark
    arriving = (
        inbox.read(spark, "export_lines") if as_parquet else inbox.read_lines(spark)
    )
    return inbox.start(arriving, on_batch, checkpoint_folder)


def _build_rejection_rows(
    export: DataFrame, reports: dict[str, DataFrame], version: date
) -> dict:
    """The rows that record a refused export."""
    sized = export.groupBy("export_date").agg(F.count("*").alias("raw_rows"))
    tables = {
        "refused_exports": sized.withColumn("newest_version", date_literal(version))
    }
    if "uploads" in reports:
        tables["uploads"] = reports["uploads"].fillna("stale_date", "reason")
    return tables
