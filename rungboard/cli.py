"""Command-line interface. Run `python -m rungboard <command> --help` for usage."""

import argparse
import inspect
import logging
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rungboard.config import (
    FIXED_K_RULE,
    MAX_IDLE_DAYS,
    OPENING_DATE,
    DEFAULT_ELIGIBILITY,
    UPDATE_RULE,
    Eligibility,
    RatingRule,
)
from rungboard.jobs import backfill, ingest, maintenance, publish, training, update
from rungboard.plans import named_queries
from rungboard.session import build_session
from rungboard.sources.csv_tables import CsvLeaderboards, CsvTableStore
from rungboard.sources.exports import SPANISH_HEADERS
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables
from rungboard.streaming.inbox import Inbox
from rungboard.streaming.ladder import start_rating_updates, start_upload_updates

Args = argparse.Namespace

_DATE_ARG_SPEC = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def _build_cli_options(config_cls) -> dict[str, dict]:
    return {
        "--"
        + field.name.replace("_", "-"): dict(
            type=field.type, help=f"default {field.default}"
        )
        for field in fields(config_cls)
    }


_RULE = _build_cli_options(RatingRule)
_SPLIT = _build_cli_options(training.SplitConfig)
_ELIGIBILITY_ARGS = "--final-status", "--excluded-games"
_HEADER_ARGS = "--spanish-headers", "--header"

_ARGUMENTS = {
    "csv": {"help": "folder of CSV files"},
    "export": {"help": "folder that holds a raw_matches table, as `ingest` writes it"},
    "inbox": {"help": "folder into which exports arrive"},
    "state": {"help": "folder of the ladder's tables"},
    "boards": {"help": "folder of the published boards"},
    "checkpoint": {"help": "folder for the stream's checkpoint"},
    "out": {"help": "folder to write to"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "see `list`",
    },
    "--run-date": {
        **_DATE_ARG_SPEC,
        "required": True,
        "help": "date of the run's version",
    },
    "--version": _DATE_ARG_SPEC,
    "--export-date": {
        **_DATE_ARG_SPEC,
        "help": "date for files whose path has none; else they are refused",
    },
    "--backfill-date": {
        **_DATE_ARG_SPEC,
        "help": "last day that a backfill entered in the ledger, if any",
    },
    "--map": {
        "help": "CSV file of player and merged_into; default ids that lost leading zeros"
    },
    "--as-of": {
        **_DATE_ARG_SPEC,
        "help": "day to count idle time up to; default the version's",
    },
    "--max-idle-days": {"type": int, "default": MAX_IDLE_DAYS},
    "--by-experience": {"action": "store_true", "help": "lower K for seasoned players"},
    "--strict": {
        "action": "store_true",
        "help": "stop if a lookup matches several rows",
    },
    "--csv-boards": {
        "action": "store_true",
        "help": "publish the boards as CSV, not Parquet",
    },
    "--spanish-headers": {
        "action": "store_true",
        "help": "the files have Spanish headers",
    },
    "--header": {"action": "append", "default": [], "metavar": "HEADER=COLUMN"},
    "--final-status": {"help": f"default {DEFAULT_ELIGIBILITY.final_status}"},
    "--excluded-games": {
        "nargs": "*",
        "help": f"default {' '.join(DEFAULT_ELIGIBILITY.excluded_games)}",
    },
    "--poll": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes'; else catch up and stop",
    },
    "--out": {
        "help": "folder for what the query writes and for its result, instead of a preview"
    },
    **_RULE,
    **_SPLIT,
}


def _apply_overrides(defaults, args: Args):
    """Return a copy of `defaults` with the command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _get_update_settings(args: Args) -> tuple[RatingRule, Eligibility]:
    return _apply_overrides(UPDATE_RULE, args), _apply_overrides(
        DEFAULT_ELIGIBILITY, args
    )


def _get_replay_settings(args: Args) -> tuple[RatingRule, Eligibility]:
    rule, eligibility = _get_update_settings(args)
    return rule if args.by_experience else rule.with_fixed_k(), eligibility


def _get_header_mapping(args: Args) -> dict[str, str]:
    custom_headers = dict(pair.split("=", 1) for pair in args.header)
    return (
        {**SPANISH_HEADERS, **custom_headers}
        if args.spanish_headers
        else custom_headers
    )


def _get_board_store_class(args: Args) -> type[TableStore]:
    return CsvLeaderboards if args.csv_boards else TableStore


def _read_raw_matches(spark: SparkSession, args: Args) -> DataFrame:
    return Tables(spark, args.export).raw_matches


def _ingest(spark: SparkSession, args: Args) -> None:
    """Parse uploaded CSV files into a typed table and quarantine malformed lines."""
    ingest.run_ingest(
        spark, args.csv, args.out, _get_header_mapping(args), args.export_date
    )


def _manifest(spark: SparkSession, args: Args) -> None:
    """Build a manifest of an upload folder and show the files that would be rejected."""
    manifest_df = ingest.run_manifest(
        args.inbox, TableStore(spark, args.out), _get_header_mapping(args)
    )
    manifest_df.where("status <> 'read'").show(truncate=False)


def _import_sheets(spark: SparkSession, args: Args) -> None:
    """Load stored tables from spreadsheet tabs saved as <table>.csv."""
    state = Tables(spark, args.state)
    for name in ingest.import_sheets(args.csv, state):
        print(
            f"imported {name}, but for {state.read(f'rejected_{name}').count()} rejected rows"
        )


def _seed(spark: SparkSession, args: Args) -> None:
    """Assign the initial rating to every registered player."""
    state = Tables(spark, args.state)
    initial_rating = _apply_overrides(FIXED_K_RULE, args).initial
    backfill.run_seed(
        state.players, state, args.version or OPENING_DATE, initial_rating
    )


def _backfill(spark: SparkSession, args: Args) -> None:
    """Rebuild the five state tables from an export, week by week."""
    backfill.run_backfill(
        _read_raw_matches(spark, args),
        Tables(spark, args.state),
        *_get_replay_settings(args),
    )


def _rerate(spark: SparkSession, args: Args) -> None:
    """Rebuild the rating history from the stored results and an export's corrections."""
    backfill.run_rerate(
        _read_raw_matches(spark, args),
        Tables(spark, args.state),
        *_get_replay_settings(args),
    )


def _update(spark: SparkSession, args: Args) -> None:
    """Rate and store the new tournaments in an export."""
    export_df = _read_raw_matches(spark, args)
    state = Tables(spark, args.state)
    update.run_update(
        export_df, state, args.run_date, *_get_update_settings(args), strict=args.strict
    )


def _pending(spark: SparkSession, args: Args) -> None:
    """Rate the stored tournaments that are missing from the ledger."""
    update.run_pending(
        Tables(spark, args.state), args.run_date, _apply_overrides(FIXED_K_RULE, args)
    )


def _upsert(spark: SparkSession, args: Args) -> None:
    """Upsert an export's late-arriving rounds and corrected scores into the stored results."""
    export_df = _read_raw_matches(spark, args)
    state = Tables(spark, args.state)
    update.run_upsert(export_df, state, _apply_overrides(DEFAULT_ELIGIBILITY, args))


def _publish(spark: SparkSession, args: Args) -> None:
    """Overwrite the full and active leaderboards."""
    state = Tables(spark, args.state)
    board_store = _get_board_store_class(args)(spark, args.boards)
    publish.publish_boards(
        state, board_store, publish.BOARDS, args.version, args.as_of, args.max_idle_days
    )


def _run(spark: SparkSession, args: Args) -> None:
    """Run the standard pipeline: ingest uploads, update ratings and publish both leaderboards."""
    folders = args.csv, args.state, args.boards
    settings = (
        _get_header_mapping(args),
        *_get_update_settings(args),
        args.strict,
        _get_board_store_class(args),
    )
    publish.run_update_and_publish(
        spark, *folders, args.run_date, *settings, args.export_date
    )


def _stream(spark: SparkSession, args: Args) -> None:
    """Stream Parquet exports from a folder, processing each as a separate rating period."""
    inbox = Inbox(args.inbox, poll_interval=args.poll)
    state = Tables(spark, args.state)
    settings = *_get_update_settings(args), args.strict
    start_rating_updates(inbox, state, args.checkpoint, *settings).awaitTermination()


def _stream_csv(spark: SparkSession, args: Args) -> None:
    """Stream dated CSV uploads, updating ratings and publishing both leaderboards after each."""
    inbox = Inbox(args.inbox, poll_interval=args.poll)
    state = Tables(spark, args.state)
    board_store = _get_board_store_class(args)(spark, args.boards)
    settings = *_get_update_settings(args), args.strict, _get_header_mapping(args)
    start_upload_updates(
        inbox, state, board_store, args.checkpoint, *settings
    ).awaitTermination()


def _undo(spark: SparkSession, args: Args) -> None:
    """Roll back the latest update."""
    maintenance.run_undo(Tables(spark, args.state), args.run_date).show()


def _repair(spark: SparkSession, args: Args) -> None:
    """Deduplicate keys, add missing entries and players, and fill gaps in the rating history."""
    maintenance.run_repair(Tables(spark, args.state)).groupBy(
        "table_name", "action"
    ).count().show()


def _merge_accounts(spark: SparkSession, args: Args) -> None:
    """Merge the accounts of players with multiple ids and rebuild the ratings."""
    aliases_df = spark.read.csv(args.map, header=True, escape='"') if args.map else None
    maintenance.run_merge_accounts(Tables(spark, args.state), aliases_df).where(
        "accounts > 1"
    ).show()


def _reconcile(spark: SparkSession, args: Args) -> None:
    """Report stored ratings that are inconsistent with the previous rating and rated matches."""
    state = Tables(spark, args.state)
    output_store = TableStore(spark, args.out)
    maintenance.run_reconciliation(
        state, output_store, args.backfill_date, _apply_overrides(UPDATE_RULE, args)
    )
    output_store.read("disagreements").groupBy("version").count().orderBy(
        "version"
    ).show()


def _copy_state(spark: SparkSession, args: Args) -> None:
    """Copy the stored tables in a single commit. Copying to the same folder compacts them."""
    publish.publish_state(Tables(spark, args.state), Tables(spark, args.out))


def _export_csv(spark: SparkSession, args: Args) -> None:
    """Export the five state tables as sorted CSV files and print their output paths."""
    csv_store = CsvTableStore(spark, args.out)
    for name in publish.export_csv(Tables(spark, args.state), csv_store):
        print(name, *csv_store.written(name).paths)


def _training_rows(spark: SparkSession, args: Args) -> None:
    """Write the labelled training set."""
    training.run_training_rows(
        Tables(spark, args.state), TableStore(spark, args.out), args.strict
    )


def _split(spark: SparkSession, args: Args) -> None:
    """Split a saved training set into train and test sets, assigning folds to the train rows."""
    training.run_split(
        TableStore(spark, args.out), _apply_overrides(training.DEFAULT_SPLIT, args)
    )


def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a folder of tables."""
    query = named_queries()[args.name]
    has_out_param = "out" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.state, args.out)
        if has_out_param
        else query(spark, args.state)
    )
    if args.out:
        TableStore(spark, args.out).publish(args.name, result_df)
    else:
        result_df.show(truncate=40)


_UPLOAD_ARGS = *_HEADER_ARGS, *_RULE, *_ELIGIBILITY_ARGS
_BOARD_ARGS = "state", "boards", "--csv-boards"
_STREAMING_ARGS = "checkpoint", "--poll", "--strict"

_COMMANDS = {
    "run": (
        _run,
        "csv",
        *_BOARD_ARGS,
        "--run-date",
        "--export-date",
        "--strict",
        *_UPLOAD_ARGS,
    ),
    "ingest": (_ingest, "csv", "out", "--export-date", *_HEADER_ARGS),
    "manifest": (_manifest, "inbox", "out", *_HEADER_ARGS),
    "import-sheets": (_import_sheets, "csv", "state"),
    "seed": (_seed, "state", "--version", "--initial"),
    "backfill": (
        _backfill,
        "export",
        "state",
        "--by-experience",
        *_RULE,
        *_ELIGIBILITY_ARGS,
    ),
    "update": (
        _update,
        "export",
        "state",
        "--run-date",
        "--strict",
        *_RULE,
        *_ELIGIBILITY_ARGS,
    ),
    "stream": (_stream, "inbox", "state", *_STREAMING_ARGS, *_RULE, *_ELIGIBILITY_ARGS),
    "stream-csv": (_stream_csv, "inbox", *_BOARD_ARGS, *_STREAMING_ARGS, *_UPLOAD_ARGS),
    "undo": (_undo, "state", "--run-date"),
    "repair": (_repair, "state"),
    "merge-accounts": (_merge_accounts, "state", "--map"),
    "reconcile": (_reconcile, "state", "out", "--backfill-date", *_RULE),
    "pending": (_pending, "state", "--run-date", "--initial", "--scale", "--k-factor"),
    "upsert": (_upsert, "export", "state", *_ELIGIBILITY_ARGS),
    "rerate": (
        _rerate,
        "export",
        "state",
        "--by-experience",
        *_RULE,
        *_ELIGIBILITY_ARGS,
    ),
    "publish": (_publish, *_BOARD_ARGS, "--version", "--as-of", "--max-idle-days"),
    "copy-state": (_copy_state, "state", "out"),
    "export-csv": (_export_csv, "state", "out"),
    "training-rows": (_training_rows, "state", "out", "--strict"),
    "split": (_split, "out", *_SPLIT),
    "query": (_query, "name", "state", "--out"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rungboard", description="Rating ladders on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rungboard").setLevel(logging.INFO)
    args.action(spark or build_session(), args)
