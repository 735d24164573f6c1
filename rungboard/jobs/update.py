"""Incremental updates to a stored ladder.

Each run adds one version and commits all its tables atomically. The same commit records which
tournaments have been rated, so restarts and reruns are idempotent.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import (
    FIXED_K_RULE,
    DEFAULT_ELIGIBILITY,
    UPDATE_RULE,
    Eligibility,
    RatingRule,
)
from rungboard.functions.dates import date_literal
from rungboard.ladder import records
from rungboard.ladder.cleaning import clean_matches, undated_matches, unseen_tournaments
from rungboard.ladder.corrections import upsert_results_with_actions, get_latest_reports
from rungboard.ladder.history import (
    ambiguous_ratings,
    get_latest_ratings,
    get_latest_version,
    find_ambiguous_players,
)
from rungboard.ladder.rating import (
    PeriodRater,
    with_version,
    count_pairings,
    games_played,
    rate_pending,
    games_per_side,
    sum_games,
)
from rungboard.operators.joins import CardinalityError, absent_from
from rungboard.operators.sides import hot_players, distinct_players
from rungboard.session import run_in_parallel
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import Changes, TableStore
from rungboard.sources.tables import Tables


class StaleRunDateError(ValueError):
    """Raised when there are matches to rate but the run date is not after the latest version."""


def run_update(
    export: DataFrame,
    state: Tables,
    run_date: date,
    rule: RatingRule = UPDATE_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
    strict: bool = False,
) -> bool:
    """Rate an export's new tournaments as one rating period, and merge them into the state.

    Rows whose tournament id contains no date are appended to `undated_matches`. Players in the
    batch with multiple latest ratings are appended to `ambiguous_ratings`.

    Args:
        export: Input rows with the `raw_matches` schema.
        state: The ladder to update.
        run_date: The date of the new version.
        rule: The rating parameters.
        eligibility: The criteria a row must meet to be rated.
        strict: Fail before writing if a rated player has multiple names or latest ratings.

    Returns:
        False if the state was already up to date and nothing was written.

    Raises:
        StaleRunDateError: If there are new matches and `run_date` is not after the latest version.
    """
    clean = clean_matches(export, eligibility)
    quarantine = {"undated_matches": undated_matches(export, eligibility)}
    return commit_period(
        clean, state, run_date, PeriodRater(rule), quarantine, strict=strict
    )


def commit_period(
    clean: DataFrame,
    state: Tables,
    run_date: date,
    rater: PeriodRater,
    quarantine: Changes,
    notes: Mapping | None = None,
    strict: bool = False,
) -> bool:
    """Rate cleaned matches as in `run_update`, adding quarantined rows and notes to the commit.

    The commit also includes `experience`, each player's cumulative game count. Unless another job
    modifies the state, the next update reads that table and the latest version instead of the full
    results and ratings history. Known tournaments come from the state's index, not its entries.
    """
    version = get_stored_version(state)
    with job_scratch(state.spark) as scratch:

        def materialize_batch() -> DataFrame:
            return scratch.keep(
                unseen_tournaments(clean, state.known_tournaments(clean))
            )

        if _is_already_committed(materialize_batch, run_date, version):
            return False

        append, replace = dict(quarantine), {}
        if _is_unchanged_since_update(state):
            batch, experience = materialize_batch(), state.read("experience")
            opening = state.ratings.where(F.col("version") == date_literal(version))
        else:
            inputs = games_played(state.results), get_latest_ratings(state.ratings)
            materialize_tasks = (partial(scratch.keep, df) for df in inputs)
            batch, experience, opening = run_in_parallel(
                state.spark, [materialize_batch, *materialize_tasks]
            )
            append["ambiguous_ratings"] = ambiguous_ratings(
                distinct_players(batch), state.ratings
            )
        if strict:
            _raise_on_cardinality_violations(
                find_ambiguous_players(batch, state.ratings)
            )
        if _is_unchanged_since_update(state, "players"):
            append["players"] = records.newcomers(batch, state.players)
        else:
            replace["players"] = records.merge_players(batch, state.players).drop(
                "is_new"
            )
        closing = rater.close(
            count_pairings(batch), opening, experience, hot_players(batch)
        )
        append["ratings"] = with_version(closing, run_date)
        append["entries"] = records.build_entries(batch)
        append["results"] = records.build_results(batch)
        append["ledger"] = records.ledger_rows(batch, run_date)
        replace["experience"] = sum_games(experience.unionByName(games_per_side(batch)))
        notes = {**(notes or {}), "updated_on": run_date and run_date.isoformat()}
        state.commit(replace, append, notes)
    return True


def _raise_on_cardinality_violations(violations: DataFrame) -> None:
    """If there are any violations, save the full list and raise `CardinalityError`."""
    if examples := [row.player for row in violations.take(3)]:
        report_store = TableStore(violations.sparkSession)
        count = report_store.publish("offenders", violations).count()
        raise CardinalityError(
            f"{count} players, such as {examples}, do not match the ratings one to one; "
            f"all are listed in the table 'offenders' of {report_store.root}"
        )


def get_stored_version(state: Tables) -> date | None:
    """Return the state's latest version, using commit notes to avoid a scan where possible."""
    if _is_unchanged_since_update(state) and state.notes["updated_on"]:
        return date.fromisoformat(state.notes["updated_on"])
    return get_latest_version(state.ratings)


def _is_unchanged_since_update(state: Tables, *extra_tables: str) -> bool:
    """Return whether results, ratings and `extra_tables` are unchanged since the last update."""
    last_modified = max(map(state.changed_in, ("results", "ratings", *extra_tables)))
    return "experience" in state and state.changed_in("experience") >= last_modified


def _is_already_committed(
    get_pending: Callable[[], DataFrame], run_date: date, version: date | None
) -> bool:
    """Return whether this run is already committed. Raises if it has new data but a stale date."""
    if version is None or run_date > version:
        return False
    if not get_pending().isEmpty():
        raise StaleRunDateError(
            f"run date {run_date} is not after the newest version, {version}"
        )
    return True


def run_pending(state: Tables, run_date: date, rule: RatingRule = FIXED_K_RULE) -> bool:
    """Rate the stored tournaments that are missing from the ledger, and add them to it.

    Returns False if the state was already up to date; raises `StaleRunDateError` like `run_update`.
    """
    version = get_stored_version(state)
    find_pending = partial(records.pending_tournaments, state.entries, state.ledger)
    if _is_already_committed(find_pending, run_date, version):
        return False
    with job_scratch(state.spark) as scratch:
        pending = scratch.keep(find_pending())
        stored = map(state.read_numbered, ("entries", "results"))
        closing = rate_pending(pending, *stored, state.ratings, version, rule)
        state.commit(
            append={
                "ratings": with_version(closing, run_date),
                "ledger": records.ledger_rows(pending, run_date),
            }
        )
    return True


def run_upsert(
    export: DataFrame, state: Tables, eligibility: Eligibility = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Upsert an export into the stored results, and return them with an `action` column.

    New tournaments and players are inserted in the same commit. `run_update` therefore skips those
    tournaments, and `run_pending` rates them.
    """
    with job_scratch(state.spark) as scratch:
        clean = scratch.keep_in_pieces(clean_matches(export, eligibility))
        reports = scratch.keep(get_latest_reports(clean))
        actions = upsert_results_with_actions(reports, state.read_numbered("results"))
        staged = state.stage_all(
            {"result_actions": actions, **find_missing_records(clean, state)}
        )
    actions = staged.pop("result_actions")
    state.commit(replace={"results": actions.without("action")}, append=staged)
    return state.scan(actions)


def find_missing_records(clean: DataFrame, state: Tables) -> dict[str, DataFrame]:
    """Return the `entries` and `players` rows missing for these matches, skipping absent tables."""
    finders = {"entries": records.missing_entries, "players": records.newcomers}
    return {
        name: find(clean, state.read(name))
        for name, find in finders.items()
        if name in state
    }


def run_merge_players(batch: DataFrame, state: Tables) -> DataFrame:
    """Merge a batch's players into the `players` table, and return it with an `is_new` flag."""
    merged = records.merge_players(batch, state.players)
    numbered = merged.select(F.monotonically_increasing_id().alias("row_seq"), "*")
    staged = state.stage("merged_players", numbered)
    state.commit(replace={"players": staged.without("is_new")})
    return state.scan(staged.without("row_seq"))


def run_merge(
    name: str,
    build_rows: Callable[[DataFrame], DataFrame],
    clean: DataFrame,
    state: Tables,
) -> DataFrame:
    """Append rows built from new matches to one table, and return it with an `is_new` flag.

    This is a single step of an update and computes no ratings. The tournaments' entries are added
    in the same commit, which prevents duplicate inserts. The `merged` table tracks which tables
    already contain each tournament, so the remaining steps can run in any order.
    """
    with job_scratch(state.spark) as scratch:
        known_ids = state.entries.select("tournament_id")
        if "merged" in state and name != "entries":
            merge_log = state.read("merged")
            merged_ids = merge_log.where(F.col("table_name") == name).select(
                "tournament_id"
            )
            known_ids = absent_from(
                known_ids.distinct(), merge_log, "tournament_id"
            ).union(merged_ids)
        batch = scratch.keep(unseen_tournaments(clean, known_ids))
        stored = state.read(name)
        log_rows = batch.select(
            F.lit(name).alias("table_name"), "tournament_id"
        ).distinct()
        new_entries = records.missing_entries(batch, state.entries)
        staged = state.stage_all(
            {"merged": log_rows, "entries": new_entries, name: build_rows(batch)}
        )
    state.commit(append=staged)
    return records.union_with_new_flag(stored, state.scan(staged[name]))
