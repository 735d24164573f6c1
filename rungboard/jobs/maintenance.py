"""Maintenance jobs for a stored ladder. Each job commits its table changes atomically."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import FIXED_K_RULE, UPDATE_RULE, RatingRule
from rungboard.functions.dates import date_literal
from rungboard.jobs.replay import replay_ladder
from rungboard.ladder import accounts, records, repairs
from rungboard.ladder.cleaning import (
    rows_of_tournaments,
    unseen_tournaments,
    with_play_dates,
)
from rungboard.ladder.history import get_latest_version, get_snapshot
from rungboard.ladder.rating import games_played
from rungboard.operators.calendar import get_max_date
from rungboard.operators.dedupe import first_per_key
from rungboard.operators.joins import (
    absent_from,
    union_by_name,
    lookup,
    with_group_totals,
)
from rungboard.operators.sides import player_perspective, distinct_players
from rungboard.reports.reconciliation import reconcile_history
from rungboard.session import run_in_parallel
from rungboard.sources.schemas import ENTRY_KEY
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import TableStore, Written
from rungboard.sources.tables import Tables

_UNDO_REPORT_SCHEMA = """player string, undone_rating double, restored_version date, restored_rating double,
    matches_removed bigint, games bigint"""
_ROW_DATE_ALIASES = dict.fromkeys(("version", "event_date", "computed_on"), "row_date")


def run_undo(state: Tables, run_date: date | None) -> DataFrame:
    """Roll back the update for `run_date`, so that a later update treats its tournaments as new.

    This is a no-op unless `run_date` is both the latest version and the last date in the ledger.
    Removed rows are appended to `undone_<table>`; the `players` table is unchanged. Returns each
    affected player's rolled-back rating, restored rating, matches removed and remaining games.
    """
    last_run_date = get_max_date(state.ledger, "computed_on") or run_date
    if (
        run_date is None
        or run_date != get_latest_version(state.ratings)
        or last_run_date > run_date
    ):
        return state.spark.read.schema(_UNDO_REPORT_SCHEMA).parquet()
    run_date_lit = date_literal(run_date)
    undone_snapshot = get_snapshot(state.ratings, run_date)
    first_runs = first_per_key(state.ledger, "tournament_id", "computed_on")
    retained = {"ratings": state.stage_without_version(run_date)}
    removed = {"undone_ratings": state.ratings.where(F.col("version") == run_date_lit)}
    with job_scratch(state.spark) as scratch:
        tournaments = scratch.keep(
            first_runs.where(F.col("computed_on") == run_date_lit)
        )
        for name in "entries", "results", "ledger":
            df = state.read_numbered(name)
            retained[name] = unseen_tournaments(df, tournaments).drop("row_seq")
            removed[f"undone_{name}"] = rows_of_tournaments(df, tournaments).drop(
                "row_seq"
            )
        removed = state.stage_all(removed)
        state.commit(replace=retained, append=removed)

    sides = player_perspective(state.scan(removed["undone_results"])).select(
        "player", "side"
    )
    affected = union_by_name(undone_snapshot, sides).groupBy("player")
    affected = affected.agg(
        F.max("rating").alias("undone"), F.count("side").alias("matches")
    )
    restored = first_per_key(state.ratings, "player", "version DESC, row_seq")
    affected = lookup(affected, games_played(state.results), "player")
    return lookup(affected, restored, "player").selectExpr(
        "player",
        "undone AS undone_rating",
        "version AS restored_version",
        "rating AS restored_rating",
        "matches AS matches_removed",
        "coalesce(games, 0) AS games",
    )


def run_reconciliation(
    state: Tables,
    out: TableStore,
    backfill_date: date | None,
    rule: RatingRule = UPDATE_RULE,
) -> DataFrame:
    """Run `reconcile_history` and return its result, without modifying the state.

    In `out`, overwrites `reconciled_ratings` with all rows and `disagreements` with the mismatches.
    """
    with job_scratch(state.spark):
        inputs = state.ratings, state.read_numbered("results"), state.ledger
        reconciled = reconcile_history(*inputs, backfill_date, rule)
        matched, mismatched = out.stage_parts(
            "reconciled_ratings", reconciled, "agrees", ["true", "false"]
        )
    out.commit(
        {"reconciled_ratings": matched.plus(mismatched), "disagreements": mismatched}
    )
    return out.read("reconciled_ratings")


def run_repair(state: Tables, initial: float = FIXED_K_RULE.initial) -> DataFrame:
    """Deduplicate by key, add missing entries and players, and fill gaps in the rating history.

    Dropped or replaced rows are appended to `repaired_<table>`. Returns one row per changed key,
    also committed as `repairs`. The repair is idempotent.
    """
    with job_scratch(state.spark) as scratch:
        repaired = {
            "entries": repairs.repair_entries(state.entries, state.results),
            "ratings": repairs.repair_ratings(state.ratings, initial),
            "ledger": repairs.repair_ledger(state.ledger),
        }
        materialized = run_in_parallel(
            state.spark, (partial(scratch.keep, df) for df in repaired.values())
        )
        repaired = dict(zip(repaired, materialized))
        player_refs = union_by_name(repaired["entries"], state.ratings)
        repaired["players"] = scratch.keep(
            repairs.repair_players(state.players, player_refs)
        )
        tables, quarantine, changes = {}, {}, []
        for name, df in repaired.items():
            stored, keys = state.read(name).drop("row_seq"), repairs.TABLE_KEYS[name]
            tables[name] = df.select(stored.columns)
            quarantine[f"repaired_{name}"] = repairs.find_discarded_rows(
                stored, df, keys
            )
            changed = df.where("action IS NOT NULL").withColumnsRenamed(
                _ROW_DATE_ALIASES
            )
            changes.append(changed.withColumn("table_name", F.lit(name)))
        report_columns = (
            "table_name",
            *ENTRY_KEY,
            "row_date",
            "rating",
            "action",
            "dropped",
        )
        state.commit(
            {**tables, "repairs": union_by_name(*changes).select(*report_columns)},
            quarantine,
        )
    return state.read("repairs")


def run_merge_accounts(
    state: Tables, aliases: DataFrame | None = None, rule: RatingRule = FIXED_K_RULE
) -> DataFrame:
    """Rewrite the state with one canonical id per person, and rebuild ratings from the results.

    The aliases are appended to `merged_accounts`. Returns each original id with its canonical id
    and that person's account count, dated match count and final rating.

    Args:
        aliases: Maps each duplicate `player` id to its canonical id, `merged_into`. Defaults to
            ids that have lost leading zeros. See `resolve_aliases` for the accepted mappings.
    """
    player_refs = (
        state.players,
        state.entries,
        state.ratings,
        distinct_players(state.results),
    )
    with job_scratch(state.spark) as scratch:
        ids = scratch.keep(
            union_by_name(*(df.select("player") for df in player_refs)).distinct()
        )
        if aliases is None:
            aliases = scratch.keep(accounts.find_leading_zero_aliases(ids))
        else:
            aliases = accounts.resolve_aliases(aliases)
        results = state.read_numbered("results")
        results = accounts.apply_aliases(results, aliases, "player_a", "player_b")
        results = state.stage("results", results.drop("row_seq"))
        matches = with_play_dates(state.scan(results)).where("week IS NOT NULL")

        def stage_merged(name: str) -> Written:
            keys = repairs.TABLE_KEYS[name]
            return state.stage(
                name, accounts.merge_aliased_records(state.read(name), aliases, keys)
            )

        # The replay runs weeks sequentially, so use the idle cores for steps that need no ratings.
        new_ledger_rows = absent_from(
            records.build_backfill_ledger(matches), state.ledger, "tournament_id"
        )
        steps = (
            partial(replay_ladder, matches, state, rule),
            partial(stage_merged, "players"),
            partial(stage_merged, "entries"),
            partial(state.stage, "ledger", new_ledger_rows),
            partial(
                scratch.keep, player_perspective(matches).groupBy("player").count()
            ),
        )
        replay, players, entries, new_ledger_rows, match_counts = run_in_parallel(
            state.spark, steps
        )

        id_mapping = ids.withColumn("person", F.col("player"))
        id_mapping = accounts.apply_aliases(id_mapping, aliases, "person")
        id_mapping = with_group_totals(id_mapping, "person", accounts=F.count("*"))
        player_stats = lookup(replay.closing, match_counts, "player")
        report = lookup(
            id_mapping, player_stats.withColumnRenamed("player", "person"), "person"
        ).selectExpr(
            "player",
            "person AS merged_into",
            "accounts",
            "coalesce(count, 0) AS matches",
            f"coalesce(rating, {rule.initial}D) AS rating",
        )
        state.commit(
            replace={
                "players": players,
                "entries": entries,
                "results": results,
                "ratings": replay.history,
                "account_report": report,
            },
            append={"ledger": new_ledger_rows, "merged_accounts": aliases},
        )
    return state.read("account_report")
