"""Jobs that build a ladder from scratch. Interrupted replays resume from the last complete week."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import (
    FIXED_K_RULE,
    OPENING_DATE,
    DEFAULT_ELIGIBILITY,
    Eligibility,
    RatingRule,
)
from rungboard.jobs.replay import ReplayResult, replay_ladder
from rungboard.jobs.update import find_missing_records
from rungboard.ladder import records
from rungboard.ladder.cleaning import clean_matches, undated_matches, with_play_dates
from rungboard.ladder.corrections import upsert_results, get_latest_reports
from rungboard.ladder.rating import seed_ratings
from rungboard.operators.joins import absent_from, lookup
from rungboard.operators.sides import player_perspective
from rungboard.session import run_in_parallel
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


def run_seed(
    players_df: DataFrame,
    state: Tables,
    version: date = OPENING_DATE,
    initial_rating: float = FIXED_K_RULE.initial,
) -> None:
    """Overwrite the `ratings` table with the initial rating for every registered player."""
    state.commit(replace={"ratings": seed_ratings(players_df, version, initial_rating)})


def run_backfill(
    export_df: DataFrame,
    state: Tables,
    rule: RatingRule = FIXED_K_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
) -> None:
    """Rebuild the five state tables from an export in a single commit.

    Rows with no valid date in their tournament id are written to `undated_matches`.
    """
    with job_scratch(state.spark) as scratch:
        cleaned_df = scratch.keep_in_pieces(clean_matches(export_df, eligibility))

        def stage_records() -> dict:
            null_team = F.lit(None).cast("string")
            derived_tables = {
                "players": records.build_players(cleaned_df).withColumn(
                    "team", null_team
                ),
                "entries": records.build_entries(cleaned_df),
                "results": records.build_results(cleaned_df),
                "ledger": records.build_backfill_ledger(cleaned_df),
                "undated_matches": undated_matches(export_df, eligibility),
            }
            return state.stage_all(derived_tables)

        replay_task = partial(replay_ladder, cleaned_df, state, rule)
        replay, staged_tables = run_in_parallel(
            state.spark, [replay_task, stage_records]
        )
    state.commit(replace={**staged_tables, "ratings": replay.history})


def run_replay(matches_df: DataFrame, state: Tables, rule: RatingRule) -> ReplayResult:
    """Replay dated matches and overwrite the rating history once the replay completes."""
    replay = replay_ladder(matches_df, state, rule)
    state.commit(replace={"ratings": replay.history})
    return replay


def run_rerate(
    export_df: DataFrame,
    state: Tables,
    rule: RatingRule = FIXED_K_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
) -> DataFrame:
    """Upsert an export's corrections into the stored results and rebuild the rating history.

    Every match is rated in the week it was played, even if it arrived late. The corrected results
    and any missing entries, players and ledger rows are committed with the new history, so later
    jobs do not rate them again. Returns each player's final rating, match count and last week
    played.
    """
    with job_scratch(state.spark) as scratch:
        cleaned_df = scratch.keep_in_pieces(clean_matches(export_df, eligibility))
        reports_df = scratch.keep(get_latest_reports(cleaned_df))
        staged_results = state.stage(
            "results", upsert_results(reports_df, state.read_numbered("results"))
        )
        matches_df = with_play_dates(state.scan(staged_results)).where(
            "week IS NOT NULL"
        )
        missing_records = find_missing_records(cleaned_df, state)
        if "ledger" in state:
            ledger_df = records.build_backfill_ledger(matches_df)
            missing_records["ledger"] = absent_from(
                ledger_df, state.ledger, "tournament_id"
            )
        tasks = partial(replay_ladder, matches_df, state, rule), partial(
            state.stage_all, missing_records
        )
        replay, staged_appends = run_in_parallel(state.spark, tasks)
    state.commit(
        replace={"results": staged_results, "ratings": replay.history},
        append=staged_appends,
    )
    return _with_activity(replay.closing, matches_df)


def build_ladders_by(
    cleaned_df: DataFrame,
    group_col: str,
    work_store: TableStore,
    rule: RatingRule = FIXED_K_RULE,
) -> DataFrame:
    """Compute final ratings in a separate ladder for each value of `group_col`, including null."""
    return _with_activity(
        replay_ladder(cleaned_df, work_store, rule, [group_col]).closing,
        cleaned_df,
        group_col,
    )


def _with_activity(
    ratings_df: DataFrame, matches_df: DataFrame, *group_cols: str
) -> DataFrame:
    join_keys = [*group_cols, "player"]
    activity_df = (
        player_perspective(matches_df)
        .groupBy(join_keys)
        .agg(F.count("*").alias("matches"), F.max("week").alias("last_week"))
    )
    return lookup(ratings_df.select(*join_keys, "rating"), activity_df, join_keys)
