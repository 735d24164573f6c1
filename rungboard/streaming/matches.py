"""Streaming queries that append to output tables as matches arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rungboard.config import DEFAULT_ELIGIBILITY, UPDATE_RULE, Eligibility, RatingRule
from rungboard.functions.rating import expected_score, k_factor
from rungboard.ladder.cleaning import get_incremental_batch, rejected_matches
from rungboard.ladder.history import get_latest_ratings
from rungboard.ladder.rating import attach_ratings, games_played, sum_games
from rungboard.operators.joins import lookup
from rungboard.operators.salting import salted_filter
from rungboard.operators.sides import filter_contested
from rungboard.session import run_in_parallel
from rungboard.sources.schemas import RESULT_COLUMNS
from rungboard.sources.scratch import Scratch
from rungboard.sources.store import TableStore
from rungboard.streaming.inbox import Inbox

# A win against an opponent rated at least this much higher is an upset.
UPSET_GAP = 200


def _select_first_reports(
    batch_df: DataFrame,
    entries_df: DataFrame,
    store: TableStore,
    scratch: Scratch,
    eligibility: Eligibility,
) -> tuple[DataFrame, DataFrame]:
    """Return each new tournament's matches from the earliest export that has any, and the accepted keys.

    A tournament is new if it is in neither the stored entries nor the store's `accepted` table.
    """
    known_ids_df = entries_df.select("tournament_id")
    if "accepted" in store:
        known_ids_df = known_ids_df.union(
            store.read("accepted").select("tournament_id")
        )
    new_df = get_incremental_batch(batch_df, known_ids_df, eligibility).select(
        "row_seq", "export_date", *RESULT_COLUMNS
    )
    new_df = scratch.keep(new_df)
    accepted_df = new_df.groupBy("tournament_id").agg(
        F.min("export_date").alias("export_date")
    )
    return (
        salted_filter(new_df, accepted_df, accepted_df.columns, present=True),
        accepted_df,
    )


def start_new_results(
    inbox: Inbox,
    entries_df: DataFrame,
    store: TableStore,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
) -> StreamingQuery:
    """Append each new tournament's first report to `new_results`; later reports are dropped.

    Rows that cannot be rated are written to `rejected_matches` with a rejection reason.
    """

    def process_batch(batch_df: DataFrame) -> dict:
        def stage_valid() -> dict:
            with Scratch(store.spark) as scratch:
                valid_df, accepted_df = _select_first_reports(
                    batch_df, entries_df, store, scratch, eligibility
                )
                return store.stage_all(
                    {"new_results": valid_df, "accepted": accepted_df}
                )

        def stage_rejected() -> dict:
            return store.stage_all(
                {"rejected_matches": rejected_matches(batch_df, eligibility)}
            )

        staged_valid, staged_rejected = run_in_parallel(
            store.spark, [stage_valid, stage_rejected]
        )
        return {"append": staged_valid | staged_rejected}

    return inbox.feed(inbox.read(store.spark, "raw_matches"), store, process_batch)


def start_player_experience(
    inbox: Inbox,
    entries_df: DataFrame,
    results_df: DataFrame,
    store: TableStore,
    rule: RatingRule = UPDATE_RULE,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
) -> StreamingQuery:
    """Append each player's prior games, added games and K-factor per export to `experience_by_export`.

    Counts start from the stored results and add the matches that `start_new_results` accepts.
    Running totals are stored in `experience`.
    """
    required_columns = "row_seq", "export_date", "status", "game", *RESULT_COLUMNS
    player_window = Window.partitionBy("player").orderBy("export_date")
    prior_games_in_batch = F.sum("games_added").over(player_window) - F.col(
        "games_added"
    )

    def process_batch(batch_df: DataFrame) -> dict:
        totals_df = (
            store.read("experience")
            if "experience" in store
            else games_played(results_df)
        )
        with Scratch(store.spark) as scratch:
            valid_df, accepted_df = _select_first_reports(
                batch_df, entries_df, store, scratch, eligibility
            )
            added_df = scratch.keep(games_played(valid_df, "export_date"))
            experience_df = lookup(
                added_df.withColumnRenamed("games", "games_added"), totals_df, "player"
            ).select(
                "export_date",
                "player",
                (F.coalesce("games", F.lit(0)) + prior_games_in_batch).alias(
                    "games_before"
                ),
                "games_added",
            )
            experience_df = experience_df.withColumn(
                "k_factor", k_factor(F.col("games_before"), rule)
            )
            totals_df = sum_games(totals_df.unionByName(added_df.drop("export_date")))
            staged = store.stage_all(
                {
                    "experience_by_export": experience_df,
                    "accepted": accepted_df,
                    "experience": totals_df,
                }
            )
        return {"replace": {"experience": staged.pop("experience")}, "append": staged}

    return inbox.feed(
        inbox.read(store.spark, "raw_matches").select(*required_columns),
        store,
        process_batch,
    )


def start_match_forecasts(
    inbox: Inbox,
    ratings_df: DataFrame,
    store: TableStore,
    rule: RatingRule = UPDATE_RULE,
) -> StreamingQuery:
    """Append player A's expected score and an upset flag for each pairing to `forecasts`.

    The latest ratings are snapshotted on the first run so that restarts use the same ratings.
    """
    if "forecast_ratings" not in store:
        store.publish("forecast_ratings", get_latest_ratings(ratings_df))
    pairings_df = filter_contested(inbox.read(store.spark, "raw_matches"))
    rating_a = F.col("rating_a")
    rating_b = F.col("rating_b")
    is_upset = (
        F.when(F.expr("score_a > score_b"), rating_b - rating_a >= UPSET_GAP)
        .when(F.expr("score_a < score_b"), rating_a - rating_b >= UPSET_GAP)
        .when(F.expr("score_a = score_b"), False)
    )
    # Skip hot key detection: a stream cannot be counted up front, and byes are already filtered out.
    forecasts_df = attach_ratings(
        pairings_df, store.read("forecast_ratings"), rule, hot=()
    ).select(
        "row_seq",
        "player_a",
        "player_b",
        rating_a,
        rating_b,
        expected_score(rating_a, rating_b, rule.scale).alias("expected_a"),
        is_upset.alias("upset"),
    )
    return inbox.feed(
        forecasts_df, store, lambda batch_df: {"append": {"forecasts": batch_df}}
    )
