"""Validate export rows and select the matches that can be rated."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.config import DEFAULT_ELIGIBILITY, Eligibility
from rungboard.functions.dates import parse_tournament_date, week_start
from rungboard.functions.evaluation import with_pushdown_barrier
from rungboard.operators.salting import salted_filter


def _build_validation_rules(
    eligibility: Eligibility, event_date: Column
) -> dict[str, Column]:
    """Return the conditions a row must meet, keyed by rejection reason, in evaluation order."""
    return {
        "missing_player": F.expr("player_a IS NOT NULL AND player_b IS NOT NULL"),
        "missing_score": F.expr("score_a IS NOT NULL AND score_b IS NOT NULL"),
        "not_reported": F.col("status") == eligibility.final_status,
        "excluded_game": F.isnotnull("game")
        & ~F.col("game").isin(*eligibility.excluded_games),
        "bad_date": F.isnotnull(event_date),
    }


def is_valid_match(eligibility: Eligibility, event_date: Column) -> Column:
    """Return a predicate for rows that are complete, final, eligible and dated."""
    return reduce(
        operator.and_, _build_validation_rules(eligibility, event_date).values()
    )


def with_play_dates(matches: DataFrame) -> DataFrame:
    """Add `event_date`, parsed from the tournament id, and `week`, the Monday of that week."""
    dated = matches.withColumn(
        "event_date", with_pushdown_barrier(parse_tournament_date("tournament_id"))
    )
    return dated.withColumn("week", week_start("event_date"))


def clean_matches(
    export: DataFrame, eligibility: Eligibility = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Return valid matches with their play dates. Duplicates, self-matches and byes are kept."""
    return with_play_dates(export).where(
        is_valid_match(eligibility, F.col("event_date"))
    )


def rejected_matches(
    export: DataFrame, eligibility: Eligibility = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Return invalid rows with all their columns, plus the first failed rule as `reason`."""
    rules = _build_validation_rules(eligibility, parse_tournament_date("tournament_id"))
    failures = (
        F.when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    )
    return export.withColumn("reason", F.coalesce(*failures)).where(
        "reason IS NOT NULL"
    )


def undated_matches(
    export: DataFrame, eligibility: Eligibility = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Return rejected rows with no valid date in the tournament id, whatever their `reason`."""
    return rejected_matches(
        export.where(parse_tournament_date("tournament_id").isNull()), eligibility
    )


def unseen_tournaments(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Return the matches whose tournament is not in `known`."""
    return salted_filter(matches, known, "tournament_id", present=False)


def rows_of_tournaments(rows: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return the rows whose tournament is in `tournaments`."""
    return salted_filter(rows, tournaments, "tournament_id", present=True)


def get_incremental_batch(
    export: DataFrame,
    entries: DataFrame,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
) -> DataFrame:
    """Return the batch for an update: valid matches from tournaments with no stored entries."""
    return unseen_tournaments(clean_matches(export, eligibility), entries)
