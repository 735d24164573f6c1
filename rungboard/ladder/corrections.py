"""Handle late-arriving rounds and score corrections for tournaments that are already stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.ladder.cleaning import rows_of_tournaments
from rungboard.operators.dedupe import first_per_key
from rungboard.operators.hot_keys import skew_aware_lookup
from rungboard.operators.joins import absent_from, lookup
from rungboard.sources.schemas import MATCH_KEY, RESULT_COLUMNS
from rungboard.sources.scratch import materialize


def ignored_corrections(
    clean: DataFrame, entries: DataFrame, results: DataFrame
) -> DataFrame:
    """Return new or changed results that an update skips because their tournament is stored."""
    redelivered = rows_of_tournaments(clean, entries)
    redelivered = materialize(
        redelivered.select("row_seq", "export_date", *RESULT_COLUMNS)
    )
    # Few tournaments are redelivered, so filtering first avoids grouping the full history.
    stored = rows_of_tournaments(results, redelivered)
    stored_keys = (
        stored.select(MATCH_KEY).distinct().withColumn("kind", F.lit("changed_score"))
    )
    unmatched = absent_from(redelivered, stored, RESULT_COLUMNS)
    return lookup(unmatched, stored_keys, MATCH_KEY).fillna("new_match", "kind")


def get_latest_reports(clean: DataFrame) -> DataFrame:
    """Return the most recently reported result for each match key in an export."""
    reports = clean.select(*RESULT_COLUMNS, "export_date", "row_seq")
    latest = first_per_key(reports, MATCH_KEY, "export_date DESC, row_seq DESC")
    return latest.select(RESULT_COLUMNS)


def upsert_results(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_reports`, replacing all results with the same match key."""
    return reports.unionByName(_filter_unreported(_mark_reported(reports, results)))


def upsert_results_with_actions(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Return the output of `upsert_results` with the `action` applied to each row."""
    stored = materialize(_mark_reported(reports, results))
    stored_scores = (
        stored.where("reported")
        .groupBy(MATCH_KEY)
        .agg(
            F.expr(
                "min(score_a) = max(score_a) AND min(score_b) = max(score_b) AS agreed"
            ),
            F.min("score_a").alias("stored_a"),
            F.min("score_b").alias("stored_b"),
        )
    )
    action = (
        F.when(F.col("agreed").isNull(), "inserted")
        .when(
            F.expr("agreed AND stored_a = score_a AND stored_b = score_b"), "unchanged"
        )
        .otherwise("updated")
    )
    upserted = lookup(reports, stored_scores, MATCH_KEY).select(
        *RESULT_COLUMNS, action.alias("action")
    )
    return upserted.unionByName(
        _filter_unreported(stored).withColumn("action", F.lit("kept"))
    )


def _mark_reported(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Add `reported` to the stored results: true if the match key is in `reports`, else null."""
    # Hash the composite key into one column so the lookup can detect and spread skewed keys.
    key_hash = F.hash(*MATCH_KEY).alias("pairing")
    reported = reports.select(key_hash, *MATCH_KEY, F.lit(True).alias("reported"))
    flagged = skew_aware_lookup(
        results.select(key_hash, "*"), reported, ["pairing", *MATCH_KEY]
    )
    return flagged.select(*RESULT_COLUMNS, "reported")


def _filter_unreported(flagged: DataFrame) -> DataFrame:
    return flagged.where("reported IS NULL").drop("reported")
