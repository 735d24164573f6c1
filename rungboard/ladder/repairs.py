"""Mending stored tables after hand edits or a half-finished run.

Each function returns a table with one row per key, plus `dropped`, the repeats that were discarded,
and `action`: 'added', 'filled', 'deduplicated', or null for a row that was sound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.ladder.cleaning import with_play_dates
from rungboard.operators.joins import (
    Keys,
    absent_from,
    union_by_name,
    as_key_list,
    lookup,
)
from rungboard.operators.sides import exclude_byes, distinct_players
from rungboard.sources.schemas import ENTRY_KEY
from rungboard.sources.scratch import materialize

TABLE_KEYS = {
    "entries": ENTRY_KEY,
    "players": ["player"],
    "ratings": ["version", "player"],
    "ledger": ["tournament_id"],
}


def repair_ledger(ledger: DataFrame) -> DataFrame:
    """Each tournament with its earliest run."""
    return _deduplicate(ledger, "tournament_id", "computed_on")


def repair_entries(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Each entry once, and a bare, dated one for every real side of a result that had none."""
    sides = exclude_byes(
        distinct_players(results.where("tournament_id IS NOT NULL"), "tournament_id")
    )
    missing = with_play_dates(absent_from(sides, entries, ENTRY_KEY))
    return _append_missing_rows(_deduplicate(entries, ENTRY_KEY), missing)


def repair_players(players: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each player's first row, and a nameless one for every `player` that is only mentioned."""
    missing = absent_from(mentions.select("player").distinct(), players, "player")
    return _append_missing_rows(_deduplicate(players, "player", "row_seq"), missing)


def repair_ratings(ratings: DataFrame, initial: float) -> DataFrame:
    """A rating in every version from a player's first on; gaps get the last, or `initial`."""
    # The calendar bounds the versions, and so the rows of a player in the windows.
    days = ratings.agg(F.collect_set(F.unix_date("version"))).first()[0]
    in_time = "OVER (PARTITION BY player ORDER BY version)"
    spans = _deduplicate(ratings, ["version", "player"], "row_seq").selectExpr(
        "*",
        f"lead(version) {in_time} AS until",
        f"coalesce(last(rating, true) {in_time}, {initial}D) AS known",
    )
    versions = F.transform(F.lit(days).cast("array<int>"), F.date_from_unix_date)
    version, until = F.col("version"), F.col("until")
    covered = F.filter(
        versions, lambda day: (day >= version) & (until.isNull() | (day < until))
    )
    return spans.withColumn("day", F.explode(covered)).selectExpr(
        "day AS version",
        "player",
        "known AS rating",
        "IF(day = version, dropped, 0) AS dropped",
        "IF(day > version, 'added', IF(rating IS NULL, 'filled', action)) AS action",
    )


def find_discarded_rows(stored: DataFrame, mended: DataFrame, keys: Keys) -> DataFrame:
    """The stored rows that mending dropped or replaced. Only changed keys are compared."""
    # Once written, these have a known size; if they are few, the stored rows are not shuffled.
    changed = materialize(mended.where("action <> 'added'").select(stored.columns))
    return lookup(
        stored, changed.select(as_key_list(keys)), keys, "left_semi"
    ).exceptAll(changed)


def _deduplicate(rows: DataFrame, keys: Keys, *order: str) -> DataFrame:
    """The first row of each key by `order` and then all other columns, counted as it is picked."""
    keys = as_key_list(keys)
    values = [*order, *(name for name in rows.columns if name not in (*keys, *order))]
    picks = F.min(F.struct(*values)).alias("first"), F.expr("count(*) - 1 AS dropped")
    kept = rows.groupBy(keys).agg(*picks).select(*keys, "first.*", "dropped")
    kept = kept.select(*rows.columns, "dropped").drop("row_seq")
    return kept.withColumn("action", F.expr("IF(dropped > 0, 'deduplicated', NULL)"))


def _append_missing_rows(kept: DataFrame, missing: DataFrame) -> DataFrame:
    return union_by_name(
        kept, missing.selectExpr("*", "0L AS dropped", "'added' AS action")
    )
