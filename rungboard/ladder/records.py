"""Build ladder tables from clean matches, merge them with stored records, and query them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.functions.dates import date_literal, shift_weeks
from rungboard.ladder.cleaning import with_play_dates
from rungboard.operators.dedupe import first_per_key
from rungboard.operators.hot_keys import HotKeys, skew_aware_lookup
from rungboard.operators.joins import absent_from, union_by_name
from rungboard.operators.sides import exclude_byes, player_perspective
from rungboard.sources.schemas import ENTRY_COLUMNS, ENTRY_KEY, RESULT_COLUMNS


def build_players(clean: DataFrame) -> DataFrame:
    """Return one row per player id, with the name from its first appearance."""
    return first_per_key(_extract_appearances(clean), "player").drop("row_seq")


def _extract_appearances(clean: DataFrame) -> DataFrame:
    return player_perspective(clean).select("player", "name", "row_seq")


def build_entries(clean: DataFrame) -> DataFrame:
    """Return one entry per tournament and player, taken from the player's first match in it."""
    return first_per_key(_extract_entries(clean), ENTRY_KEY).drop("row_seq")


def _extract_entries(clean: DataFrame) -> DataFrame:
    return player_perspective(clean).selectExpr(*ENTRY_COLUMNS, "row_seq")


def build_results(clean: DataFrame) -> DataFrame:
    """Select the result columns of every match, including duplicates."""
    return clean.select(RESULT_COLUMNS)


def build_backfill_ledger(clean: DataFrame) -> DataFrame:
    """Return one ledger row per tournament, with `computed_on` set to the following Monday."""
    tournaments = with_play_dates(clean.select("tournament_id").distinct())
    return tournaments.select(
        "tournament_id", shift_weeks("week", 1).alias("computed_on")
    )


def ledger_rows(rated: DataFrame, run_date: date) -> DataFrame:
    """Return one ledger row per tournament in `rated`, with `computed_on` set to the run date."""
    tournaments = rated.select("tournament_id").distinct()
    return tournaments.withColumn("computed_on", date_literal(run_date))


def pending_tournaments(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return tournament ids that have entries but no ledger row. Only the ids are shuffled."""
    combined = union_by_name(entries, ledger.withColumn("rated", F.lit(True)))
    tournaments = combined.groupBy("tournament_id").agg(F.count("rated").alias("runs"))
    return tournaments.where("runs = 0").drop("runs")


def register(players: DataFrame) -> DataFrame:
    """Deduplicate the stored players table by player id."""
    return first_per_key(players, "player").select("player", "name", "team")


def merge_players(batch: DataFrame, players: DataFrame) -> DataFrame:
    """Add the batch's new players, flagged `is_new`. Stored names and teams take precedence."""
    combined = union_with_new_flag(players, _extract_appearances(batch))
    return first_per_key(combined, "player", "is_new, row_seq").drop("row_seq")


def newcomers(batch: DataFrame, players: DataFrame) -> DataFrame:
    """Build rows for the batch's players that are not yet in the players table."""
    new_players = absent_from(build_players(batch), players, "player")
    return new_players.withColumn("team", F.lit(None).cast("string"))


def missing_entries(batch: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the batch's entries that are not yet stored."""
    combined = union_with_new_flag(entries.select(ENTRY_KEY), _extract_entries(batch))
    deduplicated = first_per_key(combined, ENTRY_KEY, "is_new, row_seq")
    return deduplicated.where("is_new").selectExpr(*ENTRY_COLUMNS)


def union_with_new_flag(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming rows, flagging the incoming ones with `is_new`."""
    return union_by_name(
        stored.withColumn("is_new", F.lit(False)),
        incoming.withColumn("is_new", F.lit(True)),
    )


def deduplicate_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns once per tournament and player, with the row count as `copies`.

    Duplicate entries should be identical. If they differ, one is selected deterministically.
    """
    deduplicated = entries.groupBy(ENTRY_KEY).agg(
        F.min(F.struct(*columns)).alias("entry"), F.count("*").alias("copies")
    )
    return deduplicated.select(*ENTRY_KEY, "entry.*", "copies")


def get_attendance(entries: DataFrame) -> DataFrame:
    """Return the entries that have an event date, excluding byes."""
    return exclude_byes(entries).where("event_date IS NOT NULL")


def build_store_directory(stores: DataFrame) -> DataFrame:
    """Return the region and city of each store, taken from its first row."""
    return first_per_key(stores, "store").select("store", "region", "city")


def attach_store(
    df: DataFrame, stores: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the `region` and `city` of each row's store. `hot` is passed to `skew_aware_lookup`."""
    return skew_aware_lookup(df, build_store_directory(stores), "store", hot)
