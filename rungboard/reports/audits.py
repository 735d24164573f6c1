"""Data quality and integrity checks for exports and state tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import BYE, DEFAULT_ELIGIBILITY, Eligibility
from rungboard.functions.dates import date_literal, parse_tournament_date
from rungboard.functions.text import normalize_name
from rungboard.ladder.cleaning import is_valid_match
from rungboard.ladder.history import (
    ambiguous_ratings,
    get_latest_version,
    count_rows_per_player_version,
)
from rungboard.ladder.records import register
from rungboard.operators.asof import AsOfTable
from rungboard.operators.joins import (
    union_by_name,
    find_cardinality_violations,
    lookup,
    present_in,
    with_group_totals,
)
from rungboard.operators.sides import exclude_byes, distinct_players, unpivot_sides
from rungboard.sources.schemas import ENTRY_KEY, RESULT_COLUMNS
from rungboard.sources.scratch import materialize

LATE_AFTER_DAYS = 14


def export_quality(
    raw_matches: DataFrame,
    entries: DataFrame,
    eligibility: Eligibility = DEFAULT_ELIGIBILITY,
) -> DataFrame:
    """Count raw and clean rows per export, plus late, already stored and duplicate clean rows."""
    is_valid = is_valid_match(eligibility, parse_tournament_date("tournament_id"))
    tournament_counts = raw_matches.groupBy("export_date", "tournament_id").agg(
        F.count("*").alias("raw"), F.count_if(is_valid).alias("clean")
    )
    stored_ids = (
        entries.select("tournament_id").distinct().withColumn("stored", F.lit(True))
    )
    is_late = (
        F.datediff("export_date", parse_tournament_date("tournament_id"))
        > LATE_AFTER_DAYS
    )
    export_counts = (
        lookup(tournament_counts, stored_ids, "tournament_id")
        .withColumn("late", is_late)
        .groupBy("export_date")
        .agg(
            F.sum("raw").alias("raw_rows"),
            F.sum("clean").alias("clean_rows"),
            F.expr("sum(IF(late, clean, 0)) AS late_rows"),
            F.expr("sum(IF(stored, clean, 0)) AS stored_rows"),
        )
    )
    # Count only the first occurrence of each result; all remaining clean rows are duplicates.
    first_seen_counts = (
        raw_matches.where(is_valid)
        .groupBy(RESULT_COLUMNS)
        .agg(F.min("export_date").alias("export_date"))
        .groupBy("export_date")
        .agg(F.count("*").alias("firsts"))
    )
    duplicate_count = F.expr("clean_rows - coalesce(firsts, 0)")
    report = lookup(export_counts, first_seen_counts, "export_date")
    return report.withColumn("repeated_rows", duplicate_count).drop("firsts")


def double_booked_players(valid_matches: DataFrame) -> DataFrame:
    """Find players reported against more than one opponent in the same round."""
    group_keys = ["tournament_id", "round_no", "player"]
    sides = exclude_byes(unpivot_sides(valid_matches.where("round_no IS NOT NULL")))
    opponent_counts = sides.groupBy(group_keys).agg(
        F.count_distinct("opponent").alias("opponents"),
        F.min("row_seq").alias("first_row_seq"),
    )
    return opponent_counts.where("opponents > 1")


def name_conflicts(valid_matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return all name variants for player IDs that have multiple names in an export."""
    name_variants = materialize(
        unpivot_sides(valid_matches)
        .where("name IS NOT NULL")
        .groupBy("player", "name")
        .agg(F.count("*").alias("uses"), F.min("row_seq").alias("first_row_seq"))
    )
    registered_names = register(players).selectExpr("player", "name AS registered")
    conflicts = name_variants.groupBy("player").count().where("count > 1")
    conflicts = conflicts.join(registered_names, "player", "left")
    return lookup(name_variants, conflicts, "player", "inner").selectExpr(
        "player",
        "name",
        "uses",
        "first_row_seq",
        "name <=> registered AS is_registered",
    )


def duplicate_accounts(players: DataFrame) -> DataFrame:
    """Find registered IDs that share a name, ignoring case, accents and whitespace."""
    normalized = register(players).select(
        "player", "name", normalize_name("name").alias("key")
    )
    name_groups = with_group_totals(
        normalized.where("key <> ''"),
        "key",
        first_player=F.min("player"),
        accounts=F.count("*"),
    )
    return name_groups.where("accounts > 1").drop("key")


def find_lookup_violations(
    valid_matches: DataFrame,
    players: DataFrame,
    entries: DataFrame,
    results: DataFrame,
    ratings: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Find duplicate keys matched by the ladder's lookups, which would fan out in a plain join."""
    violations = {
        "entry": find_cardinality_violations(
            unpivot_sides(results), entries, ENTRY_KEY
        ),
        "store": find_cardinality_violations(entries, stores, "store"),
        "player": find_cardinality_violations(ratings, players, "player"),
        "newest_rating": ambiguous_ratings(distinct_players(valid_matches), ratings),
        "rating_as_of": _find_ambiguous_as_of_keys(entries, ratings),
    }
    tagged_dfs = (
        df.withColumn("lookup", F.lit(name)) for name, df in violations.items()
    )
    columns = "lookup", "tournament_id", "player", "store", "version", "copies"
    return union_by_name(*tagged_dfs).select(*columns)


def _find_ambiguous_as_of_keys(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    version_counts = count_rows_per_player_version(ratings)
    affected_history = present_in(
        version_counts, version_counts.where("copies > 1"), "player"
    )
    lookup_keys = entries.select("player", "event_date").distinct()
    as_of_table = AsOfTable(affected_history, "player", "version")
    # There is at most one lookup per player per day, so there are no hot keys.
    joined = as_of_table.backward(
        lookup_keys, "player", F.col("event_date"), "found", hot=()
    )
    return joined.select("player", "found.*").where("copies > 1").distinct()


def find_state_inconsistencies(
    players: DataFrame,
    entries: DataFrame,
    results: DataFrame,
    ratings: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Find tournaments, players and entries that are inconsistent across the state tables.

    Each table contributes boolean flags per entity, which are compared in a single aggregation.
    """

    def select_flags(df: DataFrame, entity_type: str, **flags) -> DataFrame:
        keys = ENTRY_KEY if entity_type == "entry" else [entity_type]
        flag_exprs = (F.lit(value).alias(name) for name, value in flags.items())
        return df.select(F.lit(entity_type).alias("subject"), *keys, *flag_exprs)

    is_latest = F.col("version") == date_literal(get_latest_version(ratings))
    flagged = union_by_name(
        select_flags(unpivot_sides(results), "entry", played=F.col("player") != BYE),
        select_flags(entries, "entry", entered=True),
        select_flags(entries, "tournament_id", entered=True),
        select_flags(results, "tournament_id", played=True),
        select_flags(ledger, "tournament_id", recorded=True),
        select_flags(entries, "player", entered=True),
        select_flags(players, "player", recorded=True),
        select_flags(
            ratings,
            "player",
            rated=True,
            current=is_latest,
            blank=is_latest & F.isnull("rating"),
        ),
    )
    group_keys = ["subject", *ENTRY_KEY]
    flag_cols = [name for name in flagged.columns if name not in group_keys]
    merged = (
        flagged.fillna(False)
        .groupBy(group_keys)
        .agg(*(F.bool_or(c).alias(c) for c in flag_cols))
    )
    checks = {
        "side_without_entry": "subject = 'entry' AND played AND NOT entered",
        "no_results": "subject = 'tournament_id' AND entered AND NOT played",
        "not_in_ledger": "subject = 'tournament_id' AND entered AND NOT recorded",
        "ledger_only": "subject = 'tournament_id' AND recorded AND NOT entered",
        "not_registered": "subject = 'player' AND entered AND NOT recorded",
        "never_rated": "subject = 'player' AND entered AND NOT rated",
        "dropped_from_version": "rated AND NOT current",
        "null_rating": "blank",
    }
    issues = F.array(
        *(F.when(F.expr(condition), name) for name, condition in checks.items())
    )
    return merged.select(F.explode(issues).alias("problem"), *ENTRY_KEY).where(
        "problem IS NOT NULL"
    )
