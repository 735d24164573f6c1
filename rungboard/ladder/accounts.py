"""Resolve and merge the records of players who have multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.dedupe import first_per_key
from rungboard.operators.hot_keys import hot_keys, skew_aware_lookup
from rungboard.operators.joins import Keys, with_group_totals
from rungboard.operators.salting import salted_lookup
from rungboard.sources.scratch import Iterate


class InvalidAliases(ValueError):
    """Raised when an alias mapping does not resolve every id to a single canonical id."""


def find_leading_zero_aliases(ids: DataFrame) -> DataFrame:
    """Map each `player` id that is missing leading zeros to its longest form, `merged_into`."""
    numeric_ids = ids.where(F.col("player").rlike(r"\A[0-9]+\z"))
    normalized = numeric_ids.withColumn(
        "number", F.expr("trim(LEADING '0' FROM player)")
    )
    longest_id = F.max_by("player", F.length("player"))
    merged = with_group_totals(normalized, "number", merged_into=longest_id)
    return merged.where("player <> merged_into").select("player", "merged_into")


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve a manual alias mapping to one canonical `merged_into` id per `player`.

    Duplicate rows and self-references are dropped. Each iteration doubles the distance followed
    along an alias chain, so an id still unresolved after the last iteration leads into a cycle.

    Raises:
        InvalidAliases: If there is a null id, an id with multiple targets, or a cycle.
    """
    iteration = Iterate(aliases.sparkSession, ids="count(*)", moved="count_if(moved)")
    pairs = aliases.selectExpr("player", "merged_into", "true AS moved").distinct()
    pairs, counts = iteration.advance(pairs.where("NOT player <=> merged_into"))
    _raise_on_invalid_aliases(
        pairs.where("player IS NULL OR merged_into IS NULL"), "lack an id"
    )
    _raise_on_invalid_aliases(
        pairs.groupBy("player").count().where("count > 1"), "have several targets"
    )
    for _ in range(counts["ids"].bit_length() + 1):
        next_hops = pairs.selectExpr("player AS merged_into", "merged_into AS next")
        pairs, counts = iteration.advance(
            salted_lookup(pairs, next_hops, "merged_into", "player").selectExpr(
                "player",
                "coalesce(next, merged_into) AS merged_into",
                "next IS NOT NULL AS moved",
            )
        )
        if not counts["moved"]:
            break
    _raise_on_invalid_aliases(pairs.where("moved"), "lead into a cycle")
    return pairs.drop("moved")


def _raise_on_invalid_aliases(invalid_aliases: DataFrame, reason: str) -> None:
    if examples := [row.player for row in invalid_aliases.take(3)]:
        raise InvalidAliases(f"some aliases {reason}, such as {examples}")


def apply_aliases(df: DataFrame, aliases: DataFrame, *columns: str) -> DataFrame:
    """Replace aliases with their canonical ids in the given columns."""
    hot = hot_keys(df, *columns)
    for column in columns:
        joined = skew_aware_lookup(
            df, aliases.withColumnRenamed("player", column), column, hot
        )
        df = joined.withColumn(column, F.coalesce("merged_into", column)).drop(
            "merged_into"
        )
    return df


def merge_aliased_records(df: DataFrame, aliases: DataFrame, keys: Keys) -> DataFrame:
    """Apply aliases and deduplicate by key, preferring rows that already had the canonical id."""
    remapped = apply_aliases(
        df.withColumn("old_id", F.col("player")), aliases, "player"
    )
    order_by = ", ".join(["old_id <> player", *df.columns])
    return first_per_key(remapped, keys, order_by).drop("old_id")
