"""Join each match to the tournament entries of its two players.

Results and entries are each shuffled once, by tournament, and counted in a single aggregation. A
window within each partition then looks up both sides' entries without another shuffle. A tournament
too large for one task is instead salted (`lane`) for the aggregation, then repartitioned by player
once for each side.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungboard.operators.hot_keys import HotKeys, hot_keys, is_in_keys
from rungboard.operators.joins import union_by_name
from rungboard.operators.salting import salt_count
from rungboard.operators.sides import SIDES, hot_players
from rungboard.session import shuffle_partitions
from rungboard.sources.schemas import RESULT_COLUMNS

# Larger partitions may not fit in memory for aggregation and sorting.
ROWS_PER_TASK = 500_000


def with_entries(results: DataFrame, entries: DataFrame, *fields: str) -> DataFrame:
    """Return distinct results with `entry_a` and `entry_b`, structs of the given entry fields.

    `copies_a` and `copies_b` count the stored rows for each entry. The struct and count are null if
    a side has no entry. Tournament id matching is null-safe. Duplicate entries should be identical;
    if they differ, the minimum struct is used.
    """
    # Represent each entry as a self-match so that it falls in the window for both sides.
    player_cols = (F.col("player").alias(f"player_{side}") for side in SIDES)
    entry_rows = entries.select(
        "tournament_id", *player_cols, F.lit(True).alias("is_entry"), *fields
    )
    result_rows = results.select(RESULT_COLUMNS)
    df = union_by_name(result_rows, entry_rows)
    hot_tournaments = hot_keys(df, "tournament_id")
    num_partitions = max(
        shuffle_partitions(df.sparkSession), df.count() // ROWS_PER_TASK
    )
    row_salt = F.when(is_in_keys("tournament_id", hot_tournaments), F.hash(*df.columns))
    salt_cols = {"lane": row_salt} if hot_tournaments else {}
    # A union of co-partitioned DataFrames preserves their partitioning.
    parts = (
        union_by_name(df.limit(0), part).withColumns(salt_cols)
        for part in (result_rows, entry_rows)
    )
    df = union_by_name(
        *(
            part.repartition(num_partitions, "tournament_id", *salt_cols)
            for part in parts
        )
    )
    # Computing this flag as an aggregate blocks predicate pushdown, so both branches share a scan.
    is_large = (
        F.max(is_in_keys("tournament_id", hot_tournaments))
        .eqNullSafe(True)
        .alias("is_large")
    )
    entry = F.when(F.col("is_entry"), F.struct(*fields)).alias("entry")
    counted = df.groupBy(df.columns).agg(
        entry, F.count("is_entry").alias("copies"), is_large
    )
    counted = counted.drop("is_entry", *fields)

    matches = _salted_entry_lookup(counted.where("NOT is_large"), (), *salt_cols)
    if not hot_tournaments:
        return matches
    hot_player_ids = hot_players(
        results.where(is_in_keys("tournament_id", hot_tournaments))
    )
    return matches.union(
        _salted_entry_lookup(counted.where("is_large"), hot_player_ids)
    )


def _salted_entry_lookup(
    df: DataFrame, hot: HotKeys, *partition_cols: str
) -> DataFrame:
    """Look up entries, salting `hot` players (e.g. the bye) and replicating their entries."""
    num_salts = salt_count(df.sparkSession)
    is_entry = F.isnotnull("entry")
    row_salt = F.pmod(F.hash(*RESULT_COLUMNS), F.lit(num_salts))
    if hot:
        all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
        hot_entry_salts = F.when(is_entry & is_in_keys("player_a", hot), all_salts)
        df = df.withColumn(
            "salt", F.explode(hot_entry_salts.otherwise(F.array(row_salt)))
        )
    for side in SIDES:
        player_col = f"player_{side}"
        salt_cols = [F.when(is_in_keys(player_col, hot), F.col("salt"))] if hot else []
        window = Window.partitionBy(
            "tournament_id", *partition_cols, player_col, *salt_cols
        )
        aggs = F.min("entry"), F.sum(F.when(is_entry, F.col("copies")))
        output_cols = f"entry_{side}", f"copies_{side}"
        df = df.withColumns(
            {name: agg.over(window) for name, agg in zip(output_cols, aggs)}
        )
    return df.where(~is_entry).drop("entry", "copies", "is_large", "salt", "lane")
