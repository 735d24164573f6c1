"""Week-by-week replay of the match history.

Each week depends non-linearly on all ratings from the previous week, so the replay cannot be
expressed as a window or grouped function. Weeks run sequentially, one distributed job each. Every
weekly snapshot is written out, which truncates lineage, forms the rating history, and lets an
interrupted replay resume. Snapshots are bucketed and sorted by player, so each week shuffles only
its own matches.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rungboard.config import RatingRule
from rungboard.functions.dates import shift_weeks
from rungboard.ladder.rating import PeriodRater, count_pairings
from rungboard.operators.hot_keys import HotKeys, hot_keys_by_piece
from rungboard.operators.joins import lookup
from rungboard.operators.sides import SIDES, distinct_players
from rungboard.session import shuffle_partitions
from rungboard.sources import files
from rungboard.sources.buckets import BucketLayout
from rungboard.sources.schemas import SCHEMAS
from rungboard.sources.scratch import Scratch
from rungboard.sources.store import TableStore, Written

log = logging.getLogger(__name__)

# The bucket count scales with total pairings until all cores are in use, and beyond that only with
# the largest week's pairings, because each bucket adds several tasks to every week.
PAIRINGS_PER_BUCKET = 500_000

# Limit file size for read parallelism: a week in a single file would be read by a single task.
PAIRINGS_PER_FILE = 100_000


@dataclass(frozen=True)
class ReplayResult:
    """The final snapshot of a completed replay, and all snapshot folders in date order."""

    closing: DataFrame
    folders: tuple[str, ...]

    @property
    def history(self) -> Written:
        """The snapshots as a `ratings` table, ready to be committed."""
        return Written(SCHEMAS["ratings"], self.folders)


def replay_ladder(
    matches: DataFrame, store: TableStore, rule: RatingRule, by: Sequence[str] = ()
) -> ReplayResult:
    """Rate dated matches week by week, starting every player at the initial rating with no games.

    The `by` columns partition the matches into separate ladders, all computed in the same jobs.
    """

    def build_initial_snapshot(players: DataFrame) -> DataFrame:
        return players.withColumns(
            {"rating": F.lit(float(rule.initial)), "games": F.expr("0L")}
        )

    # Encode ladder and player as a composite key, so snapshots can be bucketed on a single column.
    player_columns = [f"player_{side}" for side in SIDES if by]
    composite_keys = {
        name: F.to_json(F.struct(*by, F.col(name).alias("player")))
        for name in player_columns
    }
    pairings = count_pairings(matches.withColumns(composite_keys), "week")
    replay = stage_weekly_snapshots(
        pairings,
        build_initial_snapshot,
        PeriodRater(rule).advance,
        store,
        (rule, tuple(by)),
    )
    if not by:
        return replay
    parsed_key = F.from_json("player", distinct_players(matches, *by).schema)
    closing = replay.closing.withColumn("seat", parsed_key).select(
        "seat.*", "rating", "games"
    )
    return replace(replay, closing=closing)


def stage_weekly_snapshots(
    matches: DataFrame,
    seed: Callable[[DataFrame], DataFrame],
    step: Callable[[DataFrame, DataFrame, HotKeys], DataFrame],
    store: TableStore,
    settings: object,
) -> ReplayResult:
    """Stage one snapshot per week of play in the store's `ratings` folder, without committing.

    `seed(players)` builds the initial snapshot, dated one week before the first week of play, and
    `step(weekly_matches, snapshot, hot_keys)` builds each subsequent one. Snapshots completed by a
    previous attempt are reused if it had the same matches and `repr(settings)`.
    """
    spark = matches.sparkSession
    buckets = BucketLayout(matches.sparkSession, "player")
    with Scratch(buckets.spark) as scratch:
        writer = matches.write.partitionBy("week")
        writer.option("maxRecordsPerFile", PAIRINGS_PER_FILE).parquet(
            f"{scratch.path}/weeks"
        )
        pairings = buckets.spark.read.schema(matches.schema).parquet(
            f"{scratch.path}/weeks"
        )
        weeks = _describe_weeks(pairings)
        week_sizes = [week.pairings for week in weeks] or [0]
        buckets.fit(
            max(week_sizes) / PAIRINGS_PER_BUCKET, sum(week_sizes) / PAIRINGS_PER_BUCKET
        )

        fingerprint = repr((settings, [tuple(week) for week in weeks]))
        path_prefix = store.run_folder(
            "ratings", hashlib.sha256(fingerprint.encode()).hexdigest()[:20]
        )
        # Reuse a previous attempt's bucket count, as it may have run with a different core count.
        for marker in files.glob(spark, f"{path_prefix}-*/version=*/_SUCCESS")[:1]:
            buckets.count = int(marker.split("/")[-3].split("-")[1])
        path_prefix = f"{path_prefix}-{buckets.count}"
        completed = {
            marker.split("/")[-2]: marker.removesuffix("/_SUCCESS")
            for marker in files.glob(spark, f"{path_prefix}-*/version=*/_SUCCESS")
        }
        run_folder = f"{path_prefix}-{uuid4().hex}"
        folders = []
        players, hot_keys = _find_players_and_hot_keys(
            pairings, sum(week_sizes) / len(week_sizes), scratch
        )
        snapshot = seed(players.repartition(buckets.count, "player"))
        schema = snapshot.schema.toNullable()
        for version in [first.before for first in weeks[:1]] + [
            week.week for week in weeks
        ]:
            if folder := completed.get(f"version={version}"):
                snapshot = buckets.read(folder, schema)
            else:
                folder = f"{run_folder}/version={version}"
                if folders:
                    snapshot = step(
                        pairings.where(f"week = DATE '{version}'"), snapshot, hot_keys
                    )
                snapshot = _write_snapshot(snapshot, folder, buckets)
            folders.append(folder)
            log.info(
                "version %s is written (%d of %d)",
                version,
                len(folders),
                len(weeks) + 1,
            )
    return ReplayResult(
        spark.read.schema(schema).parquet(*folders[-1:]), tuple(folders)
    )


def _describe_weeks(pairings: DataFrame) -> list[Row]:
    """Return each `week` in order, with its prior week (`before`), `pairings` count and `digest`."""
    # Sum the 32-bit halves of each hash as longs; full hashes would need slower decimal arithmetic.
    digest = F.expr("array(sum(shiftright(lot, 32)), sum(lot % 4294967296)) AS digest")
    hashed = pairings.select("week", F.xxhash64(*pairings.columns).alias("lot"))
    weeks = hashed.groupBy("week").agg(F.count("*").alias("pairings"), digest)
    date_columns = {
        "week": F.col("week").cast("string"),
        "before": shift_weeks("week", -1).cast("string"),
    }
    return sorted(weeks.withColumns(date_columns).collect())


def _find_players_and_hot_keys(
    pairings: DataFrame, avg_week_size: float, scratch: Scratch
) -> tuple[DataFrame, HotKeys]:
    """Return all players and the hot keys. Only players with high totals are counted per week."""
    appearances = pairings.selectExpr(
        "week", "explode(array(player_a, player_b)) AS player"
    )
    totals = scratch.keep(appearances.groupBy("player").count())
    # Small enough to broadcast: there are fewer than 2 * weeks * buckets candidates.
    candidates = totals.where(
        F.col("count") > avg_week_size / shuffle_partitions(pairings.sparkSession)
    )
    candidate_rows = lookup(appearances, F.broadcast(candidates), "player", "left_semi")
    return totals.select("player"), hot_keys_by_piece(
        candidate_rows, "week", avg_week_size, "player"
    )


def _write_snapshot(
    snapshot: DataFrame, folder: str, buckets: BucketLayout
) -> DataFrame:
    numbered = snapshot.selectExpr("*", "monotonically_increasing_id() AS row_seq")
    return buckets.write(numbered, folder).drop("row_seq")
