"""Streaming tables whose results do not depend on arrival order or micro-batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rungboard.config import (
    FINAL_STATUS,
    MAX_IDLE_DAYS,
    PENDING_STATUS,
    DEFAULT_ELIGIBILITY,
    Eligibility,
)
from rungboard.functions.rating import outcome_counts
from rungboard.ladder.cleaning import clean_matches
from rungboard.ladder.records import get_attendance
from rungboard.operators.joins import present_in
from rungboard.operators.sides import filter_contested, unpivot_sides
from rungboard.sources.schemas import ENTRY_KEY, RESULT_COLUMNS
from rungboard.sources.scratch import Scratch
from rungboard.sources.store import TableStore
from rungboard.streaming.inbox import Inbox
from rungboard.streaming.keyed_table import KeyedTable

PLAYER_REGISTRY = KeyedTable("player_registry", ("player",))
REPORT_DELAYS = KeyedTable("report_delays", ("tournament_id",))
ACTIVITY_SESSIONS = KeyedTable("activity_spells", ("player",))


def _start_upsert_stream(
    inbox: Inbox, aggregates: DataFrame, table: KeyedTable, out: TableStore
) -> StreamingQuery:
    """Start a query that upserts the updated groups of a streaming aggregation into `table`."""
    return inbox.feed(aggregates, out, partial(table.upsert, out), "update")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. In a stream, `current_timestamp` is the micro-batch timestamp, which
    stays the same when the batch is replayed.
    """
    timestamped = df.withColumn("_batch_time", F.current_timestamp())
    distinct_rows = timestamped.groupBy(df.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return distinct_rows.where("_new").drop("_new")


def start_player_registry(
    inbox: Inbox, out: TableStore, eligibility: Eligibility = DEFAULT_ELIGIBILITY
) -> StreamingQuery:
    """Maintain `PLAYER_REGISTRY`: first and latest name, first export and last event per player."""
    sides = unpivot_sides(
        clean_matches(inbox.read(out.spark, "raw_matches"), eligibility)
    )
    sort_key = F.struct("export_date", "row_seq", "side")
    registry = sides.groupBy("player").agg(
        F.min_by("name", sort_key).alias("name"),
        F.max_by("name", F.when(F.isnotnull("name"), sort_key)).alias("latest_name"),
        F.min("export_date").alias("first_export"),
        F.max("event_date").alias("last_played"),
    )
    return _start_upsert_stream(inbox, registry, PLAYER_REGISTRY, out)


def start_faction_counts(
    inbox: Inbox, out: TableStore, eligibility: Eligibility = DEFAULT_ELIGIBILITY
) -> StreamingQuery:
    """Maintain `faction_counts`: sides, wins and draws by event week and faction.

    Re-sent matches are deduplicated. The table has only one row per week and faction, so each
    micro-batch overwrites it in full.
    """
    cleaned_matches = clean_matches(inbox.read(out.spark, "raw_matches"), eligibility)
    matches = filter_contested(cleaned_matches).select(
        "week", *RESULT_COLUMNS, "faction_a", "faction_b"
    )
    group_cols = ["week", "faction"]
    count_cols = ["sides", "wins", "draws"]

    def build_changes(batch: DataFrame) -> dict:
        sides = unpivot_sides(batch).groupBy(group_cols)
        counts = sides.agg(F.count("*").alias("sides"), *outcome_counts()).select(
            *group_cols, *count_cols
        )
        if "faction_counts" in out:
            sums = (F.sum(name).alias(name) for name in count_cols)
            counts = (
                out.read("faction_counts")
                .unionByName(counts)
                .groupBy(group_cols)
                .agg(*sums)
            )
        return {"replace": {"faction_counts": counts}}

    return inbox.feed(deduplicate_stream(matches), out, build_changes, "update")


def start_report_delays(inbox: Inbox, out: TableStore) -> StreamingQuery:
    """Maintain `REPORT_DELAYS`: days from each tournament's first pending report to its final one."""
    status = F.col("status")
    export_date = F.col("export_date")
    matches = inbox.read(out.spark, "raw_matches").where("tournament_id IS NOT NULL")
    # Keep every final report date, because an earlier pending report may still arrive.
    tournaments = (
        matches.where(status.isin(PENDING_STATUS, FINAL_STATUS))
        .groupBy("tournament_id")
        .agg(
            F.min(F.when(status == PENDING_STATUS, export_date)).alias("pending_on"),
            F.collect_set(F.when(status == FINAL_STATUS, export_date)).alias(
                "final_days"
            ),
        )
    )
    delays = tournaments.where("pending_on IS NOT NULL").selectExpr(
        "tournament_id",
        "pending_on",
        "array_min(filter(final_days, day -> day >= pending_on)) AS reported_on",
    )
    delays = delays.withColumn("delay_days", F.datediff("reported_on", "pending_on"))
    return _start_upsert_stream(inbox, delays, REPORT_DELAYS, out)


def start_activity_spells(
    inbox: Inbox, out: TableStore, max_idle_days: int = MAX_IDLE_DAYS
) -> StreamingQuery:
    """Maintain `ACTIVITY_SESSIONS`: each player's continuous active periods, derived from entries.

    A session window would not emit open sessions and could not reopen one for a late entry. Each
    micro-batch's event dates are instead merged with the stored sessions of the affected players.
    """
    entries = get_attendance(inbox.read(out.spark, "entries")).select(
        *ENTRY_KEY, "event_date"
    )

    def build_changes(batch: DataFrame) -> dict:
        daily_counts = batch.groupBy("player", "event_date").count()
        session_exprs = (
            "event_date AS first_played",
            "event_date AS last_played",
            "count AS tournaments",
        )
        with Scratch(out.spark) as scratch:
            sessions = scratch.keep(daily_counts.selectExpr("player", *session_exprs))
            if ACTIVITY_SESSIONS.name in out:
                sessions = sessions.unionByName(
                    present_in(ACTIVITY_SESSIONS.read(out), sessions, "player")
                )
            return ACTIVITY_SESSIONS.upsert(out, merge_spells(sessions, max_idle_days))

    return inbox.feed(deduplicate_stream(entries), out, build_changes, "update")


def merge_spells(sessions: DataFrame, max_idle_days: int) -> DataFrame:
    """Merge each player's sessions that overlap or are at most `max_idle_days` apart.

    At most two sessions per player start on any day, so the date range bounds each window partition.
    """
    player_window = Window.partitionBy("player").orderBy("first_played", "last_played")
    previous_max_end = F.max("last_played").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_break", F.datediff("first_played", previous_max_end) > max_idle_days
        )
        .withColumn("spell", F.count_if("after_break").over(player_window))
        .groupBy("player", "spell")
        .agg(
            F.min("first_played").alias("first_played"),
            F.max("last_played").alias("last_played"),
            F.sum("tournaments").alias("tournaments"),
        )
        .drop("spell")
    )
