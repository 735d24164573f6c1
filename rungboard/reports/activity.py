"""Player activity, retention and churn reports.

Entries are first aggregated to one per player and week or month, so the work per player is
bounded by the number of calendar periods.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungboard.config import MAX_IDLE_DAYS
from rungboard.functions.dates import date_literal, is_active, month_start, week_start
from rungboard.ladder.records import get_attendance
from rungboard.operators.calendar import get_date_bounds, get_max_date
from rungboard.operators.joins import union_by_name


def last_played(
    entries: DataFrame, as_of: date | None = None, max_idle_days: int = MAX_IDLE_DAYS
) -> DataFrame:
    """Return each player's last played date, idle days and active status.

    `as_of` defaults to the latest event date.
    """
    attendance = get_attendance(entries)
    as_of = as_of or get_max_date(attendance, "event_date")
    last_date = F.max("event_date")
    return attendance.groupBy("player").agg(
        last_date.alias("last_played"),
        F.datediff(date_literal(as_of), last_date).alias("idle_days"),
        is_active(last_date, as_of, max_idle_days).alias("is_active"),
    )


def player_retention(entries: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each player's first month of play."""
    attendance = get_attendance(entries)
    last_month = month_start(date_literal(get_max_date(attendance, "event_date")))
    months = attendance.groupBy("player").agg(
        F.collect_set(month_start("event_date")).alias("months")
    )
    cohort_months = months.selectExpr(
        "array_min(months) AS cohort", "explode(months) AS month"
    )
    cohorts = (
        cohort_months.groupBy("cohort", "month")
        .count()
        .groupBy("cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "by_month"
            )
        )
    )
    offset = F.explode(
        F.sequence(F.lit(0), F.months_between(last_month, "cohort").cast("int"))
    )
    counts = cohorts.withColumn("months_since", offset).selectExpr(
        "cohort",
        "months_since",
        "by_month[cohort] AS cohort_players",
        "coalesce(by_month[add_months(cohort, months_since)], 0) AS playing",
    )
    return counts.withColumn("retention", F.expr("playing / cohort_players"))


def weekly_active_players(
    entries: DataFrame, max_idle_days: int = MAX_IDLE_DAYS
) -> DataFrame:
    """Count participating, new, active (as of Sunday) and newly lapsed players per week."""
    attendance = get_attendance(entries)
    first_week, last_week = (
        week_start(date_literal(day))
        for day in get_date_bounds(attendance, "event_date")
    )
    one_week = F.expr("INTERVAL 7 DAYS")
    player_weeks = attendance.groupBy(
        "player", week_start("event_date").alias("played_in")
    ).agg(
        week_start(F.date_add(F.max("event_date"), max_idle_days + 1)).alias(
            "lapses_in"
        )
    )
    player_window = Window.partitionBy("player").orderBy("played_in")
    player_weeks = player_weeks.select(
        "*",
        F.lag("played_in").over(player_window).isNull().alias("debut"),
        F.least(
            "lapses_in", F.lead("played_in").over(player_window) - 7, last_week
        ).alias("until"),
    )
    # Forward-fill each row until the player's next week of play, or through the week they lapse.
    filled = player_weeks.withColumn(
        "week", F.explode(F.sequence("played_in", "until", one_week))
    )
    calendar = entries.sparkSession.range(1, numPartitions=1)
    calendar = calendar.select(
        F.explode(F.sequence(first_week, last_week, one_week)).alias("week")
    )
    return (
        union_by_name(filled, calendar)
        .groupBy("week")
        .agg(
            F.expr("count_if(week = played_in) AS playing"),
            F.expr("count_if(week = played_in AND debut) AS newcomers"),
            F.expr("count_if(week < lapses_in) AS active"),
            F.expr("count_if(week = lapses_in) AS lapsed"),
        )
    )
