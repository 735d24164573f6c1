"""Churn model that predicts which players are about to become inactive (lapse)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import MAX_IDLE_DAYS
from rungboard.functions.dates import date_literal
from rungboard.ladder.records import get_attendance
from rungboard.learning.classifier import Classifier
from rungboard.operators.calendar import get_max_date
from rungboard.sources.schemas import ENTRY_KEY

LAPSE_MODEL = Classifier(
    "lapsed",
    (False, True),
    {
        f"log_{column}": f"log1p({column})"
        for column in ("tournaments", "recent_tournaments", "idle_days", "days_known")
    },
)


def attendance_as_of(entries: DataFrame, days_back: int = 0) -> DataFrame:
    """Aggregate each player's attendance as of `days_back` days before the latest event date.

    The `lapsed` label is true if the player has no entry after that cutoff. No other column uses
    data from after the cutoff.
    """
    attendance = get_attendance(entries).select(*ENTRY_KEY, "event_date")
    max_date: date | None = get_max_date(attendance, "event_date")
    age_days = F.datediff(
        date_literal(max_date and max_date - timedelta(days_back)), "event_date"
    )
    by_player = attendance.distinct().withColumn("age", age_days).groupBy("player")
    return by_player.agg(
        F.expr("count_if(age >= 0) AS tournaments"),
        F.count_if(F.col("age").between(0, MAX_IDLE_DAYS)).alias("recent_tournaments"),
        F.expr("min(IF(age >= 0, age, NULL)) AS idle_days"),
        F.max("age").alias("days_known"),
        F.expr("min(age) >= 0 AS lapsed"),
    ).where("tournaments > 0")


def build_lapse_examples(entries: DataFrame) -> DataFrame:
    """Build training examples at the latest cutoff for which the `lapsed` label is known."""
    return attendance_as_of(entries, MAX_IDLE_DAYS + 1)
