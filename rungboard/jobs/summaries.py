"""Pre-aggregated summaries that let dashboards avoid scanning the full history."""

from pyspark.sql import DataFrame

from rungboard.reports.estimates import rolling_distinct_players, weekly_store_sketches
from rungboard.sources.store import TableStore


def update_rolling_players(
    new_entries: DataFrame, summary_store: TableStore
) -> DataFrame:
    """Append sketches of new entries to `weekly_players` and estimate rolling distinct players.

    Only the saved sketches are read. They merge by set union, so duplicate entries do not affect
    the estimates.
    """
    summary_store.commit(append={"weekly_players": weekly_store_sketches(new_entries)})
    return rolling_distinct_players(summary_store.read("weekly_players"))
