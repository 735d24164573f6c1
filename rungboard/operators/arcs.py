"""The arcs of a graph, laid out once so that the passes of an iteration need not shuffle them."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.hot_keys import hot_keys, is_in_keys
from rungboard.sources.buckets import BucketLayout
from rungboard.sources.scratch import Scratch

# Fewer arcs are not worth a task, and more might not be sorted in memory.
MIN_ARCS_PER_BUCKET = 200_000
MAX_ARCS_PER_BUCKET = 2_000_000


class BucketedArcs:
    """Rows that lead from a `player`, who is never null, bucketed and sorted by that column.

    The arcs of hubs are kept out of the buckets, and stay spread over the tasks.

    Args:
        arcs: They are read several times, so they should come from a written table.

    Attributes:
        buckets: Their layout. A table of players that is written in it joins them with no shuffle.
        hubs: The players who have too many arcs for one task.
    """

    def __init__(self, arcs: DataFrame, scratch: Scratch):
        self.buckets = BucketLayout(arcs.sparkSession, "player")
        size = arcs.count()
        self.buckets.fit(size / MAX_ARCS_PER_BUCKET, size / MIN_ARCS_PER_BUCKET)
        self.hubs = hot_keys(arcs, "player") if self.buckets.count > 1 else []
        self._is_hub = is_in_keys("player", self.hubs)
        if self.hubs:
            self._of_hubs, arcs = scratch.keep(arcs.where(self._is_hub)), arcs.where(
                ~self._is_hub
            )
        dealt = arcs.repartition(self.buckets.count, "player")
        self._bucketed = self.buckets.write(dealt, f"{scratch.path}/{uuid4().hex}")

    def leaving(self, players: DataFrame) -> DataFrame:
        """The arcs of some distinct players, with their columns, in the session of the buckets."""
        found = self._bucketed.join(players, "player")
        if not self.hubs:
            return found
        return found.union(
            self._of_hubs.join(F.broadcast(players.where(self._is_hub)), "player")
        )
