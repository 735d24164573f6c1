"""A keyed table whose upsert cost is proportional to the number of changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.dedupe import latest_with_ties
from rungboard.sources.store import TableStore, Written

_REVISION = "_revision"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append a revision, and reads return each key's latest rows.

    Once there are `max_revisions` revisions, the next upsert compacts them into one.
    """

    name: str
    key: tuple[str, ...]
    max_revisions: int = 8

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest rows for each key."""
        return self._current(store, store.written(self.name)).drop(_REVISION)

    def upsert(self, store: TableStore, updates: DataFrame) -> dict:
        """Stage `updates` to replace all rows with matching keys and return the commit arguments."""
        revision = F.lit(store.commit_no + 1).cast("long")
        staged = store.stage(self.name, updates.withColumn(_REVISION, revision))
        if (
            self.name not in store
            or len(store.written(self.name).paths) < self.max_revisions
        ):
            return {"append": {self.name: staged}}
        compacted = self._current(store, store.written(self.name).plus(staged))
        return {"replace": {self.name: compacted}}

    def _current(self, store: TableStore, revisions: Written) -> DataFrame:
        df = store.scan(revisions)
        return (
            latest_with_ties(df, self.key, _REVISION)
            if len(revisions.paths) > 1
            else df
        )
