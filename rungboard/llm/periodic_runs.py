"""Detect tandem repeats (consecutive repetitions), common in generated text and broken pages.

Each text streams through a `TandemRepeatFinder` in the task that reads it, so there is no shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.llm.batches import split_text_batches
from rungboard.llm.squares import (
    GUARANTEED_DETECTION_REPEATS,
    PeriodicRun,
    TandemRepeatFinder,
)
from rungboard.llm.tasks import Batches, select_id_and_text, map_batches

_RUNS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(
            pa.struct([(field, pa.int64()) for field in PeriodicRun._fields])
        ),
        "n_dropped": pa.int64(),
        "collapsed": pa.string(),
    }
)


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Finds maximal periodic runs of words, each reported with its smallest period.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly.

    Attributes:
        min_words: Minimum number of words in a run.
        min_repeats: Minimum number of full periods in a run.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < GUARANTEED_DETECTION_REPEATS:
            raise ValueError(
                f"min_repeats must be at least {GUARANTEED_DETECTION_REPEATS}"
            )

    def find(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `runs`, `n_dropped`, `collapsed` and `strongest` per row.

        `runs` lists `start`, `length` and `period`, sorted by start and then period. Runs may
        overlap or nest. `collapsed` drops the words after each run's first period and joins the
        rest with single spaces. `strongest` is the run with the highest length-to-period ratio,
        with ties going to the first listed.

        A null or empty text has no runs, a null `strongest` and an empty `collapsed`. There is no
        limit on text or period length. Duplicate rows and null ids are preserved, other columns
        are ignored regardless of name, and empty input returns no rows.
        """
        results = map_batches(select_id_and_text(documents), self._search, _RUNS_SCHEMA)
        return results.withColumn("strongest", _select_strongest_run(F.col("runs")))

    def _search(self, batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            summaries = map(
                self._describe, batch["text"].cast(pa.large_binary()).to_pylist()
            )
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*summaries))], _RUNS_SCHEMA
            )

    def _describe(self, text: bytes) -> tuple:
        words = text.split()
        finder = TandemRepeatFinder(self.min_words, self.min_repeats)
        finder.extend(words)
        runs = finder.runs()
        collapsed = _remove_repeats(words, runs)
        return len(words), runs, len(words) - len(collapsed), b" ".join(collapsed)


def _remove_repeats(words: list[bytes], runs: list[PeriodicRun]) -> list[bytes]:
    collapsed, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[cursor:start]
        cursor = max(cursor, end)
    return collapsed + words[cursor:]


def _select_strongest_run(runs: Column) -> Column:
    def select_stronger(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_stronger)
