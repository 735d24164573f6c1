"""Jobs that prepare labelled training data for the outcome models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rungboard.learning.features import (
    TRAINING_COLUMNS,
    lookup_conflicts,
    traced_match_features,
    traced_training_rows,
)
from rungboard.operators.joins import union_by_name, require_no_violations
from rungboard.operators.sampling import split_with_folds
from rungboard.sources.scratch import job_scratch
from rungboard.sources.store import TableStore
from rungboard.sources.tables import Tables


@dataclass(frozen=True)
class SplitConfig:
    """Train/test split and fold settings. The split is deterministic for a given input and config."""

    train_proportion: float = 0.75
    folds: int = 5
    split_seed: int = 2024
    fold_seed: int = 2025


DEFAULT_SPLIT = SplitConfig()


def run_match_features(state: Tables, out: TableStore, strict: bool = False) -> None:
    """Overwrite `match_features` and `lookup_conflicts` (lookups that matched multiple rows).

    With `strict`, any conflict fails the job before it commits.
    """
    _publish_with_conflicts(state, out, "match_features", traced_match_features, strict)


def run_training_rows(state: Tables, out: TableStore, strict: bool = False) -> None:
    """Overwrite `training_rows` and `lookup_conflicts`; see `run_match_features` for conflicts."""
    _publish_with_conflicts(state, out, "training_rows", traced_training_rows, strict)


def _publish_with_conflicts(
    state: Tables,
    out: TableStore,
    name: str,
    build_features: Callable[..., DataFrame],
    strict: bool,
) -> None:
    """Write a feature table once, with a `conflicts` column read only by the conflict report."""
    with job_scratch(state.spark) as scratch:
        features = build_features(
            state.results, state.entries, state.ratings, state.stores
        )
        if strict:
            features = scratch.keep(features)
            require_no_violations(lookup_conflicts(features))
        staged = out.stage(name, features)
    conflicts = lookup_conflicts(out.scan(staged))
    out.commit(
        replace={name: staged.without("conflicts"), "lookup_conflicts": conflicts}
    )


def run_split(store: TableStore, config: SplitConfig = DEFAULT_SPLIT) -> None:
    """Split distinct `training_rows` into `train` (with folds) and `test`, stratified by outcome."""
    split_args = (
        config.train_proportion,
        config.split_seed,
        config.folds,
        config.fold_seed,
    )
    split_df = split_with_folds(
        store.read("training_rows"), "target", *split_args, distinct=True
    )
    train, test = store.stage_parts("split_rows", split_df, "split", ["train", "test"])
    store.commit(replace={"train": train, "test": test.without("fold")})


def read_split(store: TableStore) -> DataFrame:
    """Return the union of the saved train and test sets; `fold` is null for test rows."""
    df = union_by_name(store.read("train"), store.read("test"))
    return df.select(*TRAINING_COLUMNS, "split", "fold")
