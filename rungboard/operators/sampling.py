"""Exact, deterministic stratified sampling.

Rows are ordered by a seeded hash of their values, so a sample is independent of input order and
file layout. `randomSplit` and `sampleBy` guarantee neither this nor exact sample sizes.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.operators.ranking import GROUP, SLICE, with_prefix_sum_by_slice

# Use several slices per shuffle partition so that hash partitioning balances the tasks.
_SLICES_PER_PARTITION = 16


def stratified_split(
    df: DataFrame, strata: str, train_fraction: float, seed: int
) -> DataFrame:
    """Add `split`: 'train' for exactly floor(train_fraction * n) rows per stratum, else 'test'."""
    return _shuffle_within_strata(df, strata, seed).select(
        *df.columns, _assign_split(train_fraction).alias("split")
    )


def stratified_folds(
    df: DataFrame, strata: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based `fold`. Within a stratum, fold sizes differ by at most 1."""
    return _shuffle_within_strata(df, strata, seed).select(
        *df.columns, _assign_fold(num_folds, seed).alias("fold")
    )


def split_with_folds(
    df: DataFrame,
    strata: str,
    train_fraction: float,
    seed: int,
    num_folds: int,
    fold_seed: int,
    distinct: bool = False,
) -> DataFrame:
    """Split like `stratified_split` and assign training rows a `fold` in the same shuffle.

    If `distinct` is set, that shuffle also deduplicates the rows before sampling.
    """
    split = _assign_split(train_fraction)
    fold = F.when(split == "train", _assign_fold(num_folds, fold_seed))
    shuffled = _shuffle_within_strata(df, strata, seed, distinct)
    return shuffled.select(*df.columns, split.alias("split"), fold.alias("fold"))


def _assign_split(train_fraction: float) -> Column:
    if not 0 <= train_fraction <= 1:
        raise ValueError(f"proportion must be between 0 and 1, not {train_fraction}")
    train_size = F.floor(F.col("group_total") * F.lit(Decimal(str(train_fraction))))
    return F.when(F.col("_place") < train_size, "train").otherwise("test")


def _assign_fold(num_folds: int, seed: int) -> Column:
    """Assign shuffled rows to folds round-robin, starting each cycle at a seeded random offset."""
    if num_folds < 2:
        raise ValueError(f"there must be at least two folds, not {num_folds}")
    return F.expr(
        f"int(pmod(_place + hash({seed}L, _place DIV {num_folds}), {num_folds}))"
    )


def _shuffle_within_strata(
    df: DataFrame, strata: str, seed: int, distinct: bool = False
) -> DataFrame:
    """Add a random zero-based index per stratum (`_place`) and the stratum size (`group_total`)."""
    # Hashes are uniform, so their leading bits give balanced slices without sampling the data.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (num_partitions * _SLICES_PER_PARTITION).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    sliced = df.withColumns(
        {GROUP: F.struct(strata), SLICE: F.shiftright(row_hash, 64 - slice_bits)}
    )
    if distinct:
        sliced = sliced.repartition(GROUP, SLICE).distinct()
    hashed = sliced.withColumn("_lot", row_hash)
    return with_prefix_sum_by_slice(hashed, "_place", F.lit(1), ["_lot", *df.columns])
