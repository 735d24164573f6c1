"""Category proportions within groups, with missing combinations filled with zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.operators.joins import lookup
from rungboard.sources.scratch import materialize


def complete_grid(groups: DataFrame, categories: DataFrame) -> DataFrame:
    """Cross join `groups` with the distinct rows of `categories`, including null.

    A zero-filled report requires the full cross product. The groups are salted and the categories
    are replicated for every salt value, so neither side has to fit in a single task.
    """
    n_salts = 4 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = groups.withColumn("_lane", F.pmod(F.hash(*groups.columns), F.lit(n_salts)))
    replicated = categories.distinct().withColumn(
        "_lane", F.expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    return salted.join(replicated, "_lane").drop("_lane")


def share_within_group(rows: DataFrame, group_col: str, category_col: str) -> DataFrame:
    """Return the row count `n` for every group and category, and `pct`, its share of the group."""
    counts = materialize(
        rows.groupBy(group_col, category_col).agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy(group_col).agg(F.sum("n").alias("total"))
    grid = lookup(
        complete_grid(totals, counts.select(category_col)),
        counts,
        [group_col, category_col],
    )
    n = F.coalesce("n", F.lit(0))
    return grid.select(
        group_col, category_col, n.alias("n"), (n / F.col("total")).alias("pct")
    )
