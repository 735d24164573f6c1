"""Pair each document with the next in id order, e.g. consecutive revisions of a page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungboard.functions.evaluation import interval_index_sql
from rungboard.llm.tasks import select_id_and_text
from rungboard.session import shuffle_partitions


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, wrapping around from the last id to the first.

    Rows are range-partitioned evenly, using existing ids as boundaries. Rows with a partition's
    minimum id are replicated to the end of the previous partition (`visitor = 1`), so `lead` works
    across boundaries. Null ids sort first and ties are ordered by text. Null text is treated as
    empty.
    """
    texts = select_id_and_text(documents).withColumn(
        "order", F.coalesce("doc_id", F.lit(-(2**63)))
    )
    n_partitions = shuffle_partitions(texts.sparkSession)
    quantiles = texts.approxQuantile(
        "order", [i / n_partitions for i in range(n_partitions)], 0.1 / n_partitions
    )
    approx_partition = F.expr(interval_index_sql("double(`order`)", quantiles)).alias(
        "slice"
    )
    min_ids = texts.groupBy(approx_partition).agg(F.min("order"))
    lower_bounds = sorted(min_id for _, min_id in min_ids.collect())
    n_partitions = max(len(lower_bounds), 1)
    bucketed = texts.withColumn(
        "home", F.expr(interval_index_sql("`order`", lower_bounds))
    )
    replica_flags = F.when(F.col("order").isin(lower_bounds), F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    replicated = bucketed.withColumn("visitor", F.explode(replica_flags))
    replicated = replicated.withColumn(
        "slice", F.expr(f"pmod(home - visitor, {n_partitions})")
    )
    window = Window.partitionBy("slice").orderBy("visitor", "order", "text")
    replicated = replicated.repartitionById(n_partitions, "slice")
    paired = replicated.withColumn("next_text", F.lead("text").over(window))
    return paired.where("visitor = 0").select("doc_id", "text", "next_text")
