"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. All stages except the last preserve the input columns, including any extra ones. All five
accept an empty DataFrame and tolerate nulls in `lang` and `n_chars`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.llm.decontamination import Decontaminator
from rungboard.llm.near_duplicates import NearDuplicateDetector
from rungboard.llm.quality import fit_quality_model
from rungboard.llm.queries import (
    MIN_QUALITY,
    STANDARD_MIXTURE,
    read_table,
    token_digests,
    read_training_labels,
)
from rungboard.llm.tasks import small_batches
from rungboard.sources.scratch import Scratch, materialize

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset of `docs`.

    Null text is scored as empty, long text is not truncated, and duplicate rows get the same score.
    The threshold is inclusive. If there are no labels, all documents are kept.
    """
    with small_batches(spark):
        model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return model.keep_good(docs, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents are linked when their five-word shingles are at least 80% similar. Long text is not
    truncated. Rows with no words or a null id are not clustered and are kept. Rows that share an id
    are kept or dropped together.
    """
    with small_batches(spark):
        return NearDuplicateDetector(min_percent=80, shingle_words=5).drop_duplicates(
            docs
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, or all of a short item.

    Null or empty text never matches, and long text is not truncated. Rows that share an id,
    including a null id, are kept or dropped together.
    """
    with small_batches(spark):
        return Decontaminator().drop_contaminated(
            docs, read_table(spark, sf_dir, "benchmark")
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its budget, truncating at most one document per source.

    Upsampled copies keep their id. Rows with null or empty text are dropped, and long text counts
    in full. A null source is treated as its own source. Duplicate rows each count towards the
    budget, and ties in the random ordering are broken by id.
    """
    mixed_df = STANDARD_MIXTURE.mix(docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a summary of their contents.

    Null or empty text is encoded as just the end token, and long text is not truncated. Rows are
    ordered by id, nulls first, with ties broken by a hash of the text.
    """
    with small_batches(spark):
        return token_digests(docs, out)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    Token files are written to `out`, which defaults to a new folder under `spark.checkpoint.dir`.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        stage_outputs = scratch.iterate(rows="count(*)")
        for name, stage in STAGES:
            stage_kwargs = {"out": out} if stage is write_tokens else {}
            docs, metrics = stage_outputs.advance(
                stage(spark, docs, sf_dir, **stage_kwargs)
            )
            log.info("stage %s gave %d rows", name, metrics["rows"])
        return materialize(docs)
