"""Queries that run the operators on a folder's `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.llm.decontamination import Decontaminator
from rungboard.llm.fingerprints import BottomKSketcher
from rungboard.llm.language_model import train_and_score
from rungboard.llm.licenses import scan_licenses
from rungboard.llm.manifest import Manifest
from rungboard.llm.mixing import Mixture, cyclic_weights
from rungboard.llm.near_duplicates import NearDuplicateDetector
from rungboard.llm.periodic_runs import PeriodicRunDetector
from rungboard.llm.quality import fit_quality_model
from rungboard.llm.spelling import TiktokenEncoder
from rungboard.llm.subwords import SubwordEncoder
from rungboard.llm.token_files import read_token_files, write_token_files
from rungboard.llm.toxicity import fit_toxicity_model
from rungboard.llm.word_counts import count_words, unigram_scores
from rungboard.operators.joins import lookup
from rungboard.sources.scratch import new_scratch_path

END_ID = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# Same size as the corpus, with source weights cycling through 1, 2, 3 and at most three epochs.
STANDARD_MIXTURE = Mixture(cyclic_weights((1, 2, 3)), total_share=1.0, max_epochs=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_hash_bucket(n_buckets: int) -> Column:
    """Assign folds deterministically: the CRC-32 of `doc_id` as a string, modulo `n_buckets`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the classifier training labels, holding out one fifth for evaluation."""
    return read_table(spark, folder, "labels").where(id_hash_bucket(5) != 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under the attention model and a unigram baseline.

    Both are trained on six sevenths of the documents. The rest are flagged as `held_out`.
    """
    documents = read_table(spark, folder, "documents")
    held_out = id_hash_bucket(7) == 2
    _, scores = train_and_score(documents, ~held_out, TiktokenEncoder())
    scores = scores.groupBy("doc_id").agg(F.avg("score").alias("score"))
    baseline = unigram_scores(documents, count_words(documents.where(~held_out)))
    joined = lookup(baseline, scores, "doc_id")
    return joined.select("doc_id", held_out.alias("held_out"), *joined.columns[1:])


def token_digests(documents: DataFrame, out: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    `out` defaults to a new directory under `spark.checkpoint.dir`, whose path is logged.
    """
    spark = documents.sparkSession
    out = out or new_scratch_path(spark)
    write_token_files(documents, out, SubwordEncoder(), END_ID)
    stored = read_token_files(spark, out)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all documents to token files and return a summary of each stored document."""
    return token_digests(read_table(spark, folder, "documents"), out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity_model(documents, read_training_labels(spark, folder))
    return _classify_documents(documents, model.score("text"), MIN_TOXICITY)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(documents, read_training_labels(spark, folder))
    return _classify_documents(documents, model.score("text"), MIN_QUALITY)


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    held_out = (id_hash_bucket(5) == 0).alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def fingerprint_digests(
    texts: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Estimate the similarity of each `text` to `edited` and `next_text` from their sketches."""

    def format_as_hex(sketch_col: str) -> Column:
        return F.array_join(F.transform(sketch_col, lambda value: F.hex(value)), " ")

    sketches = texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketcher.sketch("text").alias("own"),
        sketcher.sketch("edited").alias("edited"),
        sketcher.sketch("next_text").alias("following"),
    )
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        format_as_hex("own").alias("fingerprint"),
        format_as_hex("edited").alias("edited_fingerprint"),
        sketcher.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        sketcher.resemblance(F.col("own"), F.col("following")).alias("near_next"),
        sketcher.containment(F.col("own"), F.col("edited")).alias(
            "contained_in_edited"
        ),
        sketcher.distinct_count(F.col("own")).alias("n_shingles"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mixture takes from each document."""
    return STANDARD_MIXTURE.plan(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at an 85% similarity threshold and flag the one to keep per cluster."""
    return NearDuplicateDetector(min_percent=85).groups(
        read_table(spark, folder, "documents")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item and identify the match."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(documents, benchmark)


def run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of all runs and the collapsed text."""
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return (
        PeriodicRunDetector()
        .find(documents)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length DIV strongest.period AS exponent_milli",
            f"sha2(concat_ws('', {run_lines_sql}), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
            "n_words",
            "n_dropped",
        )
    )


def proof_digests(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify each document against the manifest and replace its proof with a SHA-256 digest."""
    siblings_sql = "concat_ws('', transform(proof, step -> step.left || step.right))"
    results = manifest.verify(documents).withColumn(
        "proof", F.expr(f"sha2({siblings_sql}, 256)")
    )
    return results.withColumnRenamed("proof", "proof_sha256")
