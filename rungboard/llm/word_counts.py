"""A word unigram model with add-one smoothing: the baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
words is shipped to the tasks and scored map-side. The remaining words are grouped within each batch
and joined with the vocabulary, so a hot word is never used as a join key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.llm.batches import Ragged, lengths_to_offsets, split_text_batches
from rungboard.llm.tasks import Batches, select_id_and_text, map_batches
from rungboard.llm.words import dictionary_encode_words
from rungboard.sources.scratch import materialize

GROUPING_BATCH_BYTES = 1 << 24
MAX_COMMON_BYTES = 32
# End-of-text token. It cannot collide with a word, because words are never empty.
END_TOKEN = ""

_COUNT_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})
# Each row holds either a rare word's posting list or one document's totals over common words.
_POSTINGS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "n_common": pa.int64(),
        "common_logs": pa.float64(),
    }
)


def count_words(documents: DataFrame) -> DataFrame:
    """Return `word` and `count` for each whitespace-delimited word and for `END_TOKEN`."""
    counts = map_batches(documents.select("text"), _count_tokens, _COUNT_SCHEMA)
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(
    documents: DataFrame, counts: DataFrame, max_common: int = 1 << 20
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and `base_score` for each distinct `doc_id`.

    A text's tokens are its whitespace-delimited words plus one `END_TOKEN`, so a null or empty text
    has one token. The score sums `log10((count + 1) / (train_tokens + distinct tokens + 1))` over
    the tokens, using `counts` from `count_words`. Rows that share an id, including null, are
    averaged, so duplicate rows do not change the score.

    Args:
        max_common: Upper bound on the number of common words. A word is common if it accounts for
            more than `1 / max_common` of all tokens.
    """
    counts = materialize(counts)
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    is_common = f"count > {train_tokens // max_common} AND octet_length(word) <= {MAX_COMMON_BYTES}"
    score_common = partial(_build_postings, counts.where(is_common).toArrow())
    postings = map_batches(
        select_id_and_text(documents), score_common, _POSTINGS_SCHEMA
    )
    terms = postings.join(counts, "word", "left").selectExpr(
        "n_tokens",
        "coalesce(n_common, int(count IS NOT NULL)) AS known",
        "coalesce(common_logs, log10(count + 1), 0) AS logs",
        "explode(doc_ids) AS doc_id",
    )
    return terms.groupBy("doc_id").agg(
        F.expr("sum(n_tokens) DIV count(n_tokens) AS n_tokens"),
        F.expr("sum(known) DIV count(n_tokens) AS n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.expr(
            f"""(sum(logs) - sum(n_tokens) * log10({train_tokens + vocab_size + 1})) / count(n_tokens)
                AS base_score"""
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Encode texts with `dictionary_encode_words` and append `END_TOKEN` to each."""
    vocab, codes = dictionary_encode_words(texts)
    return pa.concat_arrays([vocab, pa.array([END_TOKEN])]), codes.followed_by(
        len(vocab)
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, GROUPING_BATCH_BYTES):
        vocab, codes = _tokenize(batch["text"])
        yield pa.record_batch([vocab, np.bincount(codes.values)], _COUNT_SCHEMA)


def _build_postings(common: pa.Table, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, GROUPING_BATCH_BYTES):
        vocab, codes = _tokenize(batch["text"])
        common_counts = (
            common["count"]
            .take(pc.index_in(vocab, common["word"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_codes = codes.where((common_counts == 0)[codes.values])
        common_logs = codes.with_values(
            np.log10(common_counts + 1)[codes.values]
        ).sums()
        offsets = np.arange(len(codes) + 1, dtype=np.int32)
        # Synthetic join keys distribute the totals evenly and never match, as words have no spaces.
        keys = [f" {i}" for i in offsets[1:]]
        doc_ids = pa.ListArray.from_arrays(offsets, batch["doc_id"])
        totals = codes.lengths, codes.lengths - rare_codes.lengths, common_logs
        yield pa.record_batch([keys, doc_ids, *totals], _POSTINGS_SCHEMA)

        order = np.argsort(rare_codes.values)
        rare_counts = np.bincount(rare_codes.values)
        word_ids = np.flatnonzero(rare_counts)
        flat_doc_ids = batch["doc_id"].take(rare_codes.owners()[order])
        doc_ids = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(rare_counts[word_ids]), pa.int32()),
            flat_doc_ids,
        )
        postings = pa.table(
            [vocab.take(word_ids), doc_ids, *[pa.nulls(len(word_ids))] * 3],
            _POSTINGS_SCHEMA,
        )
        yield from postings.to_batches(1 << 15)
