import math
import pickle
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rungboard.llm import language_model, queries
from rungboard.llm.attention import AttentionModel, ModelShape, Optimiser, windows
from rungboard.llm.batches import Ragged, lengths_to_offsets
from rungboard.llm.id_classes import assign_context_classes
from rungboard.llm.language_model import train_and_score
from rungboard.llm.spelling import TiktokenEncoder
from rungboard.llm.sql import load_statement
from rungboard.llm.word_counts import count_words, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow_table,
    random_text,
    hash_bucket,
    table,
    write_folder,
)
from tests.support import assert_same_rows, collect_tuples

END_TOKEN = 11
SHAPE = ModelShape(window=6, overlap=2, width=6, hidden=7, classes=5)


def make_token_sequences(lengths: list[int], seed: int = 1) -> Ragged:
    values = np.random.default_rng(seed).integers(END_TOKEN, size=sum(lengths))
    return Ragged(values, lengths_to_offsets(lengths)).followed_by(END_TOKEN)


@pytest.fixture
def model() -> AttentionModel:
    model = AttentionModel(np.arange(END_TOKEN + 1) ** 2, SHAPE)
    model.parameters = np.random.default_rng(2).normal(0, 0.7, len(model.parameters))
    return model


def test_windows_score_each_token_once_with_causal_context(model):
    sequences = make_token_sequences([0, 1, 4, 5, 6, 9, 10, 33])
    expected = []
    for row in range(len(sequences)):
        log_prob = 0.0
        for i, target in enumerate(sequences[row]):
            offset = i % SHAPE.stride
            context = [END_TOKEN, END_TOKEN, END_TOKEN, *sequences[row][:i]][
                i - offset :
            ]
            window = np.pad(context, (0, SHAPE.window - len(context)))
            log_prob += model.token_scores(
                window[None], np.full((1, SHAPE.stride), target)
            )[0, offset]
        expected.append(log_prob / math.log(10))
    assert model.log10_probabilities(sequences) == pytest.approx(expected)


def test_batched_forward_pass_matches_per_token_attention(model):
    sequences = make_token_sequences([30])
    weights = model._views(model.parameters)
    log_prob = 0.0
    counts = np.arange(END_TOKEN + 1) ** 2 + 1.0
    for i, target in enumerate(sequences[0]):
        *previous, current = weights.embeddings[[END_TOKEN] * 3 + [*sequences[0][:i]]][
            i - i % SHAPE.stride :
        ]
        keys = np.array(previous[::-1])
        logits = (keys @ (current @ weights.query_key)).clip(-16, 16) - 0.4 * np.arange(
            len(keys)
        )
        context = np.exp(logits) @ keys / np.exp(logits).sum()
        hidden = np.append(
            1, np.tanh(weights.hidden @ (current + context @ weights.value))[1:]
        )
        unnormalised_probs = counts * np.exp(weights.output @ hidden)[model._class_of]
        log_prob += math.log10(unnormalised_probs[target] / unnormalised_probs.sum())
    assert model.log10_probabilities(sequences) == pytest.approx([log_prob])


def test_each_observed_token_has_its_own_embedding():
    model = AttentionModel(np.arange(50_000) % 2)
    assert len(model.parameters) == model.layer_size + (25_000 + 1) * model.shape.width


def test_tokens_with_similar_contexts_share_a_class():
    counts = np.array([[90, 0], [0, 80], [7, 1], [0, 6], [5, 0], [1, 3]])
    assert assign_context_classes(counts, 2).tolist() == [0, 1, 0, 1, 0, 1]


def test_scores_are_independent_of_partitioning(spark, spread_spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(language_model, "SHARES", (40, 60))
    rows = [(doc_id, random_text(random.Random(doc_id), 200)) for doc_id in range(300)]
    input_dfs = table(spark, rows).repartition(32), table(
        spread_spark, rows[::-1]
    ).repartition(4)
    score_dfs = (
        train_and_score(df, F.lit(True), TiktokenEncoder())[1] for df in input_dfs
    )
    assert_same_rows(*score_dfs, tolerance=1e-6)


def test_probabilities_sum_to_one_over_vocabulary(model):
    inputs, targets = np.broadcast_arrays(
        make_token_sequences([5]).values, np.arange(END_TOKEN + 1)[:, None]
    )
    probs = np.exp(model.token_scores(inputs, targets[:, SHAPE.overlap :]))
    assert probs.sum(axis=0) == pytest.approx(np.ones(SHAPE.stride))


def test_gradients_match_finite_differences(model):
    (batch,) = windows(make_token_sequences([3, 14]), SHAPE)
    (layer_grads, embedding_rows, embedding_grads), base_params = (
        model.gradient(batch),
        model.parameters,
    )
    gradient = np.pad(layer_grads, (0, len(base_params) - len(layer_grads)))
    gradient[len(layer_grads) :].reshape(-1, SHAPE.width)[
        embedding_rows
    ] = embedding_grads

    def compute_loss(delta: np.ndarray) -> float:
        model.parameters = base_params + delta
        return -model.token_scores(batch.inputs, batch.targets)[batch.counted].mean()

    steps = 1e-6 * np.eye(len(base_params))
    assert gradient == pytest.approx(
        [(compute_loss(s) - compute_loss(-s)) / 2e-6 for s in steps], abs=1e-7
    )


def test_attention_learns_dependencies_beyond_previous_token():
    def make_copy_sequences(count: int, seed: int) -> Ragged:
        """Generate sequences of the form [x, 0, x, END_TOKEN], where x is a random token."""
        first_tokens = np.random.default_rng(seed).integers(1, 9, count)
        values = np.column_stack([first_tokens, 0 * first_tokens, first_tokens]).ravel()
        return Ragged(values, np.arange(count + 1) * 3).followed_by(END_TOKEN)

    train_sequences = make_copy_sequences(100_000, 3)
    model = AttentionModel(
        np.bincount(train_sequences.values), ModelShape(window=6, overlap=2)
    )
    optimiser = Optimiser(model, 0.02)
    for batch in windows(train_sequences, model.shape):
        optimiser.step(batch)
    held_out_scores = model.log10_probabilities(make_copy_sequences(100, 4))
    assert held_out_scores.mean() == pytest.approx(-math.log10(8), abs=0.05)


def test_held_out_text_scores_higher_than_shuffled_text(spread_spark):
    rng = random.Random(5)
    word_classes = ["the a one", "red old big", "cat dog fox", "ran sat ate"]

    def generate_words() -> list[str]:
        return [
            rng.choice(word_class.split())
            for _ in range(50)
            for word_class in word_classes
        ]

    rows = [(doc_id, " ".join(generate_words())) for doc_id in range(2000)]
    documents_df = table(spread_spark, rows)
    model, scores_df = train_and_score(
        documents_df, F.col("doc_id") >= 20, TiktokenEncoder()
    )
    held_out_scores = dict(collect_tuples(scores_df.where("doc_id < 20")))
    shuffled_rows = [
        (n, " ".join(rng.sample(text.split(), 200))) for n, text in rows[:20]
    ]
    score_col = pickle.loads(pickle.dumps(model)).score("text")
    for doc_id, shuffled_score in collect_tuples(
        table(spread_spark, shuffled_rows).select("doc_id", score_col)
    ):
        assert (
            shuffled_score
            < -200 * math.log10(12)
            < -200 * math.log10(5)
            < held_out_scores[doc_id]
        )
    uppercase_df = table(spread_spark, [(0, rows[0][1].upper().replace(" ", " \n"))])
    assert uppercase_df.select(score_col).first()[0] == pytest.approx(
        held_out_scores[0]
    )


def test_query_matches_reference_sql_on_edge_case_rows(spark, tmp_path):
    rng = random.Random(6)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, n * n) for n in range(40)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    held_out = pa.array([hash_bucket(doc_id, 7) == 2 for doc_id, _ in rows])
    reference_table = arrow_table("documents", rows).append_column("held_out", held_out)
    connection = duckdb.connect()
    connection.register("documents", reference_table)
    duplicate_row = next(row for row in rows[10:] if hash_bucket(row[0], 7) == 2)
    folder = write_folder(tmp_path, documents=[*rows, duplicate_row, (None, "no id")])
    actual = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, folder).collect()
    }
    assert all(-math.inf < row.score < 0 for row in actual.values())
    assert actual.pop(None).n_tokens == 3
    expected = connection.sql(load_statement("word_unigram_scores")).fetchall()
    assert_same_rows([row[:-1] for row in actual.values()], expected)

    documents_df = table(spark, rows)
    counts_df = count_words(documents_df.where(queries.id_hash_bucket(7) != 2))
    joined_scores_df = unigram_scores(documents_df, counts_df, max_common=50)
    assert_same_rows(joined_scores_df, [(row[0], *row[2:]) for row in expected])


def test_token_distribution_is_uniform_without_training_rows(spark, tmp_path):
    _, scores_df = train_and_score(
        table(spark, [(1, None)]), F.lit(False), TiktokenEncoder()
    )
    assert_same_rows(scores_df, [(1, -math.log10(50_257))], tolerance=1e-6)
    assert queries.language_model_scores(spark, write_folder(tmp_path)).collect() == []
