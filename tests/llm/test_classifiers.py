"""Evaluate the classifiers on held-out rows. The toxic examples are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rungboard.llm import quality, queries
from rungboard.llm.labelled import SampleLimits, minimise
from rungboard.llm.quality import (
    fit_quality_model,
    fit_linear_svm,
    extract_binary_features,
)
from rungboard.llm.toxicity import fit_toxicity_model
from tests.conftest import sample_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    hash_bucket,
    table,
    write_folder,
)
from tests.support import assert_same_rows, collect_tuples

INSULTS = ["dolt", "oaf", "nitwit", "buffoon"]
CLASSIFIERS = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


def labelled_corpus(num_documents: int) -> tuple[list[tuple], list[tuple]]:
    rng, documents, labels = random.Random(1), [], []
    for doc_id in range(num_documents):
        words = random_text(rng, rng.randrange(40, 200)).split()
        high_quality = doc_id % 4
        toxic = doc_id % 7 == 0
        for insult in rng.choices(INSULTS, k=2 * toxic):
            words.insert(rng.randrange(len(words)), insult)
        separator = " " if high_quality else rng.choice([" | ", "!! ", "### "])
        documents.append((doc_id, separator.join(words)))
        labels.append((doc_id, int(high_quality > 0), int(toxic)))
    return documents, labels


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, label):
    documents, labels = labelled_corpus(500)
    documents += [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), documents[1]]
    labels += [(1000, None, None), (None, 1, 1), (5000, 0, 0), labels[1]]
    predictions = CLASSIFIERS[label](
        spark, write_folder(tmp_path, documents=documents, labels=labels)
    )
    predictions = predictions.collect()
    true_labels = {row[0]: row[1 if label == "quality" else 2] for row in labels}
    held_out_rows = [row for row in predictions if row.held_out and row.doc_id < 500]
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in held_out_rows} == {
        n for n in range(500) if hash_bucket(n, 5) == 0
    }
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.98
    )

    corrupted_labels = [
        row if hash_bucket(row[0], 5) else (row[0], 0, 1) for row in labels
    ]
    folder = write_folder(tmp_path, documents=documents[::-1], labels=corrupted_labels)
    assert_same_rows(
        CLASSIFIERS[label](spark, folder), [tuple(row) for row in predictions]
    )


@pytest.mark.parametrize("label, least", [("quality", 0.97), ("toxic", 0.97)])
def test_accuracy_on_sample_corpus(spark, label, least):
    folder = sample_folder("sf0.1")
    scored_df = CLASSIFIERS[label](spark, folder).where("held_out")
    eval_df = scored_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    true_positives = f"sum(predicted * {label})"
    metric_exprs = (
        f"{true_positives} / sum({label})",
        f"{true_positives} / sum(predicted)",
    )
    metrics_df = eval_df.selectExpr(f"avg(int(predicted = {label}))", *metric_exprs)
    accuracy, recall, precision = metrics_df.first()
    assert accuracy >= least and recall >= 0.85 and precision >= 0.95


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_empty_and_single_class_training_data(spark, fit):
    documents_df = table(spark, enumerate(EDGE_CASE_TEXTS))
    untrained_model = fit(table(spark, []), table(spark, [], "labels"))
    assert {
        score
        for (score,) in collect_tuples(
            documents_df.select(untrained_model.score("text"))
        )
    } == {0.5}
    assert table(spark, []).select(untrained_model.score("text")).collect() == []
    single_class_model = fit(
        documents_df,
        table(spark, [(n, 1, 1) for n in range(len(EDGE_CASE_TEXTS))], "labels"),
    )
    assert (single_class_model.probabilities(pa.array(["", "one"])) > 0.5).all()


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    rng, documents, labels = random.Random(2), [], []
    for doc_id in range(900):
        toxic = doc_id % 3 == 0
        # The labels are deliberately biased: one identity term appears only in toxic texts, and in
        # some of them it is the only predictive feature.
        group = "muslim" if toxic else rng.choice(["christian", "hindu", "local"])
        insult = rng.choice(INSULTS) if toxic and rng.random() < 0.8 else ""
        documents.append(
            (doc_id, f"{random_text(rng, 8)} {group} {random_text(rng, 8)} {insult}")
        )
        labels.append((doc_id, 1, int(toxic)))
    tables = table(spark, documents), table(spark, labels, "labels")
    baseline_model = fit_toxicity_model(*tables, pairing=0)
    paired_model = fit_toxicity_model(*tables)

    neutral = [
        f"{random_text(rng, 8)} Muslim {random_text(rng, 8)}" for _ in range(100)
    ]
    swapped = [text.replace("Muslim", "Jewish") for text in neutral]
    abusive = [f"{text} {rng.choice(INSULTS)}" for text in swapped]
    neutral, swapped, abusive = map(pa.array, (neutral, swapped, abusive))
    assert (baseline_model.probabilities(neutral) > 0.5).all()
    assert (paired_model.probabilities(neutral) < 0.3).all()
    assert paired_model.probabilities(neutral) == pytest.approx(
        paired_model.probabilities(swapped), abs=0.01
    )
    assert (paired_model.probabilities(abusive) > 0.9).all()


def test_paired_fit_matches_newtons_method_on_explicit_counterfactuals(spark):
    rng, labels = random.Random(4), np.arange(200) % 2
    terms = [
        rng.choice(["woman"] * 4 + ["man"]) if toxic else "man" for toxic in labels
    ]
    templates = [
        f"{random_text(rng, 6)} {{}} {'oaf' * (toxic and rng.random() < 0.7)}"
        for toxic in labels
    ]
    texts = [template.format(term) for template, term in zip(templates, terms)]
    counterfactuals = [
        template.format("woman" if term == "man" else "man")
        for template, term in zip(templates, terms)
    ]
    labels_df = table(
        spark, [(n, 1, int(toxic)) for n, toxic in enumerate(labels)], "labels"
    )
    settings = {"pairing": 0.1, "ridge": 1.0, "identity_terms": [("woman", "man")]}
    model = fit_toxicity_model(table(spark, enumerate(texts)), labels_df, **settings)

    def extract_features(rows: list[str]) -> np.ndarray:
        probes = (
            replace(model, weights=one_hot) for one_hot in np.eye(len(model.weights))
        )
        return -np.log(
            1 / np.array([probe.probabilities(pa.array(rows)) for probe in probes]).T
            - 1
        )

    features = extract_features(texts)
    weights = np.zeros(len(model.weights))
    feature_diffs = extract_features(counterfactuals) - features
    penalty = 2 * (0.1 * feature_diffs.T @ feature_diffs + np.eye(len(weights)))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, (probs - labels) @ features + penalty @ weights
        )
    assert feature_diffs.any() and model.probabilities(
        pa.array(texts)
    ) == pytest.approx(probs, abs=2e-3)


def test_dual_descent_minimises_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "DUAL_TOLERANCE", 1e-4)
    rng = random.Random(3)
    features = extract_binary_features(
        pa.array([" ".join(rng.choices("abcd", k=4)) for _ in range(60)])
    )
    labels = np.array(rng.choices([0, 1], k=60))
    model = fit_linear_svm(features, labels, np.arange(60), cost=1.0)
    feature_ids = np.unique(features.values)
    indicators = np.array([np.isin(feature_ids, features[row]) for row in range(60)])
    class_freqs = [
        (counts := indicators[labels == k].sum(axis=0) + 1) / counts.sum()
        for k in (0, 1)
    ]
    scaled = indicators * np.log(class_freqs[1] / class_freqs[0])
    design_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(60)]
    )
    signed_matrix = design_matrix * (2 * labels - 1)[:, None]

    duals = np.zeros(60)
    for _ in range(20_000):
        duals = np.clip(
            duals + 0.01 * (1 - signed_matrix @ (duals @ signed_matrix)), 0, 1
        )
    coefficients = np.append(model.weights[feature_ids], model.bias)
    assert coefficients == pytest.approx(duals @ signed_matrix, abs=0.01)
    assert model.margins(features) == pytest.approx(
        design_matrix @ coefficients, abs=1e-5
    )


def test_minimise_solves_ill_conditioned_system():
    scales = np.logspace(0, 3, 20)
    solution = minimise(
        lambda x: (scales @ (x - 1) ** 2, 2 * scales * (x - 1)), 20, tolerance=1e-14
    )
    assert solution == pytest.approx(np.ones(20), abs=1e-5)


def test_sample_respects_limits_and_retains_minority_class(spark):
    documents_df = table(
        spark, [(n, "x" * (10 if n % 10 else 100)) for n in range(300)]
    )
    labels_df = table(spark, [(n, int(n % 10 == 0)) for n in range(300)], "labels")
    sample = SampleLimits(max_rows=90, max_bytes=4000).draw(
        documents_df, labels_df, "quality"
    )
    assert dict(collect_tuples(sample.rows.groupBy("label").count())) == {0: 45, 1: 20}
    assert sample.class_weights == (270 / 45, 30 / 20)
