"""All URLs in this module are synthetic test data."""

import pickle
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rungboard.llm.url_filter import ALLOW, BLOCK, UrlFeatures, UrlRule, fit_url_model
from tests.support import assert_same_rows, create_df, collect_tuples

UNWANTED = ["casino", "pills", "warez"]
ORDINARY = ["garden", "museum", "school", "recipes"]
RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "site.org", "/es/"),
    UrlRule(ALLOW, "site.org", "/es/"),
    UrlRule(BLOCK, "bad.test"),
)


def make_pages(spark, rows):
    """Create a pages DataFrame with extra columns whose names collide with the filter's own."""
    extra_columns = dict.fromkeys(
        "host path rule verdict score page host_slots".split(), F.lit("extra")
    )
    return create_df(spark, "page_id long, url string", list(rows)).withColumns(
        extra_columns
    )


def labelled_urls(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []

    def make_slug() -> str:
        return "".join(rng.choices("abcdefghijklmnop0123", k=rng.randrange(2, 7)))

    for i in range(count):
        parts = [rng.choice(UNWANTED if i % 3 == 0 else ORDINARY), make_slug()]
        rng.shuffle(parts)
        rows.append(
            (
                f"https://{make_slug()}-{parts[0]}.test/{parts[1]}/{make_slug()}",
                i % 3 == 0,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    fitted_model = fit_url_model(
        create_df(spark, "url string, label boolean", labelled_urls(1, 300))
    )
    return pickle.loads(pickle.dumps(fitted_model))


def test_classifies_held_out_urls_by_host_or_path(spark, model):
    held_out = labelled_urls(2, 300)
    predictions_df = model.judge(
        make_pages(spark, enumerate(url for url, _ in held_out))
    )
    expected = [
        (n, BLOCK if should_block else ALLOW)
        for n, (_, should_block) in enumerate(held_out)
    ]
    assert_same_rows(predictions_df["page_id", "verdict"], expected)


def test_fit_matches_newtons_method_on_dense_matrix(spread_spark):
    features = UrlFeatures((2, 3), hash_bits=6)
    ridge = 0.3
    rows = [(url, int(label)) for url, label in labelled_urls(3, 40)]
    rows += [rows[0], rows[0], (rows[0][0], 0)]
    train_df = create_df(
        spread_spark, "url string, label int", [*rows, ("a://b", None), ("a://b", 2)]
    )
    fitted_model = fit_url_model(train_df, features, ridge, tolerance=1e-11)

    predictions_df = fitted_model.judge(
        make_pages(spread_spark, enumerate(url for url, _ in rows))
    )
    feature_rows = sorted(features.added_to(predictions_df).collect())
    matrix = np.zeros((len(rows), 65))
    labels = np.array([label for _, label in rows])
    for vector, row in zip(matrix, feature_rows):
        for indices in row.host_slots, row.path_slots, [64]:
            vector[indices] += len(indices) ** -0.5
    weights = np.zeros(65)
    l2_penalty = np.diag([2 * ridge] * 64 + [0])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-matrix @ weights))
        hessian = (matrix.T * probs * (1 - probs)) @ matrix + l2_penalty
        weights -= np.linalg.solve(
            hessian, (probs - labels) @ matrix + l2_penalty @ weights
        )
    assert fitted_model.weights == pytest.approx(weights, abs=1e-4)
    assert [row.score for row in feature_rows] == pytest.approx(probs, abs=1e-4)


def test_hashed_features_represent_host_and_path_character_ngrams(spark):
    def extract_ngrams(text: str) -> set[str]:
        padded = f"^{text.lower()}$"
        return {
            padded[i : i + n]
            for n in (3, 4, 5)
            for i in range(max(len(padded) - n, 0) + 1)
        }

    texts = ["", "a", "banana", "BANANAS", "añ😀añ😀"]
    url_parts_df = create_df(
        spark, "host string, path string", [(text, text) for text in texts]
    )
    rows = UrlFeatures(hash_bits=20).added_to(url_parts_df).collect()
    for left in rows:
        assert not set(left.host_slots) & set(left.path_slots)
        for right in rows:
            overlap = set(left.path_slots) & set(right.path_slots)
            assert len(overlap) == len(
                extract_ngrams(left.path) & extract_ngrams(right.path)
            )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    cases = [
        ("https://CASINO.org/pills?x=/y#z", "casino.org", "/pills", "org/", ALLOW),
        (
            "https://a.b.Site.org/es/garden",
            "a.b.site.org",
            "/es/garden",
            "site.org/es/",
            BLOCK,
        ),
        ("https://site.org/ES/", "site.org", "/ES/", "org/", ALLOW),
        ("https://website.org/es/", "website.org", "/es/", "org/", ALLOW),
        ("https://casino-pills.org?/", "casino-pills.org", "", None, BLOCK),
        ("x://bad.test#/garden", "bad.test", "", "bad.test", BLOCK),
        ("://Égarden.org:80/a\nb://c", "Égarden.org:80", "/a\nb://c", None, ALLOW),
    ]
    pages_df = make_pages(spark, [(n, case[0]) for n, case in enumerate(cases)])
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_same_rows(model.judge(pages_df, RULES).drop("score"), expected)
    assert_same_rows(
        model.keep_allowed(pages_df, RULES), pages_df.where("page_id IN (0, 2, 3, 6)")
    )


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    long_url = "https://casino-pills.test/" + "é/" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "casino.test/pills"),
        (3, long_url),
        (3, long_url),
    ]
    predictions_df = model.judge(make_pages(spark, rows), RULES)
    actual_df = predictions_df.select("page_id", "host", F.length("path"), "verdict")
    blocked = [(3, "casino-pills.test", 400_001, BLOCK)] * 2
    assert_same_rows(
        actual_df, [(page_id, "", 0, ALLOW) for page_id in (1, 2, None)] + blocked
    )
    assert model.judge(make_pages(spark, [])).collect() == []
    untrained_model = fit_url_model(create_df(spark, "url string, label int", []))
    assert set(
        collect_tuples(
            untrained_model.judge(make_pages(spark, rows))["verdict", "score"]
        )
    ) == {(ALLOW, 0.5)}


def test_scoring_reads_two_columns_without_shuffle_or_python_udf(
    spark, model, small_folder, capsys
):
    model.judge(spark.read.parquet(f"{small_folder}/pages.parquet"), RULES).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan
    assert not re.search("Exchange|Python|Arrow|ExistingRDD|from_json", plan)


@pytest.mark.parametrize("rule", [("maybe", "site.org"), (BLOCK, "Site.org")])
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        UrlRule(*rule)
