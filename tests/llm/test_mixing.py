import random
import re
from collections import Counter
from itertools import cycle

import pytest

from rungboard.llm import queries
from rungboard.llm.mixing import Mixture, weights_by_source, cyclic_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, tokenize, write_folder
from tests.support import assert_same_rows, collect_tuples

MIXTURE = Mixture(cyclic_weights((1, 2, 3)), range_bits=3)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 150 + ["B"] * 60 + ["a"] * 24 + ["é"] * 3 + [None] * 20 + ["😀"] * 9
    )
    rows = [
        (n, random_text(rng, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        *rows[:5],
        (None, "no id", "B"),
        (2000, None, "empty"),
    ]


def compute_water_filling_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((1, 2, 3))))
    targets = {}
    while True:
        level = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if level * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_contributes_its_target_word_count(spark, spread_spark, rows):
    plan = MIXTURE.plan(table(spread_spark, rows)).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    targets = compute_water_filling_targets(sizes)
    expected = [
        (n, len(tokenize(text)), sizes[s], float(targets[s])) for n, text, s in rows
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source and row.size]
        epochs = [row.taken / row.size for row in source_rows]
        assert sum(row.taken for row in source_rows) == int(target + 0.5)
        assert sum(not doc_epochs.is_integer() for doc_epochs in epochs) <= 1
        assert all(
            int(target / sizes[source]) <= doc_epochs <= min(epochs) // 1 + 1
            for doc_epochs in epochs
        )
    assert_same_rows(
        MIXTURE.plan(table(spark, rows[::-1])), [tuple(row) for row in plan]
    )


def test_samples_documents_in_hash_key_order(spark, tmp_path, rows):
    folder = write_folder(tmp_path, documents=rows)
    expected = []
    sizes = Counter()
    keyed_df = table(spark, rows).selectExpr("xxhash64(0, doc_id, text)", "*")
    sorted_rows = sorted(keyed_df.collect(), key=lambda row: row[0])
    for row in sorted_rows:
        sizes[row.source] += len(tokenize(row.text))
    for source, target in compute_water_filling_targets(sizes).items():
        source_rows, remaining = [
            row for row in sorted_rows if row.source == source
        ], int(target + 0.5)
        sampled_counts = [0] * len(source_rows)
        for i in [*range(len(source_rows))] * 3:
            num_words = min(remaining, len(tokenize(source_rows[i].text)))
            sampled_counts[i], remaining = (
                sampled_counts[i] + num_words,
                remaining - num_words,
            )
        expected += [
            (row.doc_id, num_words)
            for row, num_words in zip(source_rows, sampled_counts)
        ]
    assert_same_rows(queries.source_mix(spark, folder)["doc_id", "taken"], expected)


def test_mix_matches_planned_word_counts_and_preserves_columns(spark, rows):
    documents_df = table(spark, rows)
    mixture = Mixture(
        weights_by_source({"hot": 1, "a": 1, None: 2}), total_share=0.4, seed=7
    )
    mixed_df = mixture.mix(documents_df)
    planned_counts = Counter()
    actual_counts = Counter()
    assert mixed_df.dtypes == documents_df.dtypes
    for doc_id, num_words in collect_tuples(
        mixture.plan(documents_df)["doc_id", "taken"]
    ):
        planned_counts[doc_id] += num_words
    original_texts = {doc_id: text for doc_id, text, _ in rows}
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text) and row.source in (
            "hot",
            "a",
            None,
        )
        assert row.size == row.taken == "extra"
        actual_counts[row.doc_id] += len(tokenize(row.text))
    assert actual_counts == planned_counts
    sampled_ids = [doc_id for doc_id in actual_counts if doc_id < 150]
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(75, abs=25)


def test_empty_input_returns_empty_plan_without_python_udfs(spark, tmp_path, capsys):
    plan_df = queries.source_mix(spark, write_folder(tmp_path))
    plan_df.explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition", capsys.readouterr().out
    )
    assert plan_df.collect() == []
