import random
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pytest

from rungboard.llm import cross_links, queries
from rungboard.llm.batches import Ragged, lengths_to_offsets
from rungboard.llm.near_duplicates import NearDuplicateDetector
from rungboard.llm.sql import load_statement
from rungboard.llm.superminhash import draw_permutation_step, compute_signatures
from rungboard.llm.union_find import find_connected_components
from rungboard.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    shingles_of,
    table,
    write_folder,
)
from tests.support import assert_same_rows, create_df, crash_at_call


def signature_without_early_stop(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64 - 1] * size
    steps = [draw_permutation_step(elements, rank, size) for rank in range(size)]
    for element in range(len(elements)):
        order = list(range(size))
        for rank, (swaps, fractions) in enumerate(steps):
            order[rank], order[swaps[element]] = order[swaps[element]], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], (rank << 32) + int(fractions[element])
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets([0, 1, 2, 7, 40, 900, 0, 3])
    sets = Ragged(
        np.random.default_rng(1).integers(2**64, size=offsets[-1], dtype="u8"), offsets
    )
    expected = [signature_without_early_stop(sets[row], 30) for row in range(len(sets))]
    assert compute_signatures(sets, 30).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pool = np.random.default_rng(2).integers(2**64, size=(3000, 20), dtype="u8")
    overlapping_sets = (
        Ragged(part.ravel(), np.arange(3001) * 15)
        for part in (pool[:, :15], pool[:, 5:])
    )
    left, right = (compute_signatures(sets, 64) for sets in overlapping_sets)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 64


def test_union_find_connects_chains_and_stars_across_partitions(spread_spark):
    ascending = list(range(-5, 400))
    shuffled = random.Random(3).sample(range(1000, 1400), 400)
    star = [(2**62, leaf) for leaf in range(5000, 5300)]
    edges = [
        *pairwise(ascending),
        *pairwise(shuffled),
        *star,
        *star,
        (9000, 9000),
        (None, 1),
    ]
    components = ascending, shuffled, [*range(5000, 5300), 2**62]
    edges_df = create_df(spread_spark, "a long, b long", edges).repartition(5)
    with Scratch(spread_spark) as scratch:
        actual_df = find_connected_components(edges_df, scratch)
        assert_same_rows(
            actual_df,
            [(node, min(component)) for component in components for node in component],
        )


def make_adversarial_corpus() -> list[tuple]:
    rng, texts = random.Random(4), []

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for word in random_words(rng, num_edits):
            words[rng.randrange(len(words))] = word
        return words

    original, revision, boilerplate = (
        random_words(rng, count) for count in (120, 100, 60)
    )
    for _ in range(30):
        variant = mutate_words(original, rng.randrange(4))
        texts += [variant, mutate_words(variant, 1)]
    texts += [revision := mutate_words(revision, 1) for _ in range(25)]
    texts += [boilerplate + random_words(rng, rng.randrange(1, 40)) for _ in range(60)]
    # Sharing 16 of 20 shingles is exactly at the 80% threshold; 15 of 20 is below it.
    for words, prefix_length in (random_words(rng, 24), 20), (
        random_words(rng, 24),
        19,
    ):
        texts += [words, words[:prefix_length]]
    texts += [
        long_doc := random_words(rng, 20_000),
        mutate_words(long_doc, 100),
        *[["Exact", "copy"]] * 20,
    ]
    texts = [*map(" ".join, texts), "exact \n COPY", *EDGE_CASE_TEXTS * 2]
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs_comparison(spread_spark, tmp_path, percent):
    rows = make_adversarial_corpus()
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    rows += [rows[0], (None, "exact copy")]
    expected = [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n, _ in rows[:-1]
    ]
    if percent == 85:
        actual_df = queries.near_duplicate_groups(
            spread_spark, write_folder(tmp_path, documents=rows)
        )
    else:
        actual_df = NearDuplicateDetector(block_shingles=3000).groups(
            table(spread_spark, rows)
        )
    assert_same_rows(actual_df, [*expected, (None, 1, None, True)])


SINGLETON_COMPONENT_EXPRS = "id AS doc_id", "id AS component_id"

# Each case is (shingle expression, maximum replication factor). Sets have 100 shingles, and no
# pair reaches 80% similarity.
LARGE_CLUSTER_CASES = {
    "one template": ("concat(sequence(-85L, -1L), sequence(15 * id, 15 * id + 14))", 0),
    "a chain": ("sequence(30 * id, 30 * id + 99)", 7),
}


@pytest.mark.parametrize("crowd", LARGE_CLUSTER_CASES)
def test_replication_is_linear_for_clusters_without_matches(spark, monkeypatch, crowd):
    (shingles_expr, max_replication), size = LARGE_CLUSTER_CASES[crowd], 4_000
    sets_df = spark.range(size).selectExpr(
        *SINGLETON_COMPONENT_EXPRS, f"{shingles_expr} shingles"
    )
    map_groups_calls = crash_at_call(monkeypatch, cross_links, "map_groups", 0)
    with Scratch(spark) as scratch:
        assert (
            cross_links.find_cross_links(sets_df, 80, 1 << 15, scratch).collect() == []
        )
        assert map_groups_calls[0][0].count() <= max_replication * size


def test_set_is_hashed_once_rather_than_per_shingle(spark, capsys):
    sets_df = spark.range(3).selectExpr(
        *SINGLETON_COMPONENT_EXPRS, "sequence(0, id) shingles"
    )
    cross_links._prefixes(sets_df, 80).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode(shingles") < plan.index("hash(shingles")


def test_query_matches_reference_sql(spark, medium_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_folder}/documents.parquet").to_view("documents")
    expected = connection.sql(load_statement("near_duplicate_groups")).fetchall()
    assert_same_rows(queries.near_duplicate_groups(spark, medium_folder), expected)
