import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rungboard.llm import bloom, decontamination, queries
from rungboard.llm.decontamination import Decontaminator
from rungboard.llm.tiling import find_greedy_tiles
from rungboard.llm.words import mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    random_words,
    table,
    write_folder,
)
from tests.support import assert_same_rows, crash_at_call


def brute_force_tiles(item: list, text: list, min_length: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(text) - length + 1):
                if item[i : i + length] == text[j : j + length]:
                    item[i : i + length], text[j : j + length] = ["used"] * length, [
                        None
                    ] * length
                    tiles.append((i, j, length))
    return tiles


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_length):
    hashed = (mix(np.array(words, np.uint64)) for words in (item, text))
    assert find_greedy_tiles(*hashed, min_length) == brute_force_tiles(
        item, text, min_length
    )


def test_finds_all_pairs_with_frequent_seeds_and_saturated_bloom_filter(
    spread_spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randrange(2, 18)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randrange(45)) for _ in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = (
                brute_force_tiles(item, text, 4)
                if item != text
                else [(0, 0, len(item))]
            )
            covered = sum(length for _, _, length in tiles)
            if covered >= min(len(item), max(8, len(item) / 2)):
                expected.append((doc_id, item_id, covered / len(item), tiles))
    documents, benchmark = (
        list(enumerate(map(" ".join, rows))) for rows in (texts, items)
    )
    folder = write_folder(tmp_path, documents=documents, benchmark=benchmark)
    best_matches = {
        row[0]: row for row in sorted(expected, key=lambda row: (row[2], -row[1]))
    }
    report_df = queries.benchmark_contamination(spread_spark, folder).where(
        "contaminated"
    )
    assert sorted(report_df.drop("contaminated").collect()) == sorted(
        best_matches.values()
    )

    monkeypatch.setattr(bloom, "MAX_INDEX_BITS", 1)
    tables = table(spread_spark, documents), table(spread_spark, benchmark, "benchmark")
    assert (
        sorted(Decontaminator(stock_seed_uses=1).overlaps(*tables).collect())
        == expected
    )
    assert len(expected) > 20


def test_detects_short_items_and_unsegmented_scripts(spark):
    items = [
        "What is the capital city of Australia?",
        "下列哪一项是光合作用的产物？",
        "Paris",
        "Yes\nNo",
    ]
    texts = {
        1: items[0],
        2: f"Quiz night: {items[0].lower()} Nobody knew.",
        3: f"第三题，{items[1]}请选择。",
        4: "The answer:\nParis.\nNext question",
        5: items[3],
        6: "What is the capital city of Austria?",
        7: "We spent a week in Paris last spring.",
        8: "光合作用需要阳光。",
    }
    overlaps_df = Decontaminator().overlaps(
        table(spark, texts.items()), table(spark, enumerate(items), "benchmark")
    )
    assert_same_rows(
        overlaps_df["doc_id", "item_id"], [(1, 0), (2, 0), (3, 1), (4, 2), (5, 3)]
    )


def test_common_phrase_does_not_generate_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    common_prefix = "which of the following is true".split()
    texts = [(n, " ".join(common_prefix + random_words(rng, 14))) for n in range(600)]
    row_counts = []
    original_keep = decontamination.Scratch.keep

    def spy_keep(scratch, df):
        materialised_df = original_keep(scratch, df)
        row_counts.append((materialised_df.columns, materialised_df.count()))
        return materialised_df

    monkeypatch.setattr(decontamination.Scratch, "keep", spy_keep)
    map_calls = crash_at_call(monkeypatch, decontamination, "map_batches", 0)
    tables = table(spark, texts[:301]), table(spark, texts[300:], "benchmark")
    overlaps_df = Decontaminator().overlaps(*tables)
    assert_same_rows(overlaps_df.drop("tiles"), [(300, 300, 1.0)])
    assert (["row", "item"], 1) in row_counts
    assert [df.columns for df, *_ in map_calls].count(["doc_id", "text"]) == 1


def test_detects_reordered_items_and_retains_clean_and_edge_case_rows(spark):
    rng = random.Random(2)
    item = random_words(rng, 30)
    filler = random_text(rng, 40_000)
    reordered = f" {filler} ".join(
        " ".join(item[i : i + 6]) for i in (24, 0, 12, 18, 6)
    )
    contaminated = [
        (10, reordered),
        *[(11, ", ".join(item).upper())] * 2,
        (None, " ".join(item[:15])),
    ]
    clean = [
        (20, " ".join(item[:14])),
        (21, " ".join(item[::-1])),
        (22, "too short to count"),
    ]
    documents_df = table(spark, [*contaminated, *clean, *enumerate(EDGE_CASE_TEXTS)])
    items = [
        (7, " ".join(item)),
        (5, " ".join(item)),
        (1, None),
        (2, ""),
        (3, "?"),
        (None, "too"),
    ]
    benchmark_df = table(spark, items * 2, "benchmark")
    clean_ids = [20, 21, 22, *range(len(EDGE_CASE_TEXTS))]

    flagged = [(10, True, 5, 1.0), (11, True, 5, 1.0), (None, True, 5, 0.5)]
    report_df = Decontaminator().report(documents_df, benchmark_df).drop("tiles")
    assert_same_rows(
        report_df, flagged + [(doc_id, False, None, 0.0) for doc_id in clean_ids]
    )
    clean_df = Decontaminator().drop_contaminated(documents_df, benchmark_df)
    assert_same_rows(clean_df, documents_df.where(documents_df.doc_id.isin(clean_ids)))


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a b c d e f g h")]
    report_df = Decontaminator().report(
        table(spark, rows), table(spark, [], "benchmark")
    )
    assert_same_rows(report_df, [(1, False, None, 0.0, None)])
    assert (
        Decontaminator()
        .report(table(spark, []), table(spark, rows, "benchmark"))
        .isEmpty()
    )
