import random
from collections import Counter
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rungboard.llm.queries import read_table
from rungboard.llm.subwords import default_tokenizer_file
from rungboard.llm.token_files import read_token_files
from rungboard.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    random_words,
    table,
    tokenize,
    write_folder,
)


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = " ".join(random_words(rng, 20))
    high_quality = [
        (n, random_text(rng, 150), "books" if n % 3 else None) for n in range(60)
    ]
    low_quality = [
        (n, random_text(rng, 150).replace(" ", " | "), "books") for n in range(100, 130)
    ]
    duplicates = [
        (200, high_quality[0][1], "books"),
        (201, high_quality[1][1] + " word1", None),
    ]
    benchmark_texts = [
        benchmark_text,
        "What is the capital city of Australia?",
        "下列哪一项是光合作用的产物？",
    ]
    contaminated = [
        (n, f"{random_text(rng, 150)} {text}", "books")
        for n, text in enumerate(benchmark_texts, 300)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (None, random_text(rng, 150)),
        high_quality[5],
    ]
    labels = [
        (row[0], int(row in high_quality))
        for row in high_quality[10:] + low_quality[10:]
    ]
    folder = write_folder(tmp_path, labels=labels, benchmark=enumerate(benchmark_texts))

    docs_df = table(
        spark, [*high_quality, *low_quality, *duplicates, *contaminated, *edge_cases]
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        options = {"out": f"{folder}/tokens"} if name == "token_files" else {}
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder, **options))
        assert docs_df.dtypes == input_df.dtypes or name == "token_files"
        outputs[name] = docs_df.collect()

    def get_doc_ids(stage: str) -> set:
        return {row.doc_id for row in outputs[stage]} - {None, *range(400, 500)}

    assert get_doc_ids("quality") == {*range(60), 200, 201, 300, 301, 302}
    assert get_doc_ids("near_dedup") == {*range(60), 300, 301, 302}
    assert get_doc_ids("decontamination") == set(range(60))
    word_counts = Counter()
    for row in outputs["mixing"]:
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(tokenize(row.text))
    total_words = sum(len(tokenize(row.text)) for row in outputs["decontamination"])
    assert word_counts == {
        "books": round(total_words / 3),
        None: round(2 * total_words / 3),
    }

    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    token_rows = read_token_files(spark, f"{folder}/tokens").collect()
    decoded = [
        (row.doc_id, decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()))
        for row in token_rows
    ]
    assert Counter(decoded) == Counter(
        (row.doc_id, row.text) for row in outputs["mixing"]
    )


def test_run_encodes_only_documents_that_pass_every_stage(
    spark, small_folder, tmp_path
):
    index = (
        corpus_pipeline.run(spark, small_folder, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert [row.start for row in index] == [
        0,
        *accumulate(row.n_tokens for row in index[:-1]),
    ]
    texts = dict(
        read_table(spark, small_folder, "documents")["doc_id", "text"].collect()
    )
    retained_texts = [texts[doc_id] for doc_id in {row.doc_id for row in index}]
    assert len(texts) / 3 < len(set(retained_texts)) == len(retained_texts)
    benchmark_items = read_table(spark, small_folder, "benchmark").collect()
    assert not any(
        item.text in text for item in benchmark_items for text in retained_texts
    )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path)).collect() == []
