import math
import random
import re
from itertools import pairwise

from rungboard.llm import license_templates as wording
from rungboard.llm import queries
from rungboard.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, write_folder
from tests.support import assert_same_rows

BODY = random_text(random.Random(2), 30_000)
COPYRIGHT_LINE = "Copyright (c) 2031 Made-up Works Ltd"


def best_dice(text: str, template: str, min_dice: float) -> float:
    """Return the template's highest bigram Dice coefficient over all passages and anchored windows."""
    words = text.split()
    bigrams = list(pairwise(template.split()))
    template_set = set(bigrams)
    max_missing = len(template_set) - math.ceil(
        len(template_set) * min_dice / (2 - min_dice) - 1e-9
    )
    anchors = sorted(template_set, key=lambda bigram: (-len("".join(bigram)), bigram))[
        : max_missing + 1
    ]
    passages = [
        passage.split() for passage in (text, *text.split("\n\n"), *text.split("\n"))
    ]
    for i, bigram in enumerate(pairwise(words)):
        starts = (
            i - offset
            for offset, candidate in enumerate(bigrams)
            if candidate == bigram and bigram in anchors
        )
        passages += [
            words[max(start, 0) : start + len(bigrams) + 1] for start in starts
        ]
    passage_sets = [set(pairwise(passage)) for passage in passages if len(passage) > 1]
    return max(
        (
            2 * len(s & template_set) / (len(s) + len(template_set))
            for s in passage_sets
        ),
        default=0,
    )


def assert_found(spark, tmp_path, cases: list[tuple[str, str]]) -> None:
    folder = write_folder(
        tmp_path, documents=[(n, text) for n, (text, _) in enumerate(cases)]
    )
    licenses_df = queries.license_scan(spark, folder)["doc_id", "licenses"]
    assert dict(licenses_df.collect()) == {
        n: names.split() for n, (_, names) in enumerate(cases)
    }


def test_scan_matches_brute_force_template_comparison(spread_spark):
    rng = random.Random(1)

    def generate_line(min_words: int = 1) -> str:
        return " ".join(
            rng.choices(["a", "b", "cc", "d", "eee"], k=rng.randrange(min_words, 14))
        )

    templates = [(f"L{i % 9}", generate_line(5)) for i in range(25)] + [
        ("one word", "a")
    ]
    texts = [
        rng.choice(["\n", "\n\n"]).join(generate_line() for _ in range(n % 3 + 1))
        for n in range(150)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        candidates = (
            (-best_dice(text, template, 0.7), name) for name, template in templates
        )
        matches = [match for match in candidates if -match[0] >= 0.7]
        neg_dice, name = min(matches, default=(None, None))
        expected.append(
            (
                doc_id,
                name,
                neg_dice and -neg_dice,
                sorted({name for _, name in matches}),
            )
        )
    assert 30 < sum(row[1] is not None for row in expected) < 140
    assert_same_rows(
        scan_licenses(table(spread_spark, enumerate(texts)), templates, 0.7), expected
    )


def test_detects_license_files_headers_and_notices(spark, tmp_path):
    header = re.sub(
        "(?m)^",
        " * ",
        f"{COPYRIGHT_LINE}\n\n{wording.GNU_GRANT.format('Lesser General', 3)}",
    )
    two_clauses = f"{COPYRIGHT_LINE}\n\n{wording.BSD_TWO_CLAUSES}".replace(
        "*", "1.", 1
    ).replace("*", "2.")
    third_clause = wording.BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Made-up Works Ltd"
    )
    cases = [
        (
            f"MIT License\n\n{COPYRIGHT_LINE}\n\n{wording.MIT_GRANT}\n\n{wording.MIT_TERMS}",
            "MIT",
        ),
        (f"{COPYRIGHT_LINE}\n{wording.MIT_GRANT}\n{BODY}", "MIT"),
        (f"{two_clauses}\n\n{wording.BSD_DISCLAIMER}", "BSD-2-Clause"),
        (f"{two_clauses}\n\n{wording.BSD_DISCLAIMER}\n\n{BODY}", "BSD-2-Clause"),
        (
            f"{BODY} {two_clauses}\n{third_clause}\n{wording.BSD_DISCLAIMER}",
            "BSD-3-Clause",
        ),
        (f"/*\n{header}\n */\n{BODY}", "LGPL-3.0"),
        (
            f" GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n{BODY}",
            "LGPL-3.0",
        ),
        (f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{BODY}", "CC0-1.0"),
        (f"{BODY}\nRELEASED under the MIT Licence!\n{BODY}", "MIT"),
        (
            f"{BODY}. It is available under the Apache License v2.0, so use it. {BODY}",
            "Apache-2.0",
        ),
        (f"{BODY}\r\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (f"{COPYRIGHT_LINE}. All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("Released under the MIT License\nLicensed under CC BY 4.0", "CC-BY-4.0 MIT"),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", "Apache-2.0 MIT"),
        (
            "SPDX-License-Identifier: (GPL-2.0-only WITH Some-note) AND ISC",
            "GPL-2.0 ISC",
        ),
        ("He was released under the old bridge without a license.", ""),
    ]
    assert_found(spark, tmp_path, cases)


def test_distinguishes_similar_license_variants(spark, tmp_path):
    cc_notice = (
        "This work is licensed under a Creative Commons {} International License."
    )
    advertising_clause = (
        "All advertising materials must display the following acknowledgement."
    )
    bsd_sections = (
        wording.BSD_TWO_CLAUSES,
        advertising_clause,
        wording.BSD_THIRD_CLAUSE,
        wording.BSD_DISCLAIMER,
    )
    cases = [
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("SPDX-License-Identifier: CC-BY-NC-ND-4.0", "CC-BY-NC-ND-4.0"),
        (cc_notice.format("Attribution-NonCommercial-NoDerivs 4.0"), "CC-BY-NC-ND-4.0"),
        (wording.GNU_GRANT.format("Lesser General", "2.1"), "LGPL-2.1"),
        (
            wording.GNU_GRANT.format("General", "2").replace("program", "library"),
            "GPL-2.0",
        ),
        (wording.GNU_GRANT.format("Lesser General", "4"), ""),
        (wording.GNU_GRANT.format("Affero General", "1"), ""),
        (cc_notice.format("Attribution-ShareAlike 2.5"), ""),
        ("SPDX-License-Identifier: MIT-0 OR BSD-3-Clause-Clear", ""),
        ("Released under the BSD 3-Clause Clear License.", ""),
        (wording.MIT_GRANT.removesuffix(", subject to the following conditions:"), ""),
        ("\n\n".join(bsd_sections), ""),
    ]
    assert_found(spark, tmp_path, cases)


def test_each_template_matches_only_its_own_license(spark, tmp_path):
    assert_found(
        spark,
        tmp_path,
        [(f"so {text} and so", name) for name, text in wording.TEMPLATES],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "Released under the MIT License.")] * 2,
        (None, "x y"),
    ]
    unlicensed = [(doc_id, None, None, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert_same_rows(
        scan_licenses(table(spark, rows)), [*unlicensed, (None, "MIT", 1.0, ["MIT"])]
    )
    assert_same_rows(
        scan_licenses(table(spark, enumerate(EDGE_CASE_TEXTS)), []), unlicensed
    )
    assert scan_licenses(table(spark, [])).collect() == []


def test_plan_avoids_python_udfs_and_per_bigram_array_copies(spark, tmp_path, capsys):
    licenses_df = queries.license_scan(
        spark, write_folder(tmp_path, documents=[(1, wording.MIT_GRANT)])
    )
    licenses_df.collect()
    licenses_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
    (codegen_stage_id,) = set(
        re.findall(r"\*\((\d+)\) BroadcastHashJoin \[bigram#", plan)
    )
    assert f"*({codegen_stage_id}) Generate posexplode(words#" in plan
