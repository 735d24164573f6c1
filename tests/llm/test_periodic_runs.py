import hashlib
import random
from fractions import Fraction
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rungboard.llm.periodic_runs import PeriodicRunDetector
from rungboard.llm.queries import run_digests
from rungboard.llm.squares import TandemRepeatFinder
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, random_words, table
from tests.support import assert_same_rows


def brute_force_runs(words, min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    """Return (start, length, period) runs by checking every period at every position."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for equal, pairs in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(pairs))
            if equal and count + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def brute_force_digests(doc_id: int | None, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = min(runs, key=lambda run: (-Fraction(*run[1:]), *run[::2]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    digests = (
        hashlib.sha256(content).hexdigest() for content in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *digests,
        len(words),
        len(dropped_indices),
    )


def detect_runs(words, min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    finder = TandemRepeatFinder(min_words, min_repeats)
    finder.extend(words)
    return finder.runs()


def make_nested_repeats(rng: random.Random, depth: int) -> str:
    """Generate a string of nested repeats, each truncated at a random position."""
    if not depth:
        return "".join(rng.choices("abc", k=rng.randrange(1, 4)))
    unit = "".join(
        make_nested_repeats(rng, rng.randrange(depth))
        for _ in range(rng.randrange(1, 3))
    )
    return (unit * 12)[: rng.randrange(1, min(12 * len(unit), 700))]


def test_runs_match_brute_force_on_all_short_binary_sequences():
    for words in product("ab", repeat=14):
        assert detect_runs(words, 1, 3) == brute_force_runs(words, 1, 3)


@pytest.mark.parametrize("limits", [(1, 3), (6, 4), (20, 5)])
def test_detects_all_nested_repeats(limits):
    rng = random.Random(1)
    for _ in range(700):
        words = make_nested_repeats(rng, 1) + make_nested_repeats(rng, 4)
        assert detect_runs(words, *limits) == brute_force_runs(words, *limits)


def test_detects_three_repeats_at_any_block_alignment():
    for offset, size, separator in product(range(17), range(1, 40), ("b", "ab")):
        for unit in (
            "a" * size + separator,
            separator + "a" * size,
            separator * size + "a",
        ):
            words = "c" * offset + unit * 3
            assert detect_runs(words, 1, 3) == brute_force_runs(words, 1, 3)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=20), max_size=8))
def test_incremental_runs_match_brute_force_after_each_chunk(chunks):
    finder, words = TandemRepeatFinder(1, 3), ""
    for chunk in chunks:
        finder.extend(chunk)
        words += chunk
        assert finder.runs() == brute_force_runs(words, 1, 3)


def fibonacci_word(size: int) -> str:
    previous, word = "b", "a"
    while len(word) < size:
        previous, word = word, word + previous
    return word[:size]


ADVERSARIAL_TEXTS = {
    "one word": lambda size: "a" * size,
    "broken run": lambda size: "x" + "a" * (size // 3) + "y" + "a" * (2 * size // 3),
    "shifted run": lambda size: ("ab" * (size // 4) + "a") * 2,
    "many squares": fibonacci_word,
}


@pytest.mark.parametrize("kind", ADVERSARIAL_TEXTS)
def test_comparison_count_is_near_linear_in_text_length(kind):
    class CountingStr(str):
        comparisons = 0
        __hash__ = str.__hash__

        def __eq__(self, other):
            CountingStr.comparisons += 1
            return str.__eq__(self, other)

        def __ne__(self, other):
            return not self == other

    detect_runs(map(CountingStr, ADVERSARIAL_TEXTS[kind](2_000)))
    baseline_comparisons = CountingStr.comparisons
    detect_runs(map(CountingStr, ADVERSARIAL_TEXTS[kind](32_000)))
    assert (
        CountingStr.comparisons - baseline_comparisons < 2 * 16 * baseline_comparisons
    )


def test_digests_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "é\té\né é  é\ré É",
        "x " * 6 + "y z " * 6,
        "a\xa0" * 9,
        random_text(rng, 500),
    ]
    texts += [" ".join(make_nested_repeats(rng, 3)) for _ in range(60)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id " * 4)]
    assert_same_rows(
        run_digests(table(spark, rows)), [brute_force_digests(*row) for row in rows]
    )
    assert run_digests(table(spark, [])).collect() == []


def test_detects_long_period_at_end_of_long_text(spark):
    rng = random.Random(3)
    prefix = random_words(rng, 150_001)
    unit = random_words(rng, 30_011)
    (result,) = (
        PeriodicRunDetector()
        .find(table(spark, [(1, " ".join(prefix + unit * 4))]))
        .collect()
    )
    assert result.runs == [result.strongest] == [(150_001, 4 * 30_011, 30_011)]
    assert result.collapsed == " ".join(prefix + unit)


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError, match="min_repeats"):
        PeriodicRunDetector(min_repeats=2)
