"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from rungboard.llm import queries
from rungboard.llm.automaton import compile_anchored, compile_start_finder
from tests.llm.corpus import EDGE_CASE_TEXTS, table, write_folder

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ),
    *(
        "AKIA",
        "ABCDEFGH1234",
        "0123456789abcdef",
        "deadbeef" * 3,
        "x",
        "é",
        "😀",
        "ſecret",
    ),
]


def find_reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def test_automata_are_minimal():
    assert len(compile_anchored("(a|b)*abb").moves) == 4 + 1
    assert len(compile_anchored("aa*|a+|a{1,3}").moves) == len(
        compile_anchored("a+").moves
    )


def test_vectorized_states_match_sequential_scan():
    finder = compile_start_finder(["ab*c", "(bb)+a"])
    data = bytes(random.Random(2).choices(b"abc", weights=[1, 600, 1], k=5003))
    state, expected = 0, []
    for byte in data:
        state = finder.moves[state, finder.classes[byte]]
        expected.append(state)
    assert finder.states(data).tolist() == expected


@pytest.mark.parametrize("pattern", ["^a", "[^a]", r"\d", "a*?", "é"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_anchored(pattern)


def test_long_lived_state_propagates_across_lanes():
    automaton = compile_start_finder(["k *=", "q[ a]*z"])
    rng = random.Random(5)
    data = "".join(
        rng.choice("k=qz") + " " * rng.choice([0, 9, 40, 3000]) for _ in range(200)
    )
    expected, state = [], 0
    for symbol in data.encode().translate(automaton.classes):
        expected.append(state := automaton.moves[state, symbol])
    assert automaton.states(data.encode()).tolist() == expected
