import pytest
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE, RatingRule
from rungboard.functions import csv_fields, dates, rating, text
from tests.support import day, create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input to its expected value."""

    def assert_expression(ddl: str, expression, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        actual = [
            row[0] for row in create_df(spark, ddl, inputs).select(expression).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_expression


def test_tournament_date_is_parsed_from_first_digit_sequence(check):
    dated = {
        "T20250316-002": day("2025-03-16"),
        "TR240924-1": day("2024-09-24"),
        "991231": day("2099-12-31"),
        "000229x": day("2000-02-29"),
        "00010101": day("0001-01-01"),
        "a\n٢20240229": day("2024-02-29"),
    }
    undated = [
        "T20240231-1",
        "T2-20250123",
        "T202501231",
        "2025012",
        "00000101",
        "abc",
        "",
        None,
    ]
    check(
        "id string", dates.parse_tournament_date("id"), dated | dict.fromkeys(undated)
    )


def test_weeks_run_from_monday_to_sunday(check):
    weeks = {day("2024-08-04"): day("2024-07-29"), day("2024-08-05"): day("2024-08-05")}
    check("d date", dates.week_start("d"), weeks)
    check("d date", dates.shift_weeks("d", -1), {day("2025-01-01"): day("2024-12-25")})


def test_date_keys_round_trip(check):
    check("d date", dates.to_date_key("d"), {day("2024-08-01"): 20240801, None: None})
    check(
        "n int",
        dates.parse_date_key(F.col("n")),
        {20240801: day("2024-08-01"), 20241301: None},
    )
    check(
        "n string",
        dates.parse_date_key(F.col("n")),
        {"20240801": day("2024-08-01"), "x": None},
    )


def test_activity_window_is_91_days_inclusive(check):
    active = dates.is_active(F.col("d"), day("2024-11-19"))
    check("d date", active, {day("2024-08-20"): True, day("2024-08-19"): False})


def test_rating_delta_for_equally_rated_players(check):
    delta = 40 * rating.side_a_delta_per_k(F.lit(1400.0), F.lit(1400.0), UPDATE_RULE)
    cases = {
        (2, 0): 20,
        (1, 0): 20,
        (2, 1): 15,
        (3, 2): 15,
        (1, 1): 0,
        (0, 0): 0,
        (1, 2): -15,
    }
    edge_cases = {(-1, 0): -20, (2**31 - 1, -(2**31)): 20}
    check("score_a int, score_b int", delta, cases | edge_cases)


def test_expected_score_is_finite_for_any_rating_difference(check):
    expected = F.round(
        rating.expected_score(F.col("r"), F.lit(1400.0), UPDATE_RULE.scale), 4
    )
    check("r double", expected, {1600.0: 0.6, 1e9: 1.0, -1e9: 0.0})


def test_k_factor_halves_at_40_games(check):
    check(
        "n long", rating.k_factor(F.col("n"), UPDATE_RULE), {None: 40, 39: 40, 40: 20}
    )


def test_match_with_zero_games_counts_as_one(check):
    games = {(2, 1): 3, (0, 0): 1, (1, -1): 1, (-1, 0): -1, (2**31 - 1, 1): 2**31}
    check("a int, b int", rating.match_games(F.col("a"), F.col("b")), games)


def test_rating_rule_requires_positive_scale():
    with pytest.raises(ValueError):
        RatingRule(scale=0)


def test_name_and_rating_formatting(check):
    names = {
        "ana-maría  D'ARO": "Ana-María  D'aro",
        "иван ПЕТРОВ": "Иван Петров",
        None: None,
    }
    check("name string", text.format_name("name"), names)
    check(
        "r double",
        text.format_rating("r"),
        {1400.25: 1400.2, 1400.75: 1400.8, 1500.04: 1500.0},
    )


def test_normalize_name_ignores_case_accents_and_whitespace(check):
    cases = {" ÑANDÚ\t\n Sur ": "nandu sur", "Ñandú sur": "nandu sur", None: ""}
    check("name string", text.normalize_name("name"), cases | {"a b": "a b", "́ ": ""})


def test_quotes_are_only_allowed_in_fully_quoted_fields(check):
    fields = F.transform(csv_fields.split_fields(F.col("line")), csv_fields.field_text)
    valid = {"a,,b,": ["a", "", "b", ""], '"a,""b"""," c\t",""': ['a,"b"', "c", ""]}
    long_line = {'"' + '""' * 50_000 + '",x': ['"' * 50_000, "x"]}
    malformed = dict.fromkeys(['a"b,c', '"a"b,c', ' "a",b', '"a,b', '"a"",b'])
    check("line string", fields, valid | long_line | malformed)


def test_int_value_accepts_only_ascii_integers_in_int32_range(check):
    valid = {"+2": 2, "-2147483648": -(2**31), "0000000000007": 7}
    invalid = dict.fromkeys(["2147483648", "1.0", "1e1", "٢", "-", "2\n", ""])
    check("t string", csv_fields.int_value(F.col("t")), valid | invalid)
