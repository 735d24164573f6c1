from rungboard.learning import strengths
from tests.support import assert_same_rows, crash_at_call, collect_tuples


def make_rated_matches(spark, count: int):
    return spark.range(count).selectExpr(
        "string(id % 3) AS faction_a",
        "string(id % 4) AS faction_b",
        "1400D + id % 301 AS rating_a",
        "1500D AS rating_b",
        "int(id % 3 + id % 5) AS score_a",
        "3 AS score_b",
    )


def test_fit_converges_in_few_iterations_on_large_input(spark, monkeypatch):
    gradient_calls = crash_at_call(monkeypatch, strengths, "_pull_and_stiffness", 0)
    assert (
        strengths.fit_faction_strength(make_rated_matches(spark, 100_000)).count() == 4
    )
    assert 0 < len(gradient_calls) <= 7


def test_joint_and_per_faction_updates_converge_to_same_strengths(spark, monkeypatch):
    joint_strengths = collect_tuples(
        strengths.fit_faction_strength(make_rated_matches(spark, 12))
    )
    monkeypatch.setattr(strengths, "MAX_JOINT_FACTIONS", 3)
    assert_same_rows(
        strengths.fit_faction_strength(make_rated_matches(spark, 12)), joint_strengths
    )
