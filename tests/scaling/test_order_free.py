from rungboard.learning.strengths import fit_order_independent_ratings
from rungboard.sources.scratch import Iterate
from tests.scaling.plans import record_plan_operators
from tests.season import match
from tests.support import table


def test_iteration_uses_one_shuffle(spread_spark, monkeypatch, capsys):
    plans = record_plan_operators(monkeypatch, capsys, Iterate, "advance")
    fit_order_independent_ratings(
        table(spread_spark, "results", [match("T", "x", "y"), match("T", "y", "z")])
    )
    assert plans[-1].count("Exchange") == 1
