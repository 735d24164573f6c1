from rungboard.operators.graph import page_rank
from rungboard.sources.scratch import Iterate
from tests.scaling.plans import record_plan_operators
from tests.support import assert_same_rows, create_df


def test_iteration_shuffles_scores_but_not_edges(spread_spark, monkeypatch, capsys):
    plans = record_plan_operators(monkeypatch, capsys, Iterate, "advance")
    edges_df = create_df(
        spread_spark, "player int, opponent int, weight long", [(1, 2, 3), (2, 1, 0)]
    )
    assert_same_rows(
        page_rank(edges_df, passes=1, damping=0.5), [(1, 0.375), (2, 0.625)]
    )
    assert plans[-1].count("Exchange") == 2
