from rungboard.operators.sampling import split_with_folds
from tests.scaling.plans import get_plan_operators
from tests.support import assert_same_rows


def test_deduplication_reuses_sampling_shuffle(spread_spark, capsys):
    df = spread_spark.range(300).selectExpr(
        "nullif(id % 90, 7) AS n", "nullif(id % 3, 0) kind"
    )
    split_args = "kind", 0.75, 1, 5, 2
    fused_df = split_with_folds(df, *split_args, distinct=True)
    two_step_df = split_with_folds(df.distinct(), *split_args)
    shuffles = [
        get_plan_operators(split_df, capsys).count("Exchange")
        for split_df in (fused_df, two_step_df)
    ]
    assert shuffles[0] < shuffles[1]
    assert_same_rows(fused_df, two_step_df)
