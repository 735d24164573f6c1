from rungboard.jobs import models
from rungboard.learning.outcomes import FULL_OUTCOME_MODEL, OUTCOME_MODELS
from rungboard.sources.scratch import materialize
from tests.scaling.plans import get_plan_operators
from tests.support import assert_same_rows


def test_each_fold_is_read_once_for_all_models(spark, capsys):
    train_df = spark.range(24, numPartitions=1).selectExpr(
        "id",
        "1400D + id AS rating",
        "'f' AS faction",
        "array('win', 'draw', 'lose')[int(id % 3)] AS target",
        "int(id % 2) AS fold",
    )
    cells_df = materialize(FULL_OUTCOME_MODEL.cells(train_df, "fold"))
    predictions_df = models._predict_out_of_fold(train_df, cells_df, 2)
    assert get_plan_operators(predictions_df, capsys).count("Range") == 2
    expected = [(name, n) for name in OUTCOME_MODELS for n in range(24)]
    assert_same_rows(predictions_df.where("p_win > 0").select("model", "id"), expected)
