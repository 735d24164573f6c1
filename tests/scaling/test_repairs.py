from rungboard.ladder import repairs
from tests.scaling.plans import get_plan_operators
from tests.support import assert_same_rows, day, create_df


def test_duplicates_are_dropped_and_counted_in_one_shuffle(spread_spark, capsys):
    early, late = day("2025-01-01"), day("2025-02-01")
    rows = [("T", late), ("T", early), ("U", late), (None, late), (None, late)]
    ledger_df = create_df(spread_spark, "tournament_id string, computed_on date", rows)
    repaired_df = repairs.repair_ledger(ledger_df)
    assert get_plan_operators(repaired_df, capsys).count("Exchange") == 1
    assert_same_rows(
        repaired_df.drop("action"), [("T", early, 1), ("U", late, 0), (None, late, 1)]
    )
    discarded_df = repairs.find_discarded_rows(ledger_df, repaired_df, "tournament_id")
    assert_same_rows(discarded_df, [("T", late), (None, late)])
