from rungboard.sources.exports import parse_export_lines
from tests.support import day, get_query_plan, table, collect_tuples


def test_unquotes_only_selected_fields(spark, capsys):
    file_metadata = {"export_date": day("2025-01-01"), "file_name": "f"}
    lines = [
        {**file_metadata, "line": line}
        for line in ("store,score_a", '"a,b"," 2"', "a,1,0")
    ]
    scores_df = parse_export_lines(table(spark, "export_lines", lines)).select(
        "row_seq", "score_a"
    )
    assert "lambdafunction" not in get_query_plan(scores_df, capsys)
    assert sorted(collect_tuples(scores_df)) == [(1, 2), (2, None)]
