"""Reading physical plans."""

import re

from pyspark.sql import DataFrame


def get_plan_operators(rows: DataFrame, capsys) -> list[str]:
    """A plan's operators from the top down, without those that only reshape or filter rows."""
    capsys.readouterr()
    rows.explain()
    steps = re.findall(r"(?m)^[ :+-]*(?:\*\(\d+\) )?(\w+)", capsys.readouterr().out)
    return [
        step for step in steps if step not in ("Project", "Filter", "ColumnarToRow")
    ]


def record_plan_operators(monkeypatch, capsys, owner, name: str) -> list[list[str]]:
    """Note `steps_of` the table that a function is given, at each call."""
    original, plans = getattr(owner, name), []

    def recording(*args, **kwargs):
        plans.append(
            get_plan_operators(
                next(arg for arg in args if isinstance(arg, DataFrame)), capsys
            )
        )
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, recording)
    return plans
