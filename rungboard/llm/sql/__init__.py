"""DuckDB SQL reference implementations of selected operators, used to verify results in tests."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement, which queries the `documents` table."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
