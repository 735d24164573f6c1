"""What the queries return, stated once more in plain DuckDB SQL so that tests can compare the two.

`<name>.sql` computes the query or the shared step of that name. A first line `-- uses: a, b as c`
names other files that it reads as tables.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def _file(name: str):
    return files(__name__) / f"{name}.sql"


def has_statement(name: str) -> bool:
    """Whether SQL can state the result of a query."""
    return _file(name).is_file()


def build_statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    text = _file(name).read_text(encoding="utf-8")
    if not text.startswith(_USES_DIRECTIVE):
        return text
    header, _, body = text.partition("\n")
    used = (
        item.strip().split(" as ")
        for item in header.removeprefix(_USES_DIRECTIVE).split(",")
    )
    steps = ",\n".join(
        f"{names[-1]} AS MATERIALIZED (\n{build_statement(names[0])})" for names in used
    )
    return f"WITH {steps}\nSELECT * FROM (\n{body})\n"
