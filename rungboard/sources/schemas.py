"""Explicit schemas for all input tables. Schema inference is never used.

Ids are strings to preserve leading zeros. `row_seq` is a row's position in its file; deduplication
keeps the row with the lowest `row_seq` for each key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


MATCH_FIELDS = {
    "tournament_id": TEXT,
    "tournament_name": TEXT,
    "store": TEXT,
    "status": TEXT,
    "game": TEXT,
    "format": TEXT,
    "round_no": INT,
    "player_a": TEXT,
    "player_b": TEXT,
    "name_a": TEXT,
    "name_b": TEXT,
    "faction_a": TEXT,
    "faction_b": TEXT,
    "score_a": INT,
    "score_b": INT,
}

SCHEMAS = {
    "raw_matches": _build_schema(row_seq=LONG, export_date=DATE, **MATCH_FIELDS),
    "export_lines": _build_schema(
        row_seq=LONG, export_date=DATE, file_name=TEXT, line=TEXT
    ),
    "players": _build_schema(row_seq=LONG, player=TEXT, name=TEXT, team=TEXT),
    "entries": _build_schema(
        tournament_id=TEXT,
        tournament_name=TEXT,
        event_date=DATE,
        week=DATE,
        store=TEXT,
        status=TEXT,
        game=TEXT,
        format=TEXT,
        player=TEXT,
        faction=TEXT,
    ),
    "results": _build_schema(
        tournament_id=TEXT,
        round_no=INT,
        player_a=TEXT,
        player_b=TEXT,
        score_a=INT,
        score_b=INT,
    ),
    "ratings": _build_schema(row_seq=LONG, version=DATE, player=TEXT, rating=DOUBLE),
    "ledger": _build_schema(tournament_id=TEXT, computed_on=DATE),
    "stores": _build_schema(
        row_seq=LONG,
        store=TEXT,
        region=TEXT,
        city=TEXT,
        district=TEXT,
        address=TEXT,
        contact=TEXT,
        website=TEXT,
        opening_hours=TEXT,
        notes=TEXT,
    ),
}

STATE_TABLES = ("players", "entries", "results", "ratings", "ledger")
STORED_TABLES = (*STATE_TABLES, "stores")

ENTRY_KEY = ["tournament_id", "player"]
MATCH_KEY = ["tournament_id", "round_no", "player_a", "player_b"]
ENTRY_COLUMNS = SCHEMAS["entries"].fieldNames()
RESULT_COLUMNS = SCHEMAS["results"].fieldNames()

# Column aliases used when rows from several tables are combined into one listing.
LISTING_COLUMN_ALIASES = {
    "player_a": "player",
    "tournament_name": "name",
    "version": "row_date",
    "event_date": "row_date",
    "computed_on": "row_date",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def check_schema(table_name: str, df: DataFrame) -> None:
    """Raise `SchemaMismatchError` unless `df` has exactly the declared column names and types."""
    expected = {
        (field.name, field.dataType.simpleString()) for field in SCHEMAS[table_name]
    }
    actual = set(df.dtypes)
    if actual != expected:
        missing = sorted(expected - actual)
        unexpected = sorted(actual - expected)
        raise SchemaMismatchError(
            f"{table_name}: missing {missing}, unexpected {unexpected}"
        )
