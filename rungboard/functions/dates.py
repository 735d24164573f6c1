"""Date expressions for tournaments, rating periods and versions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rungboard.config import MAX_IDLE_DAYS

# Matches the first digit sequence if it has exactly eight digits (year 0001 or later) or six.
_DATE_DIGITS = r"^[^0-9]*+((?!0000)[0-9]{8}|[0-9]{6})(?![0-9])"

# Match the innermost `export_date=` partition folder and each date in a file name (yyyy-MM-dd,
# yy_MM_dd or yyyyMMdd). The lookahead allows overlapping matches in case the first is invalid.
_DATED_FOLDER = r"(?s).*/export_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_DATE_FORMS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:20)?[0-9]{2}_[0-9]{2}_[0-9]{2}|[0-9]{8}"
_DATE_IN_NAME = rf"(?<![0-9])(?!0000)(?=({_DATE_FORMS})(?![0-9]))"


def parse_tournament_date(tournament_id: Column | str) -> Column:
    """Parse the yyyyMMdd or yyMMdd (20yy) date in a tournament id, or return null on failure."""
    # An id with no match is padded to 2020-20-20, which casts to null like any other invalid date.
    digits = F.lpad(F.regexp_extract(tournament_id, _DATE_DIGITS, 1), 8, "20")
    return _parse_compact_date(digits)


def parse_upload_date(path: Column | str) -> Column:
    """The date of a file's `export_date=` folder, else the first real one in its name, if any."""

    def parse_date(date_str: Column) -> Column:
        return _parse_compact_date(F.lpad(F.translate(date_str, "-_", ""), 8, "20"))

    name_matches = F.regexp_extract_all(
        F.substring_index(path, "/", -1), F.lit(_DATE_IN_NAME), 1
    )
    folder_date = F.regexp_extract(path, _DATED_FOLDER, 1).try_cast("date")
    return F.coalesce(
        folder_date, F.get(F.array_compact(F.transform(name_matches, parse_date)), 0)
    )


def _parse_compact_date(digits: Column) -> Column:
    """Parse yyyyMMdd with a cast, so the session's time parser policy has no effect."""
    dash = F.lit("-")
    return F.overlay(F.overlay(digits, dash, 7, 0), dash, 5, 0).try_cast("date")


def date_literal(value: date | None) -> Column:
    """Return a date-typed literal, even when the value is None."""
    return F.lit(value and value.isoformat()).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer, or 0 if the date is null."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))


def shift_weeks(date_col: Column | str, weeks: Column | int) -> Column:
    """Add a number of weeks to a date."""
    return F.date_add(date_col, 7 * weeks)


def to_date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def parse_date_key(date_key: Column) -> Column:
    """Parse a yyyyMMdd number or string as a date, or return null if invalid."""
    return _parse_compact_date(F.format_string("%08d", date_key.try_cast("int")))


def is_active(
    last_played: Column, as_of: date, max_idle_days: int = MAX_IDLE_DAYS
) -> Column:
    """Check whether a player last played no more than `max_idle_days` before `as_of`."""
    return last_played >= F.date_sub(date_literal(as_of), max_idle_days)
