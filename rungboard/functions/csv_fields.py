"""Strict parsing and encoding of the fields in a CSV record.

`from_csv` requires a fixed column order and silently repairs invalid quoting. Column order varies
between uploads and malformed lines must be reported, so lines are validated and split with regexes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType

from rungboard.functions.dates import parse_date_key

NULL_TOKEN = "NA"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching time linear and stack depth constant regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def get_structure_error(fields: Column, expected_count: Column) -> Column:
    """Return the quoting or field-count error for a `split_fields` result, or null if valid."""
    quoting_error = F.when(fields.isNull(), "broken_quoting")
    return quoting_error.when(
        F.array_size(fields) != expected_count, "wrong_field_count"
    )


def ends_in_open_field(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside an unterminated quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z')


def field_text(field: Column) -> Column:
    """Unquote a field and trim leading and trailing spaces and tabs."""
    return F.btrim(_unquote_or_null(field).otherwise(field), F.lit(" \t"))


def unquote_field(field: Column) -> Column:
    """Unquote a field without trimming. Only unquoted empty or `NULL_TOKEN` fields become null."""
    return _unquote_or_null(field).otherwise(normalize_null_text(field))


def encode_field(text: Column, always_quoted: bool = False) -> Column:
    """Encode text as a CSV field that round-trips through `unquote_field`.

    Quotes are added only where required, unless `always_quoted` is set.
    """
    needs_quotes = (
        F.lit(always_quoted) | text.isin("", NULL_TOKEN) | text.rlike('[",\r\n]')
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted), text, F.lit(NULL_TOKEN))


def _unquote_or_null(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted)


def normalize_null_text(text: Column) -> Column:
    """Convert empty strings and `NULL_TOKEN` to null."""
    return F.when(~text.isin("", NULL_TOKEN), text)


def int_value(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null on failure."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("int"))


def date_value(text: Column) -> Column:
    """Parse a yyyy-MM-dd or yyyyMMdd string as a date, or return null if invalid."""
    iso_date = F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
    return iso_date.when(text.rlike(r"\A[0-9]{8}\z"), parse_date_key(text))


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast field text to `data_type`, or return null if the cast fails."""
    parsers = {IntegerType(): int_value, DateType(): date_value}
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )
