"""Display formatting for names and ratings, and normalization of manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_name(name: Column | str) -> Column:
    """Title case by Unicode word boundaries: "ana-maría D'ARO" becomes "Ana-María D'aro"."""
    return F.initcap(F.collate(name, "UNICODE")).cast("string")


def format_rating(rating: Column | str) -> Column:
    """Round a rating to one decimal place using half-even rounding."""
    return F.bround(rating, 1)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove accents and extra whitespace. Null becomes an empty string.

    Spark has no built-in canonical decomposition, so this calls the ICU library that it bundles
    for collations.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(name, F.lit("")),
        F.lit(False),
    )
    unaccented = F.lower(F.regexp_replace(decomposed, r"\p{M}", ""))
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))


def normalize_team(team: Column | str) -> Column:
    """Trim and lowercase a team name, or return null if it is blank or null."""
    return F.nullif(F.lower(F.trim(team)), F.lit(""))
