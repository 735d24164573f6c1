"""Detect licences by the Dice coefficient over word bigrams, using only DataFrame functions.

For bigram sets `A` and `B` the coefficient is `2 |A & B| / (|A| + |B|)`. Its upper bound,
`2 min(|A|, |B|) / (|A| + |B|)`, prunes templates that are much longer or shorter than a passage.
The same bound limits how many of a template's bigrams a match can lack, which allows prefix
filtering: a match must contain at least one of the template's longest bigrams, called its anchors.
Passages are joined to templates on these anchors only.

A licence may be a full text, a paragraph or a line, so each of these is a candidate passage. It may
also be embedded in other text, so a template-length window around each anchor is a candidate too.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rungboard.llm.license_templates import (
    NAMING_WORDS,
    NO_LICENSE,
    TEMPLATES,
    VARIANT_WORDS,
)

MAX_TEMPLATE_CHARS = 16_000_000

# Lines without a letter or digit, such as blank comment lines, end a paragraph.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
# Matches each identifier in an SPDX expression. Prefixing it with § makes it a single token.
SPDX_IDENTIFIER = (
    r"(?:spdx-license-identifier:|\G(?!\A)[ )]+(?:or|and) )[ \t(]*"
    r"([a-z0-9.-]*[a-z0-9])\+?(?: with [\w.-]+)?"
)
WORD = r"\p{L}++|\d++(?:\.\d++)?|§[a-z0-9.-]++"
# Text that varies between copies of the same licence: URLs, the copyright year and holder, and
# version formatting.
VARYING_PARTS = (
    r"https?://\S+|copyright +(?:\(c\)|©|\d{4})[^\n]{0,100}?(?=all rights|spdx|\. |\n|$)"
    r"|v(?:ersion)?+(?=\.?\s{0,80}\d)|\.0(?!\d)|-(?<=\d-)(?:only|or-later)"
)
SPELLING_VARIANTS = {
    "library general": "lesser general",
    "licenc": "licens",
    "noderivs": "noderivatives",
}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return one row per `doc_id` with `license`, `dice` and `licenses`.

    A passage matches a template if their Dice coefficient is at least `min_dice` and they have the
    same name, version and variant keywords, so an unknown variant is never labelled as a known
    licence. `licenses` lists all licences matched in a document; `license` is the one with the
    highest `dice`. Ties are broken by name in code point order, and `NO_LICENSE` ("All rights
    reserved") always ranks last.

    If nothing matches, as with null or empty text, `licenses` is empty and `license` and `dice` are
    null. Long texts are not truncated. Rows with the same id, including null, are treated as one
    document. Other columns are ignored regardless of their names, and empty input returns no rows.

    Args:
        templates: (licence name, template text) pairs, which are broadcast.
    """
    if (
        not 0 < min_dice <= 1
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"needs 0 < min_dice <= 1 and at most {MAX_TEMPLATE_CHARS} characters"
        )

    templates_df = _read_templates(documents.sparkSession, templates)
    matches = (
        _candidates(documents, _build_anchors(templates_df, min_dice), min_dice)
        .join(F.broadcast(templates_df), "template")
        .where(_is_same_variant(F.col("words"), F.col("template_marks")))
        .withColumn("bigrams", F.coalesce("bigrams", _bigram_hashes(F.col("words"))))
        .withColumn(
            "dice",
            F.expr(_dice_sql("size(array_intersect(bigrams, template_bigrams))")),
        )
        .where(F.col("dice") >= min_dice)
        .selectExpr(
            "doc_id",
            f"struct(license = '{NO_LICENSE}', -dice AS rank, license) AS found",
        )
    )
    all_documents = matches.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    return all_documents.groupBy("doc_id").agg(
        F.min("found")["license"].alias("license"),
        (-F.min("found")["rank"]).alias("dice"),
        F.sort_array(F.collect_set("found.license")).alias("licenses"),
    )


def _candidates(documents: DataFrame, anchors: DataFrame, min_dice: float) -> DataFrame:
    """Return the `words` of passages that contain a `template`'s anchor and pass its size filter.

    `bigrams` is left null for windows, since most of them are duplicates.
    """
    full_text = F.col("text")
    splits = (
        F.array(full_text),
        F.split(full_text, PARAGRAPH_BREAK),
        F.split(full_text, "\n"),
    )
    passages = (
        documents.select("doc_id", _normalise_text(F.col("text")).alias("text"))
        .select(
            "doc_id",
            F.posexplode(F.array_distinct(F.concat(*splits))).alias("place", "text"),
        )
        .select("doc_id", "place", _words(F.col("text")).alias("words"))
        .withColumns(
            {
                "bigrams": _bigram_hashes(F.col("words")),
                "used": F.array_distinct("words"),
            }
        )
    )
    window = "slice(words, greatest(at - lead, 0) + 1, length + least(at - lead, 0))"
    is_in_bounds = f"{_dice_sql('least(size(bigrams), template_size)')} >= {min_dice}D"
    candidates_sql = f"""array(
        IF(place = 0, struct({window} AS words, NULL AS bigrams), NULL),
        IF({is_in_bounds}, struct(used AS words, bigrams), NULL))"""
    return (
        _explode_bigrams(passages)
        .join(F.broadcast(anchors), "bigram")
        .selectExpr("doc_id", "template", f"inline({candidates_sql})")
        .where("words IS NOT NULL")
        .distinct()
    )


def _build_anchors(templates_df: DataFrame, min_dice: float) -> DataFrame:
    """Return each anchor `bigram` with its word offset (`lead`) and its template's `length`."""
    longest_first = "ORDER BY length(word || next_word) DESC, word, next_word"
    min_overlap = f"ceil(template_size * {min_dice / (2 - min_dice)}D - 1e-9)"
    bigrams = _explode_bigrams(
        templates_df.withColumnRenamed("template_words", "words")
    )
    ranked = bigrams.where("next_word IS NOT NULL").selectExpr(
        "template",
        "bigram",
        "at AS lead",
        "size(words) AS length",
        "template_size",
        f"dense_rank() OVER (PARTITION BY template {longest_first}) AS rank",
    )
    return ranked.where(f"rank <= template_size - {min_overlap} + 1").drop("rank")


def _dice_sql(overlap_sql: str) -> str:
    return f"2 * {overlap_sql} / (size(bigrams) + template_size)"


def _explode_bigrams(df: DataFrame) -> DataFrame:
    # A non-outer explode would make Spark add an empty-array filter that recomputes `words`.
    exploded = df.select("*", F.posexplode_outer("words").alias("at", "word"))
    pairs = exploded.withColumn("next_word", F.expr("get(words, at + 1)"))
    return pairs.withColumn("bigram", F.xxhash64("word", "next_word"))


def _is_same_variant(words: Column, keywords: Column) -> Column:
    """Check that a passage has all of a template's keywords and no other variant or version."""
    extra_words = F.array_except(words, keywords)
    has_version = F.exists(keywords, _is_number)
    differs = F.exists(
        extra_words, lambda w: w.isin(*VARIANT_WORDS) | _is_number(w) & has_version
    )
    return (F.size(F.array_except(keywords, words)) == 0) & ~differs


def _is_number(word: Column) -> Column:
    return word.rlike(r"\A\d")


def _normalise_text(text: Column) -> Column:
    """Lowercase, normalise spelling, tag SPDX ids and strip `VARYING_PARTS`, keeping newlines."""
    text = F.lower(text)
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    tagged = F.regexp_replace(text, SPDX_IDENTIFIER, " spdx §$1 ")
    return F.regexp_replace(tagged, VARYING_PARTS, "")


def _words(normalised: Column) -> Column:
    return F.regexp_extract_all(normalised, F.lit(WORD), 0)


def _bigram_hashes(words: Column) -> Column:
    """Return the distinct bigram hashes of an array of words."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))
    )


def _read_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    df = spark.range(0, 1, 1, 1).select(
        F.posexplode(template_array).alias("template", "pair")
    )
    name = F.col("pair")[0]
    text = F.col("pair")[1]
    words = F.col("template_words")
    keywords = F.filter(
        words, lambda w: w.isin(*NAMING_WORDS, *VARIANT_WORDS) | _is_number(w)
    )
    keywords = F.array_union(keywords, F.array_intersect(words, _words(F.lower(name))))
    return (
        df.withColumns(
            {"license": name, "template_words": _words(_normalise_text(text))}
        )
        .withColumns(
            {"template_bigrams": _bigram_hashes(words), "template_marks": keywords}
        )
        .withColumn("template_size", F.size("template_bigrams"))
        .drop("pair")
    )
