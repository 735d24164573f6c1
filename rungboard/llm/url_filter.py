"""Allow or block pages by URL, using only built-in DataFrame functions.

Explicit rules take precedence. All other URLs are classified by a logistic regression on hashed
character n-grams of the host and path. The model is a single array, sized by the hash space and
embedded in the query plan. Classification is therefore a projection and needs no shuffle,
regardless of how many pages a host has.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.functions.evaluation import with_pushdown_barrier
from rungboard.llm.labelled import minimise
from rungboard.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
MAX_HASH_BITS = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_PARTS = "host", "path"
_PROBABILITY_EXPR = "(1 + tanh(logit / 2)) / 2"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or self.host != self.host.lower():
            raise ValueError(
                f"a rule says '{ALLOW}' or '{BLOCK}' of a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFeatures:
    """Character n-grams of the given `sizes`, hashed into `2 ** hash_bits` slots."""

    sizes: tuple[int, ...] = (3, 4, 5)
    hash_bits: int = 16

    def __post_init__(self):
        if min(self.sizes, default=0) < 1 or not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"needs positive sizes and 1 to {MAX_HASH_BITS} hash_bits")

    @property
    def slots(self) -> int:
        return 1 << self.hash_bits

    def added_to(self, urls: DataFrame) -> DataFrame:
        """Add `host_slots` and `path_slots`, the distinct hash slots of each part's n-grams."""
        return urls.withColumns(
            {f"{part}_slots": self._slots_of(part) for part in _URL_PARTS}
        )

    def _slots_of(self, part: str) -> Column:
        def hash_ngrams(chars: Column, size: int) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(chars) - size + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda start: hash_to_slot(F.slice(chars, start, size))
            )

        def hash_to_slot(ngram: Column) -> Column:
            return F.pmod(F.hash(F.lit(part), ngram), F.lit(self.slots))

        def hash_all_ngrams(chars: Column) -> Column:
            return F.array_distinct(
                F.concat(*(hash_ngrams(chars, size) for size in self.sizes))
            )

        chars = F.split(F.concat(F.lit("^"), _ascii_lower(F.col(part)), F.lit("$")), "")
        # Bind `chars` to a lambda variable so the split is evaluated once instead of per n-gram.
        return F.transform(F.array(chars), hash_all_ngrams)[0]


@dataclass(frozen=True)
class UrlModel:
    """A fitted, picklable URL classifier: one weight per hash slot, followed by the intercept."""

    features: UrlFeatures
    weights: np.ndarray

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each page, returning `page_id`, `host`, `path`, `rule`, `verdict` and `score`.

        The host runs from the first '://' to the next '/', '?' or '#', with A-Z lowercased. The
        path runs from there to the next '?' or '#'. The matching rule with the longest name sets
        the verdict, with ties broken by list order. If no rule matches, `rule` is null and the page
        is blocked when its `score` (the predicted block probability) exceeds the threshold.

        A URL that is null or lacks '://' is scored with an empty host and path. Long URLs are not
        truncated. Duplicate rows and null ids are preserved, other columns are ignored regardless
        of name, and empty input returns no rows.
        """
        classified = self._judged(
            pages.select("page_id", *_split_url()), rules, threshold
        )
        return classified.select("page_id", *_URL_PARTS, "rule", "verdict", "score")

    def keep_allowed(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Filter to the pages that `judge` allows, preserving all columns."""
        urls = pages.select(F.struct("*").alias("page"), *_split_url())
        classified = self._judged(urls, rules, threshold)
        return classified.where(F.col("verdict") == ALLOW).select("page.*")

    def _judged(
        self, urls: DataFrame, rules: Sequence[UrlRule], threshold: float
    ) -> DataFrame:
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        rule_conditions = [
            (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
        ]
        rule_names = (
            F.when(condition, rule.name) for condition, rule in rule_conditions
        )
        rule_verdicts = (
            F.when(condition, rule.verdict) for condition, rule in rule_conditions
        )
        model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
        return (
            self.features.added_to(urls)
            .withColumn("logit", with_pushdown_barrier(_logit(self.weights)))
            .withColumn("score", F.expr(_PROBABILITY_EXPR))
            .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
            .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
        )


def fit_url_model(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    ridge: float = 0.003,
    tolerance: float = 1e-3,
) -> UrlModel:
    """Fit a model on all rows of a DataFrame with `url` and `label` (1 = block, 0 = allow).

    Each optimization step runs one aggregation to compute the loss and gradient. Rows with any
    other label are ignored, duplicates count once per occurrence, and URLs are parsed as in
    `judge`. If there are no training rows, every URL scores 0.5.

    Args:
        ridge: L2 regularization strength.
        tolerance: Stop when a step's relative improvement in loss falls below this value.
    """
    valid_rows = labelled_urls.select(*_split_url(), F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    examples = features.added_to(valid_rows.groupBy(*_URL_PARTS, "label").count()).drop(
        *_URL_PARTS
    )
    weights = np.zeros(features.slots + 1)
    with Scratch(labelled_urls.sparkSession) as scratch:
        used_slots, examples = _reindex_features(scratch.keep(examples), features)
        objective = partial(_loss_and_gradient, scratch.keep(examples), ridge)
        weights[[*used_slots, -1]] = minimise(objective, len(used_slots) + 1, tolerance)
    return UrlModel(features, weights)


def _reindex_features(
    examples: DataFrame, features: UrlFeatures
) -> tuple[list[int], DataFrame]:
    """Return the used slots and the examples reindexed into that list, reducing dimensionality."""
    distinct_slots = examples.selectExpr(
        "explode(concat(host_slots, path_slots))"
    ).distinct()
    used_slots = sorted(slot for (slot,) in distinct_slots.collect())
    slot_to_index = _array_literal(
        np.searchsorted(used_slots, np.arange(features.slots)), "int"
    )
    columns = (f"{part}_slots" for part in _URL_PARTS)
    return used_slots, examples.withColumns(
        {c: F.transform(c, lambda s: slot_to_index[s]) for c in columns}
    )


def _loss_and_gradient(
    examples: DataFrame, ridge: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    intercept_slot = len(weights) - 1
    loss_slot = len(weights)
    error_expr = f"count * ({_PROBABILITY_EXPR} - label) AS error"
    loss_expr = (
        "count * (greatest(logit, 0) + log1p(exp(-abs(logit))) - label * logit) AS loss"
    )
    terms_expr = f"""inline(array(
        struct(host_slots AS slots, error / sqrt(size(host_slots)) AS term),
        struct(path_slots AS slots, error / sqrt(size(path_slots)) AS term),
        struct(array({intercept_slot}) AS slots, error AS term),
        struct(array({loss_slot}) AS slots, loss AS term)))"""
    scored = examples.withColumn("logit", _logit(weights)).selectExpr(
        "*", error_expr, loss_expr
    )
    terms_by_slot = (
        scored.selectExpr(terms_expr)
        .selectExpr("explode(slots) AS slot", "term")
        .groupBy("slot")
    )
    sums = np.zeros(loss_slot + 1)
    for slot, total in terms_by_slot.sum("term").collect():
        sums[slot] = total
    # The intercept is not regularized, so a URL unlike any training example gets the base rate.
    penalized = np.append(weights[:-1], 0.0)
    return (
        sums[loss_slot] + ridge * (penalized @ penalized),
        sums[:loss_slot] + 2 * ridge * penalized,
    )


def _split_url() -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _logit(weights: np.ndarray) -> Column:
    """Compute the logit, L2-normalizing host and path separately so long paths cannot dominate."""
    coefficients = _array_literal(weights[:-1], "double")

    def add_part(logit: Column, slots: Column) -> Column:
        total = F.aggregate(
            slots, F.lit(0.0), lambda acc, slot: acc + coefficients[slot]
        )
        return logit + total / F.sqrt(F.size(slots))

    return F.aggregate(
        F.array("host_slots", "path_slots"), F.lit(float(weights[-1])), add_part
    )


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build an array literal as a single plan node; `lit` would create one node per element."""
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")
