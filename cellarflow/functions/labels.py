"""Map numeric values and free text to standard categorical labels."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarflow import presets


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def bucketize(
    value: Column,
    cuts: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the label of the first cut point greater than the value, or the last label if there is none."""
    cases = [
        (value < upper_bound, label)
        for upper_bound, label in zip(cuts, labels[:-1], strict=True)
    ]
    return case_when([(value.isNull(), null_label), *cases], labels[-1])


def price_level(
    price: Column, cuts: Sequence[float] = presets.PRICE_THRESHOLDS
) -> Column:
    """Bucket a price as low, medium or high. Null defaults to medium."""
    return bucketize(price, cuts, presets.LEVELS, presets.DEFAULT_LEVEL)


def abv_level(
    abv: Column,
    cuts: Sequence[float] = presets.ABV_THRESHOLDS,
    lowest_known: float = presets.MIN_VALID_ABV,
) -> Column:
    """Bucket ABV as low, medium or high. Values too low for a wine are treated as missing and default to medium."""
    return bucketize(
        abv,
        (lowest_known, *cuts),
        (presets.DEFAULT_LEVEL, *presets.LEVELS),
        presets.DEFAULT_LEVEL,
    )


def label_by_keyword(
    text: Column, rules: Mapping[str, Sequence[str]], default: str | None = None
) -> Column:
    """Return the first label, in rule order, with a keyword that is a case-sensitive substring of the text."""
    cases = (
        (text.contains(keyword), label)
        for label, keywords in rules.items()
        for keyword in keywords
    )
    return case_when(cases, default)


def color_label(text: Column, default: str | None = presets.DEFAULT_COLOR) -> Column:
    """Normalize raw color text to a standard color label.

    Apply this to raw text only. It is not idempotent: the rosé keywords are lowercase, so they
    do not match the standard rosé label.
    """
    return label_by_keyword(text, presets.COLOR_KEYWORDS, default)


def normalize_country(
    lowercase_text: Column, default: str | None = presets.DEFAULT_COUNTRY
) -> Column:
    """Normalize location text to a standard country name.

    The input must already be lowercase, which avoids repeating the conversion for every keyword.
    """
    rules = {
        country: [name.lower() for name in names]
        for country, names in presets.COUNTRY_KEYWORDS.items()
    }
    return label_by_keyword(lowercase_text, rules, default)


def match_country_keyword(lowercase_text: Column) -> Column:
    """Return the keyword matched by ``normalize_country``, or null if it falls back to the default."""
    return label_by_keyword(
        lowercase_text, {name: [name.lower()] for name in presets.PLACE_NAMES}
    )


def argmax(values_by_key: Mapping[Any, Column]) -> Column:
    """Return the key with the largest value, breaking ties by smallest key."""
    max_value = F.greatest(*values_by_key.values())
    return case_when(
        (values_by_key[key] == max_value, key) for key in sorted(values_by_key)
    )
