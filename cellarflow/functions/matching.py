"""Match personas to wines on four facets: country, color, price and alcohol.

Three compact integer encodings keep the comparison cheap at any table size:

* a **profile** encodes a wine's four attributes. Cleaned data has only 450 possible profiles.
* a **taste** encodes a persona's four preferences. Values that cannot match a wine (nulls,
  misspellings, unlisted countries) share one unknown category. There are 1,056 possible tastes.
* a **pattern** is a bitmask of the four match flags for a taste and a profile. There are 16.

The content model depends only on a user's taste and a wine's profile, so jobs operate on these
fixed sets and avoid a cross join of users and wines.
"""

import itertools
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarflow.functions.labels import case_when
from cellarflow.presets import ATTRIBUTES, FACETS, FLAGS, PREFERENCES

N_TASTES = math.prod(len(facet.values) + 1 for facet in FACETS)
N_PATTERNS = 2 ** len(FACETS)
MATCH_COUNTS = tuple(range(len(FACETS) + 1))

_DIGIT_BITS = 4
_DIGIT_MASK = 2**_DIGIT_BITS - 1


def match_flags() -> dict[str, Column]:
    """Return a 0/1 flag per facet comparing the persona and wine columns. A null on either side gives 0."""
    return {
        facet.flag: F.when(
            F.col(facet.preference) == F.col(facet.attribute), 1
        ).otherwise(0)
        for facet in FACETS
    }


def taste_code() -> Column:
    """Encode the four persona columns as a taste code."""
    return _encode_facets(PREFERENCES)


def profile_code() -> Column:
    """Encode the four attribute columns of a cleaned catalog as a profile code."""
    return _encode_facets(ATTRIBUTES)


def all_taste_codes() -> Column:
    """Return an array of all possible taste codes."""
    return _enumerate_codes(lowest_digit=0)


def all_profile_codes() -> Column:
    """Return an array of all possible profile codes."""
    return _enumerate_codes(lowest_digit=1)


def match_pattern(taste: Column, profile: Column) -> Column:
    """Compute the match pattern for a taste and a profile. No flags are set if either is null."""
    diff_bits = taste.bitwiseXOR(profile)
    return _sum_columns(
        F.when(
            diff_bits.bitwiseAND(_DIGIT_MASK << i * _DIGIT_BITS) == 0, 1 << i
        ).otherwise(0)
        for i in range(len(FACETS))
    )


def encode_match_flags() -> Column:
    """Pack the four flag columns into a match pattern."""
    return _sum_columns(F.col(flag) * (1 << i) for i, flag in enumerate(FLAGS))


def decode_match_flags(pattern: Column) -> list[Column]:
    """Unpack a match pattern into the four named flag columns."""
    return [
        F.getbit(pattern, F.lit(i)).cast("int").alias(flag)
        for i, flag in enumerate(FLAGS)
    ]


def match_count(pattern: Column) -> Column:
    """Count the flags set in a match pattern."""
    return F.bit_count(pattern)


def similarity(n_matches: Column) -> Column:
    """Return the fraction of facets that match."""
    return n_matches / len(FACETS)


def _encode_facets(columns: Iterable[str]) -> Column:
    """Encode each facet as one digit: the value's 1-based index in ``facet.values``, or 0 if not found."""
    digits = []
    for i, (facet, name) in enumerate(zip(FACETS, columns, strict=True)):
        column = F.col(name)
        cases = (
            (column == value, digit << i * _DIGIT_BITS)
            for digit, value in enumerate(facet.values, 1)
        )
        digits.append(case_when(cases, 0))
    return _sum_columns(digits)


def _enumerate_codes(lowest_digit: int) -> Column:
    combinations = itertools.product(
        *(range(lowest_digit, len(facet.values) + 1) for facet in FACETS)
    )
    codes = (
        sum(digit << i * _DIGIT_BITS for i, digit in enumerate(digits))
        for digits in combinations
    )
    return F.expr(f"array({', '.join(map(str, codes))})")


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)
