"""Parse raw text into fields and numbers. Malformed input yields null instead of raising an error."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_SPACES = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACES))

# Stricter than a cast, which would also accept "12d", "NaN" and hexadecimal numbers.
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = rf"\A\p{{IsWhite_Space}}*+({_DECIMAL})\p{{IsWhite_Space}}*+\z"
_FIELD_WITH_QUOTES = r'((?:[^,"]++|"[^"]*+")*+),'
_LONG_LIMIT = float(2**63)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_in(value: Column, null_values: Iterable) -> Column:
    """Replace values that exactly match any of ``null_values`` with null."""
    return F.when(~value.isin(*null_values), value)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN, evaluating the input only once.
    return F.nanvl(number % math.inf, F.lit(None))


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, ignoring surrounding whitespace."""
    return finite(F.regexp_extract(text, _PADDED_DECIMAL, 1).try_cast("double"))


def to_money(text: Column) -> Column:
    """Parse an amount like ``to_number``, ignoring double quotes, dollar signs and thousands separators."""
    return to_number(F.translate(text, '"$,', ""))


def to_count(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero. Return 0 if it is missing or overflows 64 bits."""
    return F.coalesce(
        F.nullif(to_number(text), F.lit(_LONG_LIMIT)).try_cast("long"), F.lit(0)
    )


def first_integer(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a long, or null if it is missing or overflows 64 bits."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("long")


def prefix_before(text: Column, separator: str) -> Column:
    """Return the trimmed text before the first separator, or the whole trimmed text if there is none."""
    return strip(F.substring_index(text, separator, 1))


def split_fields(packed: Column) -> Column:
    """Split on every comma, even inside quotes. Null or empty input yields an empty array."""
    return F.when(packed != "", F.split(packed, ",")).otherwise(F.array())


def has_unbalanced_quotes(packed: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    return F.coalesce(F.regexp_count(packed, F.lit('"')) % 2 == 1, F.lit(False))


def split_quoted_fields(packed: Column) -> Column:
    """Split on commas outside double quotes and unquote the fields.

    Unbalanced quotes make field boundaries ambiguous, so such text is split on every comma.
    """
    fields = F.regexp_extract_all(
        F.concat(packed, F.lit(",")), F.lit(_FIELD_WITH_QUOTES), 1
    )
    is_quoted = packed.contains('"') & ~has_unbalanced_quotes(packed)
    return F.when(is_quoted, F.transform(fields, _unquote)).otherwise(
        split_fields(packed)
    )


def _unquote(field: Column) -> Column:
    is_quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
