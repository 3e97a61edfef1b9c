"""Parse raw comma-delimited shop lines into the typed listings catalog used for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import labels, parsing
from cellarflow.sources.schemas import SHOP_FIELDS

# Origins have the format "<variety> from <place>". An origin with only a place name has no variety.
_ORIGIN_SEPARATOR = " from "
_NOT_VARIETIES = sorted({"", *presets.COUNTRIES, *presets.PLACE_NAMES})


def unpack_lines(lines: DataFrame, honor_quotes: bool = False) -> DataFrame:
    """Replace ``packed`` with its nine string fields and ``n_fields``, the actual field count.

    Extra fields are dropped; missing and empty fields become null. Unless ``honor_quotes`` is set, a
    comma inside quotes is also treated as a delimiter and shifts the remaining fields.
    """
    split = parsing.split_quoted_fields if honor_quotes else parsing.split_fields
    fields = {
        name: F.nullif(F.get("_fields", index), F.lit(""))
        for index, name in enumerate(SHOP_FIELDS)
    }
    return (
        lines.withColumn("_fields", split(F.col("packed")))
        .withColumns({**fields, "n_fields": F.size("_fields")})
        .drop("packed", "_fields")
    )


def parse_lines(lines: DataFrame, honor_quotes: bool = False) -> DataFrame:
    """Unpack the lines and parse price, average rating, rating count and ABV as numbers."""
    return unpack_lines(lines, honor_quotes).withColumns(
        {
            "price": parsing.to_money(F.col("price")),
            "avg_rating": parsing.to_number(F.col("avg_rating")),
            "n_ratings": parsing.to_count(F.col("n_ratings")),
            "abv": parsing.to_number(F.col("abv")),
        }
    )


def clean_listings(lines: DataFrame) -> DataFrame:
    """Return one listing per line, with its variety and the four attributes used for persona matching.

    This is a pure projection, so it also works on streaming DataFrames.
    """
    parsed = parse_lines(lines).withColumns(
        {
            "_place": F.lower("origin"),
            "_grape": parsing.prefix_before(F.col("origin"), _ORIGIN_SEPARATOR),
        }
    )
    return parsed.select(
        "line_no",
        "wine_name",
        parsing.null_if_in(F.col("_grape"), _NOT_VARIETIES).alias("variety"),
        labels.normalize_country(F.col("_place")).alias("country_norm"),
        labels.color_label(F.col("color_wine")).alias("color_simple"),
        labels.price_level(F.col("price")).alias("price_level"),
        labels.abv_level(F.col("abv")).alias("abv_level"),
        "abv",
        "avg_rating",
        "n_ratings",
        "price",
    )
