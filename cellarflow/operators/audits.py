"""Data quality audits for the inputs: issues masked by cleaning, join fan-out, and drift between the catalogs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import labels, matching, stars
from cellarflow.operators import profiles
from cellarflow.operators.joins import lookup_join, with_size_estimate
from cellarflow.operators.shop import parse_lines
from cellarflow.sources.schemas import SHOP_FIELDS


def explain_countries(table: DataFrame, row_id: str, location_col: str) -> DataFrame:
    """Return each row's normalized country and matched keyword. The keyword is null if the default was used."""
    lowercased = table.select(
        F.col(row_id).alias("row_id"),
        F.col(location_col).alias("raw_text"),
        F.lower(location_col).alias("_text"),
    )
    return lowercased.withColumns(
        {
            "keyword": labels.match_country_keyword(F.col("_text")),
            "country_norm": labels.normalize_country(F.col("_text")),
        }
    ).drop("_text")


def find_line_problems(lines: DataFrame) -> DataFrame:
    """Return one row per shop line and failed check: invalid values, silently applied defaults or duplicate lines."""
    hashed_lines = lines.withColumn("digest", F.unhex(F.sha2("packed", 256)))
    duplicates = (
        hashed_lines.groupBy("digest")
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    parsed = parse_lines(
        lookup_join(
            hashed_lines, with_size_estimate(duplicates), "digest", spread_by="line_no"
        )
    )
    checks = {
        "too_few_fields": F.col("n_fields") < len(SHOP_FIELDS),
        "too_many_fields": F.col("n_fields") > len(SHOP_FIELDS),
        "no_name": F.isnull("wine_name"),
        "bad_price": F.isnull("price") | (F.col("price") <= 0),
        "bad_rating": F.isnull("avg_rating")
        | ~F.col("avg_rating").between(0, stars.HIGHEST),
        "unknown_abv": F.isnull("abv") | (F.col("abv") < presets.MIN_VALID_ABV),
        "default_country": labels.match_country_keyword(F.col("origin")).isNull(),
        "default_color": labels.color_label(F.col("color_wine"), default=None).isNull(),
        "repeated": F.col("line_no") > F.col("first_line_no"),
    }
    failed_checks = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    problems = F.when(F.col("n_fields") == 0, F.lit(["blank"])).otherwise(failed_checks)
    return (
        parsed.withColumn("origin", F.lower("origin"))
        .select("line_no", F.explode(problems).alias("problem"))
        .dropna(subset="problem")
    )


def audit_name_fan_out(listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report each wine name's fan-out in the join of ratings to listings, without running that join."""
    listing_counts = (
        listings.groupBy("wine_name", matching.profile_code().alias("profile"))
        .count()
        .groupBy("wine_name")
        .agg(F.sum("count").alias("n_listings"), F.count("*").alias("n_profiles"))
    )
    rating_counts = ratings.groupBy(F.col("item_id").alias("wine_name")).agg(
        F.count("*").alias("n_rating_rows")
    )
    n_listings = F.col("n_listings")
    n_ratings = F.col("n_rating_rows")
    status_rules = [
        (n_listings == 0, "unlisted"),
        (n_ratings == 0, "unrated"),
        (n_listings > 1, "multiplied"),
    ]
    return (
        listing_counts.join(rating_counts, "wine_name", "full")
        .dropna(subset="wine_name")
        .fillna(0)
        .withColumn("n_training_rows", n_ratings * F.greatest(n_listings, F.lit(1)))
        .withColumn("status", labels.case_when(status_rules, "ok"))
    )


def compare_attribute_distributions(
    listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare each attribute value's share in the training (shop) and recommendation (review) catalogs."""
    combined = listings.select(*presets.ATTRIBUTES, F.lit(True).alias("in_shop")).union(
        reviews.select(*presets.ATTRIBUTES, F.lit(False))
    )
    counts = (
        profiles.unpivot_categories(
            combined.groupBy(*combined.columns).count(),
            presets.ATTRIBUTES,
            keep=["in_shop", "count"],
        )
        .groupBy("attribute", "category")
        .agg(
            F.sum(F.when(F.col("in_shop"), F.col("count")).otherwise(0)).alias(
                "n_shop"
            ),
            F.sum(F.when(F.col("in_shop"), 0).otherwise(F.col("count"))).alias(
                "n_review"
            ),
        )
    )
    attribute_window = Window.partitionBy("attribute")
    shares = {
        f"{source}_share": F.try_divide(
            f"n_{source}", F.sum(f"n_{source}").over(attribute_window)
        )
        for source in ("shop", "review")
    }
    return counts.withColumns(shares).withColumn(
        "lift", F.try_divide("review_share", "shop_share")
    )
