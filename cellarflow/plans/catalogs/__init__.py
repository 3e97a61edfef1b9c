"""Shop catalog cleaning, review catalog alignment, and data quality audits for both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions.parsing import has_unbalanced_quotes
from cellarflow.operators import audits, bridge, modes, shop
from cellarflow.plans.inputs import Inputs
from cellarflow.sources.schemas import SHOP_FIELDS


def parse_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shop line into nine fields, casting numeric fields and setting invalid values to null."""
    return shop.parse_lines(Inputs(spark, data_dir).shop_lines).select(
        "line_no", *SHOP_FIELDS
    )


def parse_quoted_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shop lines with quote handling, so that embedded commas do not shift fields."""
    lines = Inputs(spark, data_dir).shop_lines.withColumn(
        "malformed", has_unbalanced_quotes(F.col("packed"))
    )
    return shop.parse_lines(lines, honor_quotes=True).select(
        "line_no", *SHOP_FIELDS, "malformed"
    )


def clean_shop_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed listings with variety, country, color, price level and alcohol level."""
    return Inputs(spark, data_dir).listings


def build_variety_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table mapping each shop variety to its most frequent color and alcohol level."""
    return Inputs(spark, data_dir).bridge


def look_up_variety(
    spark: SparkSession, data_dir: str, variety: str = presets.EXAMPLE_VARIETY
) -> DataFrame:
    """Look up a variety in the bridge table. The result is empty for an unknown variety."""
    return bridge.look_up_variety(Inputs(spark, data_dir).bridge, variety)


def align_review_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with the four shop attributes, imputing color and alcohol level by variety."""
    return Inputs(spark, data_dir).aligned_reviews


def audit_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shop lines that are malformed, duplicated or silently filled with defaults, one row per issue."""
    return audits.find_line_problems(Inputs(spark, data_dir).shop_lines)


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which review varieties match the bridge table, differ only by case or padding, or are missing."""
    inputs = Inputs(spark, data_dir)
    return bridge.bridge_coverage(inputs.reviews, inputs.bridge)


def bridge_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bridge table's leave-one-out accuracy for listing color and alcohol level."""
    return bridge.evaluate_leave_one_out(Inputs(spark, data_dir).listings)


def name_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wine names that cause fan-out in the ratings join, have no listing or have no ratings."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_name_fan_out(inputs.listings, inputs.ratings)


def catalog_attribute_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attribute distributions between the review and shop catalogs."""
    inputs = Inputs(spark, data_dir)
    return audits.compare_attribute_distributions(
        inputs.listings, inputs.aligned_reviews
    )


def fill_by_group_mode(
    spark: SparkSession,
    data_dir: str,
    group: str = "variety",
    columns: Sequence[str] = ("country", "price", "points"),
) -> DataFrame:
    """Impute missing values in the given review columns with the mode of each group."""
    reviews = Inputs(spark, data_dir).reviews.select("review_id", group, *columns)
    return modes.fill_by_group_mode(reviews, group, columns, row_id="review_id")
