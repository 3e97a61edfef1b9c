"""Validate ratings and enrich them with user personas and catalog listings."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.functions import labels, matching, parsing, stars
from cellarflow.operators.joins import HotKeys, fan_out_join, lookup_join
from cellarflow.operators.ranking import number_rows
from cellarflow.presets import ATTRIBUTES, FLAGS, PREFERENCES
from cellarflow.session import run_concurrently
from cellarflow.workspace import store

logger = logging.getLogger(__name__)

ACCEPTED = "ok"


def with_status(ratings: DataFrame) -> DataFrame:
    """Add ``status``: the first validation failure that makes a rating unusable for the models, or ``ok``."""
    rejection_rules = [
        (F.isnull("user_id"), "no_user"),
        (F.isnull("item_id"), "no_item"),
        (F.isnull("rating"), "no_rating"),
        (~stars.on_scale(F.col("rating")), "off_scale"),
    ]
    return ratings.withColumn("status", labels.case_when(rejection_rules, ACCEPTED))


def filter_valid_stars(ratings: DataFrame) -> DataFrame:
    """Keep rows rated one to five stars."""
    return ratings.filter(stars.on_scale(F.col("rating")))


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``item_id`` and a rating of one to five stars."""
    return filter_valid_stars(ratings).filter(F.isnotnull("item_id"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Redelivered events are identical, so any copy can be kept."""
    return events.dropDuplicates(["event_id"])


def sort_by_user_number(ratings: DataFrame) -> DataFrame:
    """Sort by the numeric part of the user ID, so that user_2 precedes user_10, and add ``sort_no``."""
    keyed = ratings.withColumn("user_number", parsing.first_integer(F.col("user_id")))
    return number_rows(keyed, [F.asc_nulls_last("user_number"), "rating_no"], "sort_no")


def get_first_personas(ratings: DataFrame) -> DataFrame:
    """Return the persona from each user's earliest rating, along with their distinct persona count."""
    persona_stats = ratings.groupBy("user_id", *PREFERENCES).agg(
        F.min("rating_no").alias("rating_no"), F.count("*").alias("n_rows")
    )
    users = persona_stats.groupBy("user_id").agg(
        F.min_by(F.struct(*PREFERENCES), "rating_no").alias("persona"),
        F.min("rating_no").alias("first_rating_no"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_personas"),
    )
    return users.select(
        "user_id", "persona.*", "first_rating_no", "n_rows", "n_personas"
    )


def get_first_tastes(ratings: DataFrame) -> DataFrame:
    """Return the taste code of each user's first persona."""
    return ratings.groupBy("user_id").agg(
        F.min_by(matching.taste_code(), "rating_no").alias("taste")
    )


def look_up_persona(ratings: DataFrame, user_id: str) -> dict[str, str | None] | None:
    """Return a user's first persona as a dict keyed by column name, or None if they have no ratings."""
    first_row = (
        ratings.filter(F.col("user_id") == user_id)
        .orderBy("rating_no")
        .select(*PREFERENCES)
        .first()
    )
    if first_row is None:
        logger.warning(
            "User %r has no ratings, so there is no persona to recommend for.", user_id
        )
        return None
    return first_row.asDict()


def attach_personas(events: DataFrame, personas: DataFrame) -> DataFrame:
    """Add the user's current persona and ``has_account`` to each event, keeping events from unknown users."""
    accounts = personas.select(
        "user_id", *PREFERENCES, F.lit(True).alias("has_account")
    )
    joined = lookup_join(events, accounts, "user_id", spread_by="event_id").fillna(
        {"has_account": False}
    )
    return joined.select(*events.columns, *PREFERENCES, "has_account")


def attach_listings(
    ratings: DataFrame, listings: DataFrame, row_id: str = "rating_no"
) -> DataFrame:
    """Left join ratings to listings on exact wine name, one row per match. Unmatched ratings get null attributes."""
    keyed_listings = listings.withColumnRenamed("wine_name", "item_id")
    joined = fan_out_join(
        ratings, keyed_listings, "item_id", left_id=row_id, right_id="line_no"
    )
    return joined.select(*ratings.columns, *keyed_listings.drop("item_id").columns)


def flag_matches(
    ratings: DataFrame, listings: DataFrame, row_id: str = "rating_no"
) -> DataFrame:
    """Build the content model's training rows: valid star ratings joined to listings, with the four match flags."""
    joined = attach_listings(
        filter_valid_stars(ratings),
        listings.select("line_no", "wine_name", *ATTRIBUTES),
        row_id,
    )
    return joined.withColumns(matching.match_flags())


def flag_events(
    events: DataFrame, personas: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build training rows from deduplicated feed events, matching against each user's current persona."""
    with_personas = attach_personas(
        events.select("event_id", "user_id", "item_id", "rating"), personas
    )
    flagged = flag_matches(with_personas, listings, row_id="event_id")
    return flagged.select("event_id", "line_no", "user_id", "item_id", "rating", *FLAGS)


def with_indexes(ratings: DataFrame, output_dir: str) -> DataFrame:
    """Add contiguous, zero-based ``user_index`` and ``item_index`` in lexicographic ID order and save both mappings."""

    def build_index(entity: str) -> DataFrame:
        ids = ratings.select(f"{entity}_id").distinct()
        return store(
            number_rows(ids, ids.columns, f"{entity}_index", start=0),
            f"{output_dir}/{entity}s",
        )

    users, items = run_concurrently(
        ratings.sparkSession, partial(build_index, "user"), partial(build_index, "item")
    )
    return join_users_and_items(ratings, users, items, "rating_no").select(
        *ratings.columns, "user_index", "item_index"
    )


def join_users_and_items(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    row_id: str | None = None,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Left join (user, wine) pairs to the user and item lookup tables, keeping unmatched IDs.

    Without a ``row_id`` the pairs must be distinct, because a hot key is then salted by the other ID
    in the pair. Pass ``measured_on`` to detect hot keys on a table with the same IDs that is cheaper to scan.
    """
    ids = pairs if measured_on is None else measured_on
    with_users = lookup_join(
        pairs,
        users,
        "user_id",
        spread_by=row_id or "item_id",
        hot=HotKeys(ids, "user_id"),
    )
    return lookup_join(
        with_users,
        items,
        "item_id",
        spread_by=row_id or "user_id",
        hot=HotKeys(ids, "item_id"),
    )
