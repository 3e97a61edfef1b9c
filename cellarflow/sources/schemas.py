"""Explicit schemas for the input tables and the intermediate files passed between jobs."""

_PERSONA = "persona_country string, persona_color string, persona_price string, persona_abv string"
_ATTRIBUTES = (
    "country_norm string, color_simple string, price_level string, abv_level string"
)
_REVIEW_CONTENT = "title string, variety string, country string, price double, points int, description string"
_LISTING_FACTS = f"variety string, {_ATTRIBUTES}, abv double, avg_rating double, n_ratings bigint, price double"

# The comma-separated fields in a shop line's packed column, in order.
SHOP_FIELDS = (
    "wine_name",
    "color_wine",
    "price",
    "ml",
    "avg_rating",
    "n_ratings",
    "origin",
    "abv",
    "rates",
)

SHOP_LINES = "line_no bigint, packed string"
REVIEWS = f"review_id bigint, {_REVIEW_CONTENT}"
UNNUMBERED_RATINGS = f"user_id string, item_id string, rating int, {_PERSONA}"
RATINGS = f"rating_no bigint, {UNNUMBERED_RATINGS}"
PERSONAS = f"user_id string, {_PERSONA}"
RATING_FEED = "event_id bigint, user_id string, item_id string, rating int, rated_at timestamp, received_at timestamp"
REVIEW_CHANGES = f"change_id bigint, review_id bigint, changed_at timestamp, withdrawn boolean, {_REVIEW_CONTENT}"
STOP_WORDS = "word string"

LISTINGS = f"line_no bigint, wine_name string, {_LISTING_FACTS}"
ALIGNED_REVIEWS = f"review_id bigint, title string, variety string, {_ATTRIBUTES}, price double, points int, description string"
TRAINING_TABLE = f"{RATINGS}, line_no bigint, {_LISTING_FACTS}"
