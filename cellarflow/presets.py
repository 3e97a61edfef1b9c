"""Wine domain constants and default settings shared by all jobs."""

from typing import NamedTuple

# Canonical countries and the place names that map to them. The first matching keyword takes precedence.
COUNTRY_KEYWORDS = {
    "US": ("California", "Napa", "Sonoma", "Oregon", "Washington", "Willamette"),
    "France": ("France", "Bordeaux", "Burgundy", "Champagne", "Rhône", "Loire"),
    "Italy": ("Italy", "Tuscany", "Sicily", "Piedmont"),
    "Spain": ("Spain", "Rioja", "Ribera"),
    "Germany": ("Germany",),
    "Australia": ("Australia",),
    "Portugal": ("Portugal",),
    "Argentina": ("Argentina",),
    "Chile": ("Chile",),
    "South Africa": ("South Africa",),
}
COUNTRIES = tuple(COUNTRY_KEYWORDS)
PLACE_NAMES = tuple(
    keyword for keywords in COUNTRY_KEYWORDS.values() for keyword in keywords
)
DEFAULT_COUNTRY = "US"

# Canonical colors and their case-sensitive keywords. The first matching keyword takes precedence.
COLOR_KEYWORDS = {
    "Red Wine": ("Red",),
    "White Wine": ("White",),
    "Sparkling & Champagne": ("Sparkling", "Champagne"),
    "Pink and Rosé": ("rose", "rosé", "pink"),
}
COLORS = tuple(COLOR_KEYWORDS)
DEFAULT_COLOR = "Red Wine"
UNKNOWN_COLOR = "Other"

# Price levels (dollars) and alcohol levels (percent). The shop uses 0 as a sentinel for unknown ABV.
LEVELS = ("low", "medium", "high")
DEFAULT_LEVEL = "medium"
PRICE_THRESHOLDS = (20, 50)
ABV_THRESHOLDS = (12, 14)
MIN_VALID_ABV = 5

# The rating scale, the minimum rating for a liked wine, and the fallback rating when there is no data.
STARS = (1, 2, 3, 4, 5)
MIN_LIKED_RATING = 4
NEUTRAL_RATING = 3.0

# Settings for generating synthetic ratings from a catalog. Probabilities follow the order of LEVELS.
USER_COUNT = 200
PRICE_PROBABILITIES = (0.3, 0.5, 0.2)
ABV_PROBABILITIES = (0.25, 0.5, 0.25)
QUOTA_FACTOR = 0.01269
SAMPLING_SMOOTHING = 0.01
PERSONA_WEIGHT = 0.35
RATING_NOISE = 0.6

# Settings for features, models and recommendations.
SEED = 2025
TEST_FRACTION = 0.2
VOCABULARY_SIZE = 5000
DEFAULT_TOP_N = 10
EXAMPLE_USER = "user_20"
EXAMPLE_VARIETY = "Cabernet Sauvignon"


class Facet(NamedTuple):
    """A dimension on which a persona preference is matched against a wine attribute."""

    name: str
    preference: str
    attribute: str
    values: tuple[str, ...]

    @property
    def flag(self) -> str:
        return f"{self.name}_match"


FACETS = (
    Facet("country", "persona_country", "country_norm", COUNTRIES),
    Facet("color", "persona_color", "color_simple", (*COLORS, UNKNOWN_COLOR)),
    Facet("price", "persona_price", "price_level", LEVELS),
    Facet("abv", "persona_abv", "abv_level", LEVELS),
)
PREFERENCES = tuple(facet.preference for facet in FACETS)
ATTRIBUTES = tuple(facet.attribute for facet in FACETS)
FLAGS = tuple(facet.flag for facet in FACETS)
