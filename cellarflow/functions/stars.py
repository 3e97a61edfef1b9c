"""Column expressions for five-star ratings and the scores derived from them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarflow import presets

LOWEST = presets.STARS[0]
HIGHEST = presets.STARS[-1]
DECIMALS = 9


def on_scale(rating: Column) -> Column:
    """Check whether a rating is non-null and between one and five stars. Never returns null."""
    return rating.isNotNull() & rating.between(LOWEST, HIGHEST)


def is_liked(rating: Column) -> Column:
    """Check whether a rating meets the threshold for a recommendation."""
    return rating >= presets.MIN_LIKED_RATING


def clip(value: Column) -> Column:
    """Clamp a value to the rating range."""
    return F.least(F.greatest(value, F.lit(LOWEST)), F.lit(HIGHEST))


def base_rating(average: Column, noise: Column | float = 0.0) -> Column:
    """Add noise to a listing's average rating, round half to even and clamp to the rating range."""
    return clip(
        F.rint(F.coalesce(average, F.lit(presets.NEUTRAL_RATING)) + noise)
    ).cast("int")


def blend_rating(
    base: Column, similarity: Column, persona_weight: float = presets.PERSONA_WEIGHT
) -> Column:
    """Blend a wine's base rating with the persona similarity, rescaled from 0-1 to the rating range."""
    persona_rating = LOWEST + (HIGHEST - LOWEST) * similarity
    return F.rint((1 - persona_weight) * base + persona_weight * persona_rating).cast(
        "int"
    )


def rater_quota(
    n_ratings: Column, n_users: int, factor: float = presets.QUOTA_FACTOR
) -> Column:
    """Return the number of raters for a wine: its scaled rating count, capped at ``n_users``."""
    return F.greatest(
        F.least(F.rint(n_ratings * factor), F.lit(n_users)), F.lit(0)
    ).cast("long")


def liked_probability(probabilities: Mapping[int, Column]) -> Column:
    """Sum the probabilities of the ratings that count as liked, or return 0 if there are none."""
    return sum(
        (
            prob
            for rating, prob in probabilities.items()
            if rating >= presets.MIN_LIKED_RATING
        ),
        F.lit(0.0),
    )


def round_score(score: Column) -> Column:
    """Round a score to nine decimal places so floating-point summation order does not affect ties."""
    # Avoid round(), which would allocate a decimal object for every sort comparison.
    return F.floor(score * 10**DECIMALS + 0.5) / 10**DECIMALS
