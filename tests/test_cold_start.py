"""Tests for learned personas and cold-start cross-validation against hand-computed results."""

from cellarflow.models.cold_start import evaluate_cold_start
from cellarflow.operators.personas import compare_with_stated, learn_personas
from cellarflow.operators.shop import clean_listings
from cellarflow.plans import ratings
from cellarflow.sources import schemas


def make_listings(table, *wines):
    """Build listings from (name, color, price, origin) tuples, numbered from 0 and all with medium ABV."""
    lines = (
        f"{name},{color},${price},750,4,10,{origin},13,"
        for name, color, price, origin in wines
    )
    return clean_listings(table(schemas.SHOP_LINES, *enumerate(lines)))


def test_persona_is_learned_from_first_listing_of_each_distinct_liked_wine(table):
    wines = [
        ("A", "White", 9, "Rioja"),
        ("B", "Red", 90, "Rioja"),
        ("C", "Red", 30, "Chile"),
        ("A", "Red", 90, "Napa"),
    ]
    rating_rows = [("ann", "A", 5)] * 3 + [
        ("ann", "B", 4),
        ("ann", "B", 1),
        ("ann", "C", 3),
        ("ann", "C", 9),
    ]
    rating_rows += [("bo", "a", 5), ("bo", None, 5)]
    ratings_df = table(
        schemas.RATINGS,
        *((i, *row, "US", None, None, None) for i, row in enumerate(rating_rows)),
    )
    stated_df = table(
        schemas.PERSONAS,
        ("ann", "Spain", "White Wine", None, "medium"),
        ("cy", None, None, None, None),
    )
    assert sorted(
        compare_with_stated(
            learn_personas(ratings_df, make_listings(table, *wines)), stated_df
        ).collect()
    ) == [
        ("ann", "Spain", "Red Wine", "high", "medium", 2, 2),
        ("bo", None, None, None, None, 0, None),
        ("cy", None, None, None, None, 0, 0),
    ]


def test_bridge_improves_auc_only_for_varieties_seen_in_training_folds(table):
    wines = [
        ("R0", "Red", "Merlot"),
        ("R1", "Red", "Merlot"),
        ("W0", "White", "Fiano"),
        ("W1", "White", "Greco"),
    ]
    # Each persona likes a wine if and only if it matches their preferred color.
    rating_rows = [
        (
            name,
            5 if preferred_color == color else 2,
            None,
            f"{preferred_color} Wine",
            None,
            None,
        )
        for name, color, _ in wines
        for preferred_color in ("Red", "White")
    ]
    ratings_df = table(
        schemas.RATINGS, *((i, "user", *row) for i, row in enumerate(rating_rows))
    )
    listings_df = make_listings(
        table,
        *((name, color, 30, f"{variety} from Napa") for name, color, variety in wines),
    )
    assert sorted(
        evaluate_cold_start(ratings_df, listings_df, n_folds=2).collect()
    ) == [
        (fold_no, source, 2, 2, auc)
        for fold_no in (0, 1)
        for source, auc in (("bridged", 0.75), ("default", 0.5), ("listed", 1.0))
    ]
