"""Test column expressions against hand-computed values."""

import math
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarflow.functions import draws, labels, matching, parsing, stars, text
from cellarflow.presets import ATTRIBUTES, FLAGS, PREFERENCES
from tests.support import assert_count_near_mean


def variety(origin):
    return parsing.prefix_before(origin, " from ")


def country(place):
    return labels.normalize_country(F.lower(place))


def quota(n_ratings):
    return stars.rater_quota(n_ratings, n_users=200)


INVALID_NUMBERS = dict.fromkeys(
    ["12d", "NaN", "inf", "1e999", "13.5%", "n/a", "0x10", "1 2", ".", "", None]
)
CASES = [
    (
        parsing.to_number,
        "string",
        {
            "+12": 12.0,
            "-.5": -0.5,
            "35.": 35.0,
            "1e2": 100.0,
            "\xa07\t\n": 7.0,
            **INVALID_NUMBERS,
        },
    ),
    (
        parsing.to_money,
        "string",
        {'"$19.99"': 19.99, "$1,299.00": 1299.0, "30.99$": 30.99, **INVALID_NUMBERS},
    ),
    (
        parsing.to_count,
        "string",
        {"12.7": 12, "-12.7": -12, "abc": 0, None: 0, "1e30": 0, str(2**63): 0},
    ),
    (
        parsing.finite,
        "double",
        {1e308: 1e308, -0.1: -0.1, math.inf: None, -math.inf: None, math.nan: None},
    ),
    (
        parsing.first_integer,
        "string",
        {"user_007": 7, "User_5_app2": 5, "guest": None, "9" * 20: None, "u-٣4": 4},
    ),
    (
        variety,
        "string",
        {"Merlot from Napa from US": "Merlot", "\tSyrah\xa0": "Syrah", None: None},
    ),
    (
        parsing.split_fields,
        "string",
        {'a,"b,c"': ["a", '"b', 'c"'], ",": ["", ""], "": [], None: []},
    ),
    (
        parsing.split_quoted_fields,
        "string",
        {'a,"b,""c""",': ["a", 'b,"c"', ""], 'x"a,b"': ['x"a,b"'], '"a,b': ['"a', "b"]},
    ),
    (
        labels.price_level,
        "double",
        {
            -1: "low",
            19.99: "low",
            None: "medium",
            20: "medium",
            49.99: "medium",
            50: "high",
        },
    ),
    (
        labels.abv_level,
        "double",
        {
            0: "medium",
            4.99: "medium",
            5: "low",
            11.99: "low",
            12: "medium",
            14: "high",
            None: "medium",
        },
    ),
    (
        country,
        "string",
        {
            None: "US",
            "Austria": "US",
            "Rhone": "US",
            "RHÔNE": "France",
            "Chile or Bordeaux": "France",
        },
    ),
    (
        labels.color_label,
        "string",
        dict.fromkeys([None, "white", "Sparkling Red", "Pink and Rosé"], "Red Wine"),
    ),
    (
        labels.color_label,
        "string",
        {"Prosecco": "Pink and Rosé", "Champagne": "Sparkling & Champagne"},
    ),
    (stars.base_rating, "double", {0.2: 1, 2.5: 2, 3.5: 4, 4.5: 4, 1e300: 5, None: 3}),
    (stars.on_scale, "int", {0: False, 1: True, 5: True, 6: False, None: False}),
    (
        quota,
        "bigint",
        {-300: 0, 39: 0, 40: 1, 118: 1, 119: 2, 20_000: 200, 2**63 - 1: 200},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "cases"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_known_values(table, function, kind, cases):
    results = (
        table(f"value {kind}", *zip(cases)).select(function(F.col("value"))).collect()
    )
    assert [row[0] for row in results] == list(cases.values())


def test_blend_rating_for_every_base_and_match_count(table):
    pairs = table(
        "base int, n int", *((base, n) for base in range(1, 6) for n in range(5))
    )
    blended = pairs.select(
        stars.blend_rating(F.col("base"), matching.similarity(F.col("n")))
    ).collect()
    assert (
        "".join(str(row[0]) for row in blended)
        == "11222" + "22233" + "23334" + "33444" + "44455"
    )


def test_liked_probability_sums_four_and_five_star_shares(spark):
    shares = {2: F.lit(0.1), 3: F.lit(0.2), 4: F.lit(0.3), 5: F.lit(0.4)}
    row = (
        spark.range(1)
        .select(
            stars.liked_probability(shares), stars.liked_probability({1: F.lit(1.0)})
        )
        .first()
    )
    assert tuple(row) == pytest.approx((0.7, 0.0))


def test_encoded_matching_agrees_with_string_matching(table):
    wine = ("US", "Other", "low", "high")
    df = table(
        ", ".join(f"{name} string" for name in PREFERENCES + ATTRIBUTES),
        (*wine, *wine),
        ("US ", "other", "low", None, *wine),
        (None, None, None, None, *wine),
        ("US", "Red Wine", "high", "high", *wine),
    )
    expected = [(1, 1, 1, 1), (0, 0, 1, 0), (0, 0, 0, 0), (1, 0, 0, 1)]
    pattern = matching.match_pattern(matching.taste_code(), matching.profile_code())
    assert df.withColumns(matching.match_flags()).select(*FLAGS).collect() == expected
    assert df.select(*matching.decode_match_flags(pattern)).collect() == expected


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.text("abé_2 -\u0301É", max_size=40), min_size=1, max_size=20))
def test_term_counts_match_python_reference(table, texts):
    def reference_term_counts(description):
        normalized = "".join(
            char if char.isalnum() or char == "_" else " "
            for char in description.lower()
        )
        words = [word for word in normalized.split() if len(word) > 1 and word != "ab"]
        return Counter(
            words
            + [
                f"{first} {second}"
                for first, second in zip(words, words[1:], strict=False)
            ]
        )

    term_counts = (
        table("text string", *zip(texts))
        .select(text.count_terms(text.terms(F.col("text"), ["ab"])))
        .collect()
    )
    assert [dict(row[0]) for row in term_counts] == [
        reference_term_counts(description) for description in texts
    ]


def test_normal_draws_match_expected_distribution(spark):
    n = 200_000
    value = draws.normal(draws.random_bits(1, "test", "id"), 0.6)
    mean, stddev, tail_count = (
        spark.range(n)
        .agg(F.avg(value), F.stddev(value), F.count_if(F.abs(value) > 1.2))
        .first()
    )
    assert (mean, stddev) == pytest.approx((0, 0.6), abs=0.007)
    assert_count_near_mean(tail_count, n * 0.0455, n * 0.0455)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_produces_a_permutation(spark, size):
    permuted_df = spark.range(size).select(
        draws.permute_index(draws.random_bits(1, "test"), F.col("id"), F.lit(size))
    )
    assert sorted(row[0] for row in permuted_df.collect()) == list(range(size))


def test_all_permutations_are_equally_likely(spark):
    bits = draws.random_bits(1, "test", "id")
    permutation = F.array(
        *(draws.permute_index(bits, F.lit(index), F.lit(4)) for index in range(4))
    )
    counts = (
        spark.range(24_000)
        .select(permutation.alias("order"))
        .groupBy("order")
        .count()
        .collect()
    )
    assert len(counts) == 24
    for _, count in counts:
        assert_count_near_mean(count, 1000, 1000)
