"""All words in this file, including the misspellings, are synthetic test data."""

import random
from functools import reduce
from itertools import permutations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.partenum import (
    PartitionScheme,
    find_one_edit_pairs,
    iter_candidate_buckets,
)
from cellarflow.llm.spelling import group_variants, extract_word_occurrences
from tests.llm import plain

WORDS_SCHEMA = "word string, n long"


def test_extracts_whole_tokens_and_lowercases_only_ascii(table):
    rows = [
        (1, "ÉCLAIRAGE, short Wonderful2wonderful_naïveté×x ŒUVRETTES"),
        (None, "nameless"),
        (2, None),
        (3, ""),
    ]
    occurrences = extract_word_occurrences(
        table(
            "doc_id long, text string, word int",
            *((*row, 0) for row in rows + rows[1:2]),
        )
    )
    assert sorted(row.word for row in occurrences.collect()) == sorted(
        [
            "Éclairage",
            "wonderful",
            "wonderful",
            "naïveté×x",
            "uvrettes",
            "nameless",
            "nameless",
        ]
    )


def test_group_variants_handles_ties_and_chained_variants(table):
    counts = {
        "aaaaaaa": 2000,
        "aaaaaab": 200,
        "aaaaabb": 20,
        "aaaabbb": 2,
        "aaaaaa": 9,
        "aaaaaaz": 1,
    }
    counts |= {"vintagé": 30, "vintage": 30, "vintag😀": 3, "vintages": 4}
    rows = [
        (word, 0, None) for word, n in {**counts, None: 5}.items() for _ in range(n)
    ]
    occurrences = table("word string, n int, root int", *rows)
    assert sorted(group_variants(occurrences).collect()) == [
        ("aaaaaaa", None, "aaaaaaa", 2000, 1, None),
        ("aaaaaab", "aaaaaaa", "aaaaaaa", 200, 2, 2000),
        ("aaaaabb", "aaaaaab", "aaaaaaa", 20, 2, 200),
        ("aaaabbb", "aaaaabb", "aaaaaaa", 2, 1, 20),
        ("vintage", None, "vintage", 30, 3, None),
        ("vintages", None, "vintages", 4, 1, None),
        ("vintagé", None, "vintagé", 30, 2, None),
        ("vintag😀", "vintage", "vintage", 3, 2, 30),
    ]
    assert group_variants(table("word string")).isEmpty()


@pytest.mark.parametrize(
    "scheme, max_bucket",
    [
        (PartitionScheme(), 8),
        (PartitionScheme(1, 5), 10_000),
        (PartitionScheme(2, 3), 60),
    ],
)
def test_group_variants_matches_brute_force(table, no_broadcast, scheme, max_bucket):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdé😀", [9, 9, 2, 1, 1, 1], k=rng.randint(6, 9)))
        for _ in range(1200)
    ]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 2, 2, 2, 3, 5, 11, 25]))
    ] + words[:1] * 4000
    actual = group_variants(
        table("word string", *zip(occurrences)),
        dominance=2,
        scheme=scheme,
        max_bucket=max_bucket,
    )
    expected = plain.find_variant_groups(occurrences, dominance=2)
    assert sorted(actual.collect()) == expected and any(
        parent not in (None, root) for _, parent, root, *_ in expected
    )


def test_signatures_overlap_within_two_bit_flips_but_not_for_unrelated_words(table):
    words = ["listened", "enlisted", "listeneb", "listeed", "abcabcabc"]
    for scheme, n_signatures in (
        (PartitionScheme(), 3),
        (PartitionScheme(1, 5), 10),
        (PartitionScheme(2, 3), 6),
        (PartitionScheme(3, 1), 3),
    ):
        signature_rows = (
            table("word string", *zip(words))
            .select(scheme.signatures(F.col("word")))
            .collect()
        )
        original, anagram, replaced, deleted, unrelated = (
            set(row[0]) for row in signature_rows
        )
        assert (
            len(original) == n_signatures
            and original == anagram
            and original & replaced
            and original & deleted
            and not original & unrelated
        )
    with pytest.raises(ValueError, match="no part"):
        PartitionScheme(1, 2).part_sets()


def test_anagrams_with_shared_prefix_are_split_into_bounded_buckets(table):
    words = table(
        WORDS_SCHEMA,
        *((f"zzzzzzzzz{''.join(letters)}", 2) for letters in permutations("abcdefg")),
    )
    members = reduce(
        DataFrame.union, iter_candidate_buckets(words, PartitionScheme(), max_bucket=30)
    )
    assert members.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 30


def test_very_long_words_are_compared_without_truncation(table):
    long_word = "ab" * 50_000
    words = [
        long_word,
        long_word + "c",
        f"d{long_word[1:-1]}e",
        f"{long_word[:70_000]}é{long_word[70_001:]}",
        long_word[1:],
    ]
    pairs = find_one_edit_pairs(
        table(WORDS_SCHEMA, *((word, n) for n, word in enumerate(words)))
    )
    assert sorted(pairs.select("n", "other_n").collect()) == [(0, 3), (0, 4), (1, 0)]
