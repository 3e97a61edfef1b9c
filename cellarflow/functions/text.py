"""Tokenize text and count unigrams and bigrams within each row, without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match two or more Unicode letters, numbers or underscores; Java's \w would truncate "rosé". The leading
# a-z is redundant but lets most characters skip the Unicode lookup.
TOKEN_PATTERN = r"[a-z\p{L}\p{N}_]{2,}+"


def tokenize(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Split text into lowercase tokens, in order, and remove stop words. Null yields an empty array."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def with_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-separated bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.transform(
                next_tokens, lambda token, i: F.concat_ws(" ", unigrams[i], token)
            ),
        )

    return _let(tokens, append_bigrams)


def terms(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Extract unigrams and bigrams. Stop words are removed first, so bigrams can span them."""
    return with_bigrams(tokenize(text, stop_words))


def count_terms(all_terms: Column) -> Column:
    """Return (term, occurrences) for each distinct term by run-length encoding the sorted array."""

    def run_length_encode(sorted_terms: Column) -> Column:
        end_markers = F.transform(
            sorted_terms,
            lambda term, i: F.when(term == F.get(sorted_terms, i + 1), 0).otherwise(
                i + 1
            ),
        )

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
                return F.struct(
                    sorted_terms[end - 1].alias("term"),
                    length.cast("long").alias("occurrences"),
                )

            return F.transform(run_ends, encode_run)

        return _let(F.array_remove(end_markers, 0), encode_runs)

    return _let(F.sort_array(all_terms), run_length_encode)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable so Spark does not recompute it for every array element."""
    return F.transform(F.array(value), func)[0]
