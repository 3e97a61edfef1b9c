"""Similarity self-join for words at edit distance 1, using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word is modeled as a binary vector with one bit per "letter occurs at least k times" feature. An
insertion, deletion or substitution flips at most two bits. The bits are partitioned, and enough subsets
of parts are enumerated that any two flips leave at least one subset unchanged. Matching words therefore
share a signature: an equi-join generates candidate pairs, which are then verified by edit distance.

Anagrams share all their signatures, which can skew bucket sizes. Oversized buckets are split without
losing pairs: the edit falls in one half of the words, and they match exactly outside that half. Splitting
repeats until the bucket is small enough, which bounds comparisons per word regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.spans import let
from cellarflow.operators.joins import HotKeys, lookup_join
from cellarflow.workspace import stage

MAX_BUCKET_SIZE = 256
_FLIPPED_BITS = 2
# Spark's levenshtein takes quadratic time, so words above this size are compared using binary search.
_SHORT_WORD_BYTES = 128


@dataclass(frozen=True)
class PartitionScheme:
    """Two-level PartEnum partitioning. More parts give more signatures per word and fewer words per signature."""

    n_groups: int = 1
    n_parts: int = 3

    def part_sets(self) -> list[tuple[int, ...]]:
        """Return the part indices covered by each signature.

        By the pigeonhole principle, some group has at most ``_FLIPPED_BITS // n_groups`` flips. Omitting
        that many of its parts in every combination guarantees a signature that covers no flipped bits.
        """
        n_covered = self.n_parts - _FLIPPED_BITS // self.n_groups
        if n_covered < 1:
            raise ValueError(f"{self} leaves no part for a signature to cover.")
        groups = (
            range(group * self.n_parts, (group + 1) * self.n_parts)
            for group in range(self.n_groups)
        )
        return [
            covered for parts in groups for covered in combinations(parts, n_covered)
        ]

    def signatures(self, word: Column) -> Column:
        """Return one hash of the word's bits per subset of parts. All bits for a letter belong to the same part."""

        def compute_signature(
            letters: Column, index: int, parts: tuple[int, ...]
        ) -> Column:
            covered = F.filter(
                letters,
                lambda letter: (F.ascii(letter) % (self.n_groups * self.n_parts)).isin(
                    *parts
                ),
            )
            return F.xxhash64(F.lit(index), covered)

        def build_signature_array(letters: Column) -> Column:
            return F.array(
                *(
                    compute_signature(letters, *indexed_parts)
                    for indexed_parts in enumerate(self.part_sets())
                )
            )

        return let(F.sort_array(F.split(word, "")), build_signature_array)


def find_one_edit_pairs(
    words: DataFrame,
    scheme: PartitionScheme = PartitionScheme(),
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the unique pairs of (``word``, ``n``) rows at edit distance 1 as (``word``, ``n``, ``other``, ``other_n``)."""
    left = reduce(DataFrame.union, iter_candidate_buckets(words, scheme, max_bucket))
    right = left.toDF("bucket", "other", "other_n", "other_lack")
    is_canonical_order = F.expr(
        "lack < other_lack OR (lack + other_lack = 0 AND word < other)"
    )
    is_long = F.octet_length("word") > _SHORT_WORD_BYTES
    pairs = left.join(right, "bucket").filter(
        is_canonical_order & (is_long | (F.levenshtein("word", "other", 1) == 1))
    )
    # Verify long words in an aggregate so the check is not pushed into the join, where it would prevent codegen.
    is_match = F.bool_or(~is_long | _is_one_edit(F.col("word"), F.col("other"))).alias(
        "confirmed"
    )
    return (
        pairs.groupBy("word", "n", "other", "other_n")
        .agg(is_match)
        .filter("confirmed")
        .drop("confirmed")
    )


def iter_candidate_buckets(
    words: DataFrame, scheme: PartitionScheme, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield (``bucket``, ``word``, ``n``, ``lack``) DataFrames in which any two words one edit apart share a bucket.

    Each word is emitted as is (``lack`` 0) and as a longer word with one letter deleted (``lack`` 1). A bucket
    has at most ``max_bucket`` rows, unless its words differ at a single position and therefore all match.
    """
    with_signatures = stage(
        words.select("word", "n", scheme.signatures(F.col("word")).alias("signatures"))
    )
    candidates = with_signatures.selectExpr(
        "word", "n", "explode(signatures) AS signature", "explode(array(0, 1)) AS lack"
    )
    # The edit window covers ``width`` letters of the longer word, starting at offset ``head``.
    candidates = candidates.withColumns(
        {"head": F.lit(0), "width": F.length("word") + F.col("lack")}
    )
    while True:
        bucketed = candidates.withColumn("bucket", _bucket_key())
        oversized_buckets = (
            bucketed.filter("width > 1")
            .groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket)
        )
        oversized_buckets = stage(oversized_buckets.select("bucket"))
        if oversized_buckets.isEmpty():
            yield bucketed.select("bucket", "word", "n", "lack")
            return
        hot_keys = HotKeys(bucketed, "bucket")
        yield lookup_join(
            bucketed, oversized_buckets, "bucket", "word", "left_anti", hot_keys
        ).select("bucket", "word", "n", "lack")
        candidates = _split_into_halves(
            stage(
                lookup_join(
                    bucketed, oversized_buckets, "bucket", "word", "left_semi", hot_keys
                ).drop("bucket")
            )
        )


def _is_one_edit(word: Column, other: Column) -> Column:
    """Check whether ``other`` is ``word`` with exactly one letter deleted or substituted."""

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        candidate_len = prefix_len + step
        return F.when(
            F.left(word, candidate_len) == F.left(other, candidate_len), candidate_len
        ).otherwise(prefix_len)

    prefix_len = F.aggregate(
        F.lit([2**bit for bit in reversed(range(30))]), F.lit(0), extend_prefix
    )
    length_diff = F.length(word) - F.length(other)
    return (
        (word != other)
        & length_diff.between(0, 1)
        & (
            F.substr(word, prefix_len + 2)
            == F.substr(other, prefix_len + 2 - length_diff)
        )
    )


def _bucket_key() -> Column:
    """Hash the signature, the edit window bounds, and the prefix and suffix outside the window into a join key."""
    suffix_start = F.col("head") + F.col("width") - F.col("lack") + 1
    return F.xxhash64(
        "signature",
        "head",
        "width",
        F.left("word", "head"),
        F.substr("word", suffix_start),
    )


def _split_into_halves(df: DataFrame) -> DataFrame:
    start = F.col("head")
    width = F.col("width")
    half_width = F.shiftright("width", 1)
    left_half = F.struct(start, half_width.alias("width"))
    right_half = F.struct(
        (start + half_width).alias("head"), (width - half_width).alias("width")
    )
    return df.select(
        "word", "n", "signature", "lack", F.inline(F.array(left_half, right_half))
    )
