"""Group the misspellings in a corpus under their canonical forms.

Word counts are aggregated map-side before the shuffle, so very frequent words do not cause skew.
All later steps operate on the vocabulary rather than on documents.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.partenum import (
    MAX_BUCKET_SIZE,
    PartitionScheme,
    find_one_edit_pairs,
)
from cellarflow.operators.joins import lookup_join
from cellarflow.workspace import stage

MIN_LENGTH = 7
_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` Latin-1 letters in the full ``text``.

    Only A to Z are lowercased. Null or empty texts yield no words. Duplicate rows and rows with a
    null id are included, and other columns are ignored.
    """
    words = F.regexp_extract_all("text", F.lit(f"{_LETTER}{{{min_length},}}+"), 0)
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    scheme: PartitionScheme = PartitionScheme(),
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` its number of neighbors at edit distance 1 (one inserted,
    deleted or substituted code point). ``form`` is the most frequent neighbor, the smallest on a tie,
    provided its frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the canonical form at the end of the ``form`` chain, or the word itself if ``form`` is null.

    Null words are skipped, duplicate rows are counted, and words are compared without truncation. Other
    columns are ignored, and empty input yields no rows. ``scheme`` and ``max_bucket`` affect only performance.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be used more often than its variants, or forms could run in a circle."
        )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage(
        word_counts.filter(
            F.when(F.col("n") >= min_count, F.length("word")) >= min_length
        )
    )

    neighbors = (
        find_one_edit_pairs(vocabulary, scheme, max_bucket)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best"),
        )
    )
    best = F.when(F.col("best.near_n") >= dominance * F.col("n"), F.col("best"))
    word_forms = vocabulary.join(neighbors, "word", "left").select(
        "word",
        best["near"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        best["near_n"].alias("form_n"),
    )
    return _resolve_canonical_forms(stage(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _resolve_canonical_forms(word_forms: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping. Chains are short because counts grow geometrically."""
    variants = word_forms.filter("form IS NOT NULL").withColumn("root", F.col("form"))
    while True:
        next_hops = variants.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = stage(lookup_join(variants, next_hops, "root", spread_by="word"))
        variants = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return variants.unionByName(
                word_forms.filter("form IS NULL").withColumn("root", F.col("word"))
            )
