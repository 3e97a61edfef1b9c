"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Texts are scanned once to compute fingerprints. Identical fingerprints are then aggregated into one row,
so any number of duplicates costs the search no more than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.components import connected_components
from cellarflow.llm.vantage import find_spanning_edges
from cellarflow.operators.joins import lookup_join
from cellarflow.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
# Small enough that the per-bit counts fit in 16 bits.
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle. A null or blank text has fingerprint 0.
    """

    def hash_text(encoded: bytes) -> int:
        words = encoded.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(text.as_py() or b"") for text in texts.cast(pa.large_binary())],
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, which must be below 64.
    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not truncated. Each
    input row produces one output row, including duplicates. Rows with null ids are also matched, and a component
    with only null ids has a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    return cluster_fingerprints(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.

    The set of ids to drop grows with the corpus, so it is never broadcast. A shuffle hash join shuffles
    the texts once and avoids sorting them.
    """
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")
    fingerprints = stage(
        docs.select(
            "doc_id",
            row_key,
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    key_counts = (
        cluster_fingerprints(fingerprints, max_distance)
        .groupBy("label", "doc_id", "identity")
        .count()
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "identity", "count")
    ).alias("first")
    canonical_keys = stage(
        key_counts.groupBy("label")
        .agg(first_row)
        .select("first.identity", "first.count")
    )
    keys_to_drop = stage(
        fingerprints.select("identity")
        .distinct()
        .join(canonical_keys.filter("count = 1"), "identity", "left_anti")
    )

    keyed_docs = docs.select(F.struct("*").alias("document"), row_key)
    deduped = keyed_docs.join(
        keys_to_drop.hint("shuffle_hash"), "identity", "left_anti"
    )
    duplicate_keys = canonical_keys.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed_docs.join(duplicate_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduped.select("document.*")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Add ``component_id`` and ``label`` (a representative fingerprint) to materialized ids and fingerprints."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    labels = connected_components(
        find_spanning_edges(distinct, max_distance, shard_size)
    ).toDF("fingerprint", "label")
    # Most documents are singletons. They are left out of the lookup tables and default to their own id and fingerprint.
    duplicates = stage(
        distinct.join(labels, "fingerprint", "left")
        .filter("label IS NOT NULL OR n_rows > 1")
        .select(
            "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    component_ids = duplicates.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    members = stage(
        lookup_join(
            duplicates.drop("first_id"), component_ids, "label", spread_by="fingerprint"
        )
    )
    return lookup_join(
        fingerprints, members, "fingerprint", spread_by="doc_id"
    ).withColumns(
        {
            "label": F.coalesce("label", "fingerprint"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )
