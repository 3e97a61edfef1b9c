"""Streaming queries for the shop and review catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellarflow import presets
from cellarflow.functions import matching
from cellarflow.models.patterns import PatternScorer
from cellarflow.operators import recommend
from cellarflow.operators.bridge import align_reviews, build_bridge
from cellarflow.operators.shop import clean_listings
from cellarflow.sources.versioned import KeyedTable, VersionedTable
from cellarflow.streaming.runner import for_each_batch
from cellarflow.workspace import materialize


def update_bridge(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain attribute counts per variety in streaming state, and upsert the varieties updated by each batch."""
    table = open_bridge_table(lines.sparkSession, folder)
    bridge = build_bridge(clean_listings(lines))
    return for_each_batch(
        bridge, folder, lambda batch_df, _: table.upsert(batch_df), mode="update"
    )


def open_bridge_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the output table of ``update_bridge``. Listing counts only increase, so they identify the latest row."""
    return KeyedTable(spark, f"{folder}/bridge", ["variety"], ["n_listings"])


def update_persona_lists(
    reviews: DataFrame,
    bridge: DataFrame,
    personas: DataFrame,
    scorer: PatternScorer,
    folder: str,
    n: int = presets.DEFAULT_TOP_N,
) -> DataStreamWriter:
    """Publish the running top n reviews for each distinct persona.

    The only persisted state is a ``Shortlist``. Merging a batch into it is idempotent,
    so a restart cannot produce duplicate reviews.
    """
    shortlist_table = VersionedTable(personas.sparkSession, f"{folder}/shortlist")
    output_table = persona_lists(personas.sparkSession, folder)
    distinct_personas = materialize(
        personas.select(*presets.PREFERENCES)
        .distinct()
        .withColumn("taste", matching.taste_code())
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = recommend.with_profile(
            align_reviews(batch_df, bridge), "review_id"
        )
        if shortlist_table.latest():
            existing_df = shortlist_table.read()
            candidates = candidates.join(
                F.broadcast(existing_df), "review_id", "left_anti"
            ).unionByName(existing_df)
        shortlist = recommend.Shortlist.of(candidates, "review_id", n)
        shortlist_table.publish(shortlist.wines)
        recommendations = distinct_personas.join(
            F.broadcast(shortlist.by_taste(scorer)), "taste"
        )
        output_table.publish(
            recommendations.select(
                *presets.PREFERENCES, "rank_no", "review_id", "recommend_score"
            )
        )

    return for_each_batch(reviews, folder, process_batch)


def persona_lists(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the output table of ``update_persona_lists``."""
    return VersionedTable(spark, f"{folder}/persona_lists")


def apply_review_changes(
    changes: DataFrame, reviews: DataFrame, bridge: DataFrame, folder: str
) -> DataStreamWriter:
    """Upsert change events into the aligned review catalog, aligning only the changed rows.

    Withdrawn reviews are kept as tombstones, so that a late-arriving older update cannot restore them.
    """
    table = _open_catalog_table(reviews.sparkSession, folder)
    default_change_columns = {
        "change_id": F.lit(None).cast("long"),
        "changed_at": F.lit(None).cast("timestamp"),
        "withdrawn": F.lit(False),
    }
    table.start(
        align_reviews(reviews, bridge).withColumns(default_change_columns),
        is_unique=True,
    )
    return for_each_batch(
        changes,
        folder,
        lambda batch_df, _: table.upsert(
            align_reviews(batch_df, bridge, row_id="change_id")
        ),
    )


def aligned_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active reviews maintained by ``apply_review_changes``, each with its latest ``change_id`` or null."""
    return (
        _open_catalog_table(spark, folder)
        .read()
        .filter(~F.col("withdrawn"))
        .drop("changed_at", "withdrawn")
    )


def _open_catalog_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/aligned_catalog", ["review_id"], ["changed_at", "change_id"]
    )
