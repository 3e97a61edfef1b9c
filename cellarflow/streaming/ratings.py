"""Streaming jobs for the rating feed.

Events can be redelivered at any time, and late events must not be dropped. The streams
that count events therefore set no watermark and keep every event id in the state store.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellarflow.functions import stars
from cellarflow.models import patterns
from cellarflow.operators.ratings import (
    flag_events,
    filter_valid_stars,
    filter_usable_ratings,
)
from cellarflow.sources.versioned import AppendOnlyTable, KeyedTable, VersionedTable
from cellarflow.streaming.runner import deduplicate_stream, for_each_batch
from cellarflow.workspace import materialize

_SECONDS_PER_DAY = 24 * 60 * 60
_LATE_AFTER_MICROS = _SECONDS_PER_DAY * 10**6


def append_training_rows(
    feed: DataFrame, personas: DataFrame, listings: DataFrame, folder: str
) -> DataStreamWriter:
    """Convert each event to training rows exactly once, and quarantine events without a valid rating.

    Readers see only committed batches, and replaying a batch leaves committed rows unchanged.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        rejected = events.filter(~stars.on_scale(F.col("rating")))
        for name, df in (
            ("training_rows", flag_events(events, personas, listings)),
            ("quarantine", rejected),
        ):
            AppendOnlyTable(feed.sparkSession, f"{folder}/{name}").append(df, batch_id)

    return for_each_batch(deduplicate_stream(feed, "event_id"), folder, append_batch)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training rows written by ``append_training_rows``."""
    return AppendOnlyTable(spark, f"{folder}/training_rows").read()


def read_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events quarantined by ``append_training_rows``."""
    return AppendOnlyTable(spark, f"{folder}/quarantine").read()


def update_pattern_scores(
    feed: DataFrame,
    history: DataFrame,
    personas: DataFrame,
    listings: DataFrame,
    folder: str,
) -> DataStreamWriter:
    """Add each batch to the 80 stored counts and publish the 16 pattern scores.

    The ratings in ``history`` are counted only on the first run. Each version of the counts
    records its batch id, so a replayed batch is not double-counted.
    """
    counts = VersionedTable(history.sparkSession, f"{folder}/pattern_counts")
    scores = pattern_scores(history.sparkSession, folder)
    if counts.latest() is None:
        counts.publish(patterns.count_patterns(history, listings), "history")
    if scores.latest() is None:
        scores.publish(patterns.compute_balanced_shares(counts.read()))

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully consumed, or its event ids would not reach the state store.
        events = materialize(batch_df)
        if counts.latest().note != f"batch{batch_id}":
            batch_counts = patterns.count_patterns_from_flags(
                flag_events(events, personas, listings)
            )
            counts.publish(
                patterns.sum_counts(counts.read().unionByName(batch_counts)),
                f"batch{batch_id}",
            )
        scores.publish(patterns.compute_balanced_shares(counts.read()))

    return for_each_batch(
        deduplicate_stream(filter_valid_stars(feed), "event_id"), folder, update_scores
    )


def pattern_scores(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table published by ``update_pattern_scores``."""
    return VersionedTable(spark, f"{folder}/pattern_scores")


def update_daily_mix(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Publish event counts per UTC day and rating. Late events update the counts for their event date."""
    table = daily_mix(feed.sparkSession, folder)
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(_event_time()) / _SECONDS_PER_DAY).cast("int")
    )
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("rated_at") > _LATE_AFTER_MICROS
    )
    totals = (
        deduplicate_stream(filter_valid_stars(feed), "event_id")
        .groupBy(day.alias("rating_day"), "rating")
        .agg(F.count("*").alias("n_events"), F.count_if(is_late).alias("n_late"))
    )

    def publish_daily_mix(daily_counts: DataFrame, _: int) -> None:
        share = F.col("n_events") / F.sum("n_events").over(
            Window.partitionBy("rating_day")
        )
        table.publish(daily_counts.withColumn("share", share))

    return for_each_batch(totals, folder, publish_daily_mix, mode="complete")


def daily_mix(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table published by ``update_daily_mix``."""
    return VersionedTable(spark, f"{folder}/daily_mix")


def merge_into_ratings(
    feed: DataFrame, ratings: DataFrame, folder: str
) -> DataStreamWriter:
    """Upsert the latest rating per user and wine into a table seeded from the rating file.

    Events take precedence over file rows, and newer events over older ones, regardless of arrival order.
    """
    table = _open_current_ratings_table(ratings.sparkSession, folder)
    null_long = F.lit(None).cast("long")
    rating_cols = ["user_id", "item_id", "rating"]
    table.start(
        filter_usable_ratings(ratings).select(
            *rating_cols,
            "rating_no",
            null_long.alias("event_id"),
            F.lit(None).cast("timestamp").alias("given_at"),
        )
    )
    events = filter_usable_ratings(feed).select(
        *rating_cols,
        null_long.alias("rating_no"),
        "event_id",
        _event_time().alias("given_at"),
    )
    return for_each_batch(events, folder, lambda batch_df, _: table.upsert(batch_df))


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``merge_into_ratings``; ``rating_no`` or ``event_id`` identifies each rating's source."""
    return _open_current_ratings_table(spark, folder).read().drop("given_at")


def _open_current_ratings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/current_ratings",
        ["user_id", "item_id"],
        ["given_at", "event_id", "rating_no"],
    )


def _event_time() -> Column:
    return F.coalesce("rated_at", "received_at")
