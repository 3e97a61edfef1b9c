"""Test that streaming results match batch results, even after a failure before a micro-batch commit."""

from datetime import UTC, date, datetime, timedelta

import pytest

from cellarflow.models import patterns
from cellarflow.plans.inputs import Inputs
from cellarflow.plans.sql import build_statement
from cellarflow.presets import PREFERENCES
from cellarflow.sources import schemas
from cellarflow.streaming import catalogs, ratings
from cellarflow.streaming.runner import run_available_now, read_parquet_stream
from tests.support import assert_same_rows

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
DAY = timedelta(days=1)


class Stopped(Exception):
    pass


@pytest.fixture
def data(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a runner for two micro-batches. The second fails after writing, so it is replayed on restart."""
    failed_batch_ids = []

    def inject_failure_once(original_for_each_batch):
        def for_each_batch(stream, folder, apply, **options):
            def apply_and_fail(batch_df, batch_id):
                apply(batch_df, batch_id)
                if batch_id == 1 and not failed_batch_ids:
                    failed_batch_ids.append(batch_id)
                    raise Stopped

            return original_for_each_batch(stream, folder, apply_and_fail, **options)

        return for_each_batch

    for module in (catalogs, ratings):
        monkeypatch.setattr(
            module, "for_each_batch", inject_failure_once(module.for_each_batch)
        )

    def run(batches, build_stream, *static_inputs):
        def run_stream():
            run_available_now(
                build_stream(
                    read_parquet_stream(
                        spark, str(tmp_path / "inbox"), batches[0].schema.toDDL()
                    ),
                    *static_inputs,
                    str(tmp_path),
                )
            )

        batches[0].write.parquet(str(tmp_path / "inbox"))
        run_stream()
        batches[1].write.parquet(str(tmp_path / "inbox"), mode="append")
        with pytest.raises(Exception, match="Stopped"):
            run_stream()
        run_stream()
        return str(tmp_path)

    return run


def split_in_half(df):
    return df.randomSplit([1.0, 1.0], seed=3)


def test_pattern_scores_count_history_and_events_exactly_once(spark, data, replay):
    output_dir = replay(
        split_in_half(data.rating_feed),
        ratings.update_pattern_scores,
        data.ratings,
        data.personas,
        data.listings,
    )
    combined_df = data.training_rows.unionByName(
        data.feed_rows, allowMissingColumns=True
    )
    assert_same_rows(
        ratings.pattern_scores(spark, output_dir).read(),
        patterns.compute_balanced_shares(
            patterns.count_patterns_from_flags(combined_df)
        ),
    )


def test_late_events_update_daily_mix_for_their_utc_date(spark, table, replay):
    on_time_event = (1, "u", "w", 5, NOON, NOON + DAY)
    first_batch = table(
        schemas.RATING_FEED,
        on_time_event,
        (2, "u", None, 4, None, NOON + 300 * DAY),
        (3, "u", "w", 6, NOON, NOON),
    )
    second_batch = table(
        schemas.RATING_FEED,
        on_time_event,
        (4, "u", "w", 1, NOON, NOON + DAY + timedelta(microseconds=1)),
    )
    assert sorted(
        ratings.daily_mix(
            spark, replay([first_batch, second_batch], ratings.update_daily_mix)
        )
        .read()
        .collect()
    ) == [
        (date(2025, 3, 1), 1, 1, 1, 0.5),
        (date(2025, 3, 1), 5, 1, 0, 0.5),
        (date(2025, 12, 26), 4, 1, 0, 1.0),
    ]


def test_upsert_keeps_latest_rating_regardless_of_arrival_order(spark, table, replay):
    history = [
        (1, "u", "a", 1),
        (2, "u", "a", 2),
        (3, "u", "a", 9),
        (9, "u", "b", 1),
        (10, "u", None, 3),
    ]
    first_batch = table(
        schemas.RATING_FEED, (1, "u", "b", 5, NOON, NOON), (6, "v", "a", 4, None, NOON)
    )
    second_batch = table(
        schemas.RATING_FEED,
        (7, "u", "b", 2, NOON - DAY, NOON + DAY),
        (5, "v", "a", 3, NOON, NOON),
        (8, "u", "a", None, NOON, NOON),
    )
    output_dir = replay(
        [first_batch, second_batch],
        ratings.merge_into_ratings,
        table("rating_no long, user_id string, item_id string, rating int", *history),
    )
    assert sorted(ratings.current_ratings(spark, output_dir).collect()) == [
        ("u", "a", 2, 2, None),
        ("u", "b", 5, None, 1),
        ("v", "a", 4, None, 6),
    ]


def test_streaming_bridge_matches_batch_bridge(spark, data, replay):
    assert_same_rows(
        catalogs.open_bridge_table(
            spark, replay(split_in_half(data.shop_lines), catalogs.update_bridge)
        ).read(),
        data.bridge,
    )


def test_only_a_newer_change_restores_a_deleted_review(spark, data, table, replay):
    def make_review_fields(title):
        return title, "Merlot", "Spain", None, 90, None

    def make_change(change_id, review_id, changed_at, title):
        return (
            change_id,
            review_id,
            changed_at,
            title is None,
            *make_review_fields(title),
        )

    reviews = table(
        schemas.REVIEWS,
        *((review_id, *make_review_fields("start")) for review_id in (1, 2, 3)),
    )
    first_batch = table(
        schemas.REVIEW_CHANGES,
        make_change(1, 1, NOON, None),
        make_change(2, 2, NOON, None),
        make_change(4, 4, NOON, "new"),
    )
    late_changes = [
        make_change(5, 1, NOON - DAY, "stale"),
        make_change(6, 2, NOON + DAY, "back"),
        make_change(3, 4, NOON, "tie"),
        make_change(7, 9, NOON, None),
    ]
    output_dir = replay(
        [first_batch, table(schemas.REVIEW_CHANGES, *late_changes)],
        catalogs.apply_review_changes,
        reviews,
        data.bridge,
    )
    catalog_df = catalogs.aligned_catalog(spark, output_dir).select(
        "review_id", "title", "country_norm", "change_id"
    )
    assert sorted(catalog_df.collect()) == [
        (2, "back", "Spain", 6),
        (3, "start", "Spain", None),
        (4, "new", "Spain", 4),
    ]
