"""Approximate top terms (heavy hitters) for a corpus with too many distinct phrases to shuffle.

Each task maintains a fixed-size Misra-Gries summary, and only the summaries are shuffled. Errors are
additive when summaries are merged (Agarwal et al., 2012), so with c counters a count is underestimated
by at most the total number of occurrences divided by c, and is never overestimated.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.operators.ranking import top_k


def approx_top_terms(
    documents: DataFrame,
    terms: Column,
    k: int = presets.VOCABULARY_SIZE,
    n_counters: int = 100_000,
) -> DataFrame:
    """Return the top k elements of an array column by ``approx_count``."""
    capacity = max(n_counters, k)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            partial_counts.append(
                pa.table(
                    pc.value_counts(batch[0].flatten()).flatten(),
                    names=["term", "count"],
                )
            )
            if sum(map(len, partial_counts)) > 4 * capacity:
                partial_counts = [_prune_counters(partial_counts, capacity)]
        if partial_counts:
            yield from _prune_counters(partial_counts, capacity).to_batches()

    summaries = documents.select(terms.alias("terms")).mapInArrow(
        summarize_partition, "term string, count long"
    )
    totals = summaries.groupBy("term").agg(F.sum("count").alias("approx_count"))
    return top_k(totals, [F.desc("approx_count"), "term"], k).select(
        "rank_no", "term", "approx_count"
    )


def _prune_counters(partial_counts: list[pa.Table], capacity: int) -> pa.Table:
    """Merge partial counts, keep the top ``capacity`` counters and subtract the largest evicted count from each."""
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("term", use_threads=False)
        .aggregate([("count", "sum")])
    )
    sorted_totals = totals.sort_by([("count_sum", "descending")])
    max_evicted_count = (
        sorted_totals["count_sum"][capacity] if len(sorted_totals) > capacity else 0
    )
    top_counters = sorted_totals.slice(0, capacity)
    return pa.table(
        {
            "term": top_counters["term"],
            "count": pc.subtract(top_counters["count_sum"], max_evicted_count),
        }
    )
