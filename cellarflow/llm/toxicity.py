"""Train a toxicity classifier from confirmed toxic examples and unlabelled text.

Reports confirm some documents as toxic, but the rest of the corpus cannot be assumed clean. It is treated
as a mixture with a given or estimated class prior, which the non-negative positive-unlabelled (PU) risk
corrects for. A first pass over the corpus selects the terms that are overrepresented in the positives.
A second featurizes and shards all documents; one classifier is fitted per shard and the weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.llm.batches import split_batches, iter_text_slices
from cellarflow.llm.pu_learning import (
    BUCKET_BITS,
    SparseRows,
    TermHasher,
    estimate_prior,
    fit_weights,
    sigmoid,
)
from cellarflow.workspace import create_local_table, stage

THRESHOLD = 0.5
_SLICE_BYTES = 2**17
# A term must be twice as frequent in the positives, with a log-likelihood ratio unlikely to arise by chance.
_MIN_LIFT, _MIN_EVIDENCE = 2, 5.0
# During term selection, a text's weight grows smoothly with its length and saturates at this many words.
_SATURATION_WORDS = 500
# Smoothing added to every text's word count, so one word cannot give a very short text an extreme score.
_PADDING_WORDS = 50
_MIN_PRIOR = 1e-6
_TERM_COUNT_COLUMNS = "n_uses", "n_positive_uses", "n_positives"
_MODEL_SCHEMA = "buckets array<long>, weights array<double>, intercept double"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose features are the square roots of term frequencies per hundred words."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            np.array(row.buckets, np.int64),
            np.array(row.weights, np.float64),
            row.intercept,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path, so that later corpora can be scored without labels."""
        parameters = self.buckets.tolist(), self.weights.tolist(), self.intercept
        create_local_table(spark, [parameters], _MODEL_SCHEMA).write.parquet(path)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the lowest score, never null."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(self.buckets)
            for texts in batches:
                margins = [
                    extractor.of(texts[rows]).times(self.weights)
                    for rows in iter_text_slices(texts, _SLICE_BYTES)
                ]
                yield pa.array(sigmoid(np.concatenate([[], *margins]) + self.intercept))

        return toxicity(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
        return docs.filter(self.score(F.col("text")) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 20_000,
    shard_size: int = 50_000,
    n_steps: int = 200,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), where 1 means confirmed.

    The positives are a sample of at most ``max_positives`` confirmed documents. Every document is used,
    untruncated, as an unlabelled example. ``prior`` is the toxic fraction of the corpus. If omitted, each
    shard estimates it from the positives and its unlabelled texts; a prior above 0.5 must be passed
    explicitly. All discriminative terms are used; they are hash buckets, so there are at most 2^22.

    Labels other than 1 and labels with no matching document are ignored, so the labelled rows need not be
    a random sample. Null texts are treated as empty, and long texts are hashed in windows. Duplicate rows
    are counted, rows with a null id are never positives, and other columns are ignored. If no term is
    discriminative (e.g. on empty input), every text scores the given prior, or else the confirmed fraction.
    """
    docs = docs.select("doc_id", "text")
    confirmed = stage(
        labels.filter("toxic = 1")
        .select("doc_id")
        .distinct()
        .join(docs, "doc_id", "left_semi")
    )
    n_docs = docs.count()
    n_confirmed = confirmed.count()
    base_prior = _clip_prior(n_confirmed / max(n_docs, 1) if prior is None else prior)

    sample = confirmed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_positives)
    positive_ids = sample.toArrow()["doc_id"].combine_chunks()
    buckets = _select_discriminative_terms(docs, positive_ids) if n_confirmed else []
    if not len(buckets):
        return ToxicityModel(
            np.empty(0, int), np.empty(0), math.log(base_prior / (1 - base_prior))
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
        is_positive = shard["is_positive"].to_numpy()
        rows = np.repeat(np.arange(len(shard)), kernels.list_lengths(shard["terms"]))
        examples = SparseRows(
            len(shard),
            rows,
            kernels.flatten_lists(shard["terms"]),
            kernels.flatten_lists(shard["rates"]),
        )
        if is_positive.all():
            return pa.table({})
        shard_prior = (
            estimate_prior(examples, is_positive, len(buckets), base_prior)
            if prior is None
            else prior
        )
        weights = fit_weights(
            examples, is_positive, len(buckets), _clip_prior(shard_prior), n_steps
        )
        return pa.table({"term": np.arange(len(weights)), "weight": weights})

    shards = _shard_examples(
        stage(_build_examples(docs, positive_ids, buckets)),
        math.ceil(n_docs / shard_size),
    )
    shard_weights = shards.groupBy("shard").applyInArrow(
        fit_shard, "term long, weight double"
    )
    avg_weights = (
        shard_weights.groupBy("term")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("term")["weight"]
    )
    return ToxicityModel(buckets, avg_weights.to_numpy()[:-1], avg_weights[-1].as_py())


def _clip_prior(prior: float) -> float:
    return min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)


class _FeatureExtractor:
    """Converts texts to sparse feature vectors for the model."""

    def __init__(self, buckets: np.ndarray):
        self._hasher = TermHasher()
        self._term_of_bucket = np.full(2**BUCKET_BITS, -1, np.int32)
        self._term_of_bucket[buckets] = np.arange(len(buckets))

    def of(self, texts: pa.Array) -> SparseRows:
        counts, n_words = self._hasher.count(texts)
        terms = self._term_of_bucket[counts.columns]
        in_vocab = np.flatnonzero(terms >= 0)
        rates = (
            100
            * counts.values[in_vocab]
            / (n_words[counts.rows[in_vocab]] + _PADDING_WORDS)
        )
        return SparseRows(
            len(texts),
            counts.rows[in_vocab],
            terms[in_vocab],
            np.sqrt(rates).astype(np.float32),
        )


def _select_discriminative_terms(docs: DataFrame, positive_ids: pa.Array) -> np.ndarray:
    """Return the hash buckets that are significantly overrepresented in the positives relative to the corpus.

    Uses term frequency rather than document frequency: a long clean text may contain almost any word
    once, while a toxic one repeats it. To keep any single text from dominating, counts from long texts
    are downweighted, and a term must occur in more than one positive.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        totals = np.zeros((3, 2**BUCKET_BITS), np.float32)
        term_freq, positive_term_freq, positive_doc_freq = totals
        for batch in split_batches(batches, _SLICE_BYTES):
            counts, n_words = hasher.count(batch["text"])
            weighted_counts = (
                counts.values / np.hypot(1, n_words / _SATURATION_WORDS)[counts.rows]
            ).astype(np.float32)
            in_positive = pc.is_in(batch["doc_id"], positive_ids).to_numpy(
                zero_copy_only=False
            )[counts.rows]
            np.add.at(term_freq, counts.columns, weighted_counts)
            np.add.at(
                positive_term_freq,
                counts.columns[in_positive],
                weighted_counts[in_positive],
            )
            np.add.at(positive_doc_freq, counts.columns[in_positive], np.float32(1))
        seen_buckets = np.flatnonzero(term_freq)
        yield pa.record_batch(
            [seen_buckets, *totals[:, seen_buckets]], ["bucket", *_TERM_COUNT_COLUMNS]
        )

    partial_counts = docs.mapInArrow(
        count_terms,
        "bucket long, n_uses float, n_positive_uses float, n_positives float",
    )
    terms = stage(
        partial_counts.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS)
        )
    )
    positive_share = (
        terms.selectExpr("sum(n_positive_uses) / sum(n_uses)").first()[0] or 0.0
    )

    def partial_llr(count: Column, expected_share: float) -> Column:
        return F.coalesce(
            count * F.log(F.try_divide(count, F.col("n_uses") * expected_share)),
            F.lit(0.0),
        )

    positive_freq = F.col("n_positive_uses")
    llr = partial_llr(positive_freq, positive_share) + partial_llr(
        F.col("n_uses") - positive_freq, 1 - positive_share
    )
    is_overrepresented = (F.col("n_positives") > 1) & (
        positive_freq > _MIN_LIFT * positive_share * F.col("n_uses")
    )
    selected_terms = terms.filter(is_overrepresented & (llr >= _MIN_EVIDENCE)).select(
        "bucket"
    )
    return np.sort(selected_terms.toArrow()["bucket"].to_numpy())


def _build_examples(
    docs: DataFrame, positive_ids: pa.Array, buckets: np.ndarray
) -> DataFrame:
    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(buckets)

        def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            features = extractor.of(batch["text"])
            sizes = np.bincount(features.rows, minlength=len(batch))
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "is_positive": pc.is_in(batch["doc_id"], positive_ids),
                    "terms": kernels.to_list_array(features.columns, sizes),
                    "rates": kernels.to_list_array(features.values, sizes),
                }
            )

        return map(featurize_batch, split_batches(batches, _SLICE_BYTES))

    schema = (
        docs.select("doc_id").schema.toDDL()
        + ", is_positive boolean, terms array<int>, rates array<float>"
    )
    return docs.mapInArrow(featurize_partition, schema)


def _shard_examples(examples: DataFrame, n_shards: int) -> DataFrame:
    """Assign each document to one shard as unlabelled, and replicate the bounded positive sample to all shards."""
    shard_key = F.coalesce(F.col("doc_id"), F.monotonically_increasing_id())
    shard = F.pmod(F.xxhash64(shard_key), F.lit(n_shards))
    unlabelled = examples.withColumns({"is_positive": F.lit(False), "shard": shard})
    positives = (
        examples.filter("is_positive")
        .groupBy("doc_id")
        .agg(F.max(F.struct(*examples.columns)).alias("one"))
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard")
    return unlabelled.unionByName(positives.select("one.*", all_shards))
