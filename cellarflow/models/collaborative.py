"""Collaborative filtering model: mean + user bias + wine bias + dot(user factors, wine factors).

This is the biased matrix factorization of Koren, Bell and Volinsky (2009). The baseline is the same
model without factors, using only damped biases.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import stars
from cellarflow.models.affinities import compute_affinities
from cellarflow.models.alternating import OTHER_SIDE, BlockedPairs
from cellarflow.models.biases import DAMPING, fit_damped_biases
from cellarflow.models.ridge import Penalty
from cellarflow.operators.joins import CountedHotKeys, lookup_join
from cellarflow.operators.ratings import join_users_and_items, filter_usable_ratings
from cellarflow.session import run_concurrently
from cellarflow.workspace import (
    Scratch,
    free_shuffles,
    new_scratch_path,
    create_local_table,
    stage,
    store,
)

N_FACTORS = 100
REGULARIZATION = 0.05
# Fitting stops when the relative change in the regularized loss is at most TOLERANCE, or after MAX_ITERATIONS.
TOLERANCE = 1e-3
MAX_ITERATIONS = 30
BIAS_ITERATIONS = 10

# Factors are regularized as if every id had this many extra ratings, which shrinks rare ids the most.
_PRIOR_RATINGS = 80
_N_INIT_VECTORS = 1024
_INIT_STDDEV = 0.1
_BLOCK_BYTES = 64 * 2**20
_BYTES_PER_PAIR = 64
_BYTES_PER_FACTOR = 4
# Neither ids nor factors repeat, and attempting dictionary encoding on them doubles the write time.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
_GLOBAL_STATS_SCHEMA = (
    "n_rows bigint, mean_rating double, n_factors int, n_events bigint"
)


@dataclass(frozen=True)
class RatingModel:
    """The global mean and, per side, a table of ``entity_id``, ``n_rows``, ``mean_rating``, ``bias`` and ``factors``.

    ``n_events`` of the ``n_rows`` ratings were added by incremental updates.
    """

    sides: Mapping[str, DataFrame]
    n_rows: int
    mean: float | None
    n_factors: int
    n_events: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a model written by ``save``."""
        global_stats = (
            spark.read.schema(_GLOBAL_STATS_SCHEMA).parquet(f"{path}/overall").first()
        )
        if global_stats.n_factors is None:
            raise ValueError(
                f"The model at {path} was stored by an older version; fit it again."
            )
        return cls(
            {side: spark.read.parquet(f"{path}/{side}s") for side in OTHER_SIDE},
            *global_stats,
        )

    def save(self, path: str, scratch: Scratch | None = None) -> "RatingModel":
        """Overwrite the model at ``path`` and return a copy backed by the written files.

        If the fit's ``scratch`` is given, the sides are written sequentially, freeing each one's solutions afterwards.
        """
        spark = self.sides["user"].sparkSession

        def write_side(side: str) -> DataFrame:
            with scratch.part(side) if scratch else nullcontext():
                return store(self.sides[side], f"{path}/{side}s", **_WRITE_OPTIONS)

        writes = [
            *(partial(write_side, side) for side in self.sides),
            partial(store, self._overall(), f"{path}/overall"),
        ]
        *tables, _ = run_concurrently(spark, *writes, at_most=1 if scratch else None)
        return replace(self, sides=dict(zip(self.sides, tables, strict=True)))

    def parameters(self) -> DataFrame:
        """Return one row per user and per wine, plus a row of kind ``global`` whose bias is the mean."""
        params = self._overall().filter(F.col("n_rows") > 0)
        params = params.select(
            F.lit("global").alias("kind"),
            F.lit("all").alias("entity_id"),
            "n_rows",
            F.col("mean_rating").alias("bias"),
            F.array().cast("array<double>").alias("factors"),
        )
        for side, entities in self.sides.items():
            params = params.union(
                entities.withColumn("kind", F.lit(side)).select(params.columns)
            )
        return params

    def predict(self, pairs: DataFrame, row_id: str) -> DataFrame:
        """Add ``prediction`` to (user_id, item_id) rows. Unknown ids contribute zero, and no row is dropped.

        Also adds ``known_user``, ``known_item`` and, as baselines, the training means ``global_mean``,
        ``user_mean`` and ``item_mean``. Only scalars are joined to the rows, never factor vectors.
        """
        lookups = [
            self.sides[side]
            .select("entity_id", "mean_rating", "bias")
            .toDF(f"{side}_id", f"_{side}", f"_{side}_bias")
            for side in ("user", "item")
        ]
        joined = join_users_and_items(
            self._with_affinity(pairs, row_id), *lookups, row_id, measured_on=pairs
        )
        mean = F.lit(self.mean).cast("double")
        score = sum(
            (
                F.coalesce(term, F.lit(0.0))
                for term in ("_user_bias", "_item_bias", "_affinity")
            ),
            mean,
        )
        return joined.select(
            *pairs.columns,
            *(
                F.isnotnull(f"_{side}_bias").alias(f"known_{side}")
                for side in OTHER_SIDE
            ),
            mean.alias("global_mean"),
            *(
                F.coalesce(f"_{side}", mean).alias(f"{side}_mean")
                for side in OTHER_SIDE
            ),
            F.when(mean.isNotNull(), stars.clip(score)).alias("prediction"),
        )

    def _with_affinity(self, pairs: DataFrame, row_id: str) -> DataFrame:
        if not self.n_factors:
            return pairs.withColumn("_affinity", F.lit(0.0))
        join_key = F.to_json(F.array("user_id", "item_id")).alias("_pair")
        with Scratch(pairs.sparkSession) as scratch:
            affinities = compute_affinities(pairs, self.sides, scratch=scratch)
            affinities = stage(
                affinities.select(join_key, F.col("affinity").alias("_affinity"))
            )
        return lookup_join(
            pairs.select("*", join_key), affinities, "_pair", spread_by=row_id
        )

    def _overall(self) -> DataFrame:
        global_stats = self.n_rows, self.mean, self.n_factors, self.n_events
        return create_local_table(
            self.sides["user"].sparkSession, [global_stats], _GLOBAL_STATS_SCHEMA
        )


class RatingMatrix:
    """The usable ratings, prepared once for fitting any number of models with up to ``max_factors`` factors.

    Use it as a context manager to unpersist its cached blocks on exit. To refit only part of a model, pass
    that model's ``mean`` and, as ``free``, a table of the trainable ``entity_id`` values for each side.
    """

    def __init__(
        self,
        ratings: DataFrame,
        max_factors: int = N_FACTORS,
        block_size: int | None = None,
        mean: float | None = None,
        free: Mapping[str, DataFrame] | None = None,
    ):
        self._block_size = block_size or _BLOCK_BYTES // (
            _BYTES_PER_PAIR + _BYTES_PER_FACTOR * max_factors
        )
        self._blocks, self._blocks_lock = None, Lock()
        # Aggregate a pair's ratings into one row weighted by their count, however often the pair repeats.
        pairs = filter_usable_ratings(ratings).groupBy("user_id", "item_id")
        with Scratch(ratings.sparkSession) as scratch:
            pairs = scratch.stage(
                pairs.agg(F.count("*").alias("weight"), F.sum("rating").alias("stars"))
            )
            free_shuffles(ratings.sparkSession)
            self._number(pairs, mean, free)

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *_) -> None:
        if self._blocks:
            self._blocks.release()

    @property
    def fills_cluster(self) -> bool:
        """Whether a single fit has a full block for every core."""
        return (
            self._n_pairs
            >= self._block_size
            * self._pairs.sparkSession.sparkContext.defaultParallelism
        )

    def fit_biases(self, n_iterations: int = BIAS_ITERATIONS) -> RatingModel:
        """Fit the bias-only model."""
        biases = fit_damped_biases(
            self._pairs,
            self._n_pairs,
            self._most_partners,
            n_iterations,
            self._block_size,
        )
        empty_factors = F.array().cast("array<float>")
        model = self._model(
            {
                side: df.withColumn("factors", empty_factors)
                for side, df in biases.items()
            },
            0,
        )
        return model.save(new_scratch_path(self._pairs.sparkSession, "biases"))

    def fit_factors(
        self,
        n_factors: int = N_FACTORS,
        regularization: float = REGULARIZATION,
        stops: Sequence[int] = (MAX_ITERATIONS,),
        seed: int = presets.SEED,
        tolerance: float = TOLERANCE,
        start: RatingModel | None = None,
        scratch: Scratch | None = None,
    ) -> Iterator[tuple[int, RatingModel]]:
        """Jointly fit the trainable ids' biases and factors, initialized randomly or warm-started from ``start``.

        For each ascending iteration limit in ``stops``, yield the iterations run (fewer on convergence) and the model.
        If ``scratch`` is given, clearing it frees any unsaved models.
        """
        if min(stops) < 1:
            raise ValueError("A fit needs at least one pass.")
        init_vectors = np.random.default_rng(seed).normal(
            0, _INIT_STDDEV, (_N_INIT_VECTORS, 1 + n_factors)
        )
        init_vectors[:, 0] = 0
        penalties = {
            side: Penalty(damping, regularization * _PRIOR_RATINGS, regularization)
            for side, damping in DAMPING.items()
        }
        solution = F.array_prepend("factors", F.col("bias").cast("float")).alias(
            "solution"
        )
        warm_start = start and {
            side: start.sides[side]
            .join(entities.select("entity_id", "number"), "entity_id")
            .select("number", solution)
            for side, entities in self._sides.items()
        }
        output_scratch = scratch or Scratch(self._pairs.sparkSession)
        snapshots = self._blocked().alternate(
            penalties,
            init_vectors.astype(np.float32),
            tolerance,
            stops,
            output_scratch,
            warm_start,
        )

        bias = F.col("solution")[0].cast("double").alias("bias")
        factors = F.slice("solution", 2, F.size("solution")).alias("factors")

        def build_model(solutions: Mapping[str, DataFrame]) -> RatingModel:
            return self._model(
                {
                    side: solutions[side].select("number", bias, factors)
                    for side in solutions
                },
                n_factors,
            )

        yield from (
            (n_iterations, build_model(solutions))
            for n_iterations, solutions in snapshots
        )

    def _number(
        self, pairs: DataFrame, mean: float | None, free: Mapping[str, DataFrame] | None
    ) -> None:
        """Index and summarize both sides, then stage the pairs with numeric ids in place of the original ids."""
        summaries = run_concurrently(
            pairs.sparkSession,
            *(
                partial(_index_and_summarize_ids, pairs, side, free)
                for side in OTHER_SIDE
            ),
        )
        self._sides, totals = (
            dict(zip(OTHER_SIDE, values, strict=True))
            for values in zip(*summaries, strict=True)
        )
        self._most_partners = {
            side: total.most_partners for side, total in totals.items()
        }
        self._n_ids = sum(total.n_ids for total in totals.values())
        self._n_pairs, self._n_rows = totals["user"].n_pairs, totals["user"].n_rows
        self._mean = (
            totals["user"].stars / self._n_rows
            if mean is None and self._n_rows
            else mean
        )

        def join_numeric_ids(df: DataFrame, side: str, salt_col: str) -> DataFrame:
            join_key = f"{side}_id"
            count_col = f"{side}_partners"
            entities = self._sides[side].select(
                "entity_id", "n_partners", "is_free", "number"
            )
            entities = entities.toDF(join_key, count_col, f"{side}_is_free", side)
            hot_keys = CountedHotKeys(entities, join_key, count_col, self._n_pairs)
            return lookup_join(
                df,
                entities,
                join_key,
                salt_col,
                hot=hot_keys,
                n_entries=totals[side].n_ids,
            )

        target = F.col("stars") / F.col("weight") - (self._mean or 0.0)
        # Join wines first to keep their long names out of the second join.
        indexed = join_numeric_ids(
            join_numeric_ids(pairs, "item", "user_id").drop("item_id"), "user", "item"
        )
        indexed = indexed.withColumns(
            {"target": target, "user_hash": F.hash("user_id")}
        )
        self._pairs = stage(indexed.drop("user_id", "stars"))

    def _blocked(self) -> BlockedPairs:
        with self._blocks_lock:
            if self._blocks is None:
                sizes = self._n_pairs, self._n_ids, self._most_partners
                self._blocks = BlockedPairs(self._pairs, *sizes, self._block_size)
        return self._blocks

    def _model(
        self, parameters: Mapping[str, DataFrame], n_factors: int
    ) -> RatingModel:
        columns = "entity_id", "n_rows", "mean_rating", "bias", "factors"
        sides = {
            side: entities.join(parameters[side], "number").select(*columns)
            for side, entities in self._sides.items()
        }
        return RatingModel(sides, self._n_rows, self._mean, n_factors)


def fit_biases(ratings: DataFrame) -> RatingModel:
    """Fit the bias-only baseline on the usable ratings."""
    with RatingMatrix(ratings, max_factors=0) as matrix:
        return matrix.fit_biases()


def fit_factorization(
    ratings: DataFrame,
    path: str,
    n_factors: int = N_FACTORS,
    regularization: float = REGULARIZATION,
    max_passes: int = MAX_ITERATIONS,
    seed: int = presets.SEED,
    tolerance: float = TOLERANCE,
) -> RatingModel:
    """Fit the full model on the usable ratings and save it to ``path``."""
    with Scratch(ratings.sparkSession) as scratch:
        with RatingMatrix(ratings, n_factors) as matrix:
            [(_, model)] = matrix.fit_factors(
                n_factors,
                regularization,
                [max_passes],
                seed,
                tolerance,
                scratch=scratch,
            )
        return model.save(path, scratch)


def _index_and_summarize_ids(
    pairs: DataFrame, side: str, free: Mapping[str, DataFrame] | None
) -> tuple[DataFrame, Row]:
    """Assign unique numeric ids to one side's entities and compute their totals without rescanning the pairs."""
    entities = pairs.groupBy(F.col(f"{side}_id").alias("entity_id")).agg(
        F.sum("weight").alias("n_rows"),
        F.sum("stars").alias("stars"),
        (F.sum("stars") / F.sum("weight")).alias("mean_rating"),
        F.count("*").alias("n_partners"),
    )
    is_free = F.lit(True).alias("is_free")
    if free is None:
        entities = entities.select("*", is_free)
    else:
        entities = entities.join(
            free[side].select("entity_id", is_free), "entity_id", "left"
        )
    indexed = stage(
        entities.sortWithinPartitions("entity_id").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    totals = indexed.agg(
        F.count("*").alias("n_ids"),
        F.max("n_partners").alias("most_partners"),
        F.sum("n_partners").alias("n_pairs"),
        *(F.sum(name).alias(name) for name in ("n_rows", "stars")),
    )
    return indexed, totals.fillna(0).first()
