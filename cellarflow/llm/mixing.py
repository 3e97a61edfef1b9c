"""Weighted source mixing with hierarchical token budget allocation.

The token budget is allocated top-down over a hierarchy, such as domain, language and source. If a node
cannot fill its share, the shortfall is redistributed to its siblings; only the shortfall of an entire
subtree propagates upward. Each leaf fills its quota with full epochs plus a partial epoch, in seeded order.

Only built-in Spark functions are used. Documents are never sorted: the partial epoch's cutoff is
computed from aggregated token counts and applied as one filter threshold per leaf.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.functions.draws import random_bits
from cellarflow.operators.joins import HotKeys, lookup_join
from cellarflow.operators.ranking import with_running_total
from cellarflow.workspace import stage

ANY = "*"
_DRAW_BITS = 62
# Histogram bin widths, in bits, for each pass of the threshold search. Each pass is 128 times finer.
_RANGE_BITS = (55, 48)


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a corpus mixture.

    ``weights`` maps a node path, such as ``("web", "en")``, to its weight relative to its siblings.
    ``ANY`` is a wildcard, and the matching path with the fewest wildcards takes precedence. Weights
    default to 1, and a weight of 0 excludes a subtree. The budget is ``total_tokens`` if set, otherwise
    ``share`` times the corpus token count. Each document is used at most ``max_epochs`` times.
    """

    weights: Mapping[tuple[str, ...], float]
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at the given 1-based ``depth`` of ``path``."""
        rules = sorted(
            (rule for rule in self.weights if len(rule) == depth),
            key=lambda rule: rule.count(ANY),
        )

        def weight_if_matches(rule: tuple[str, ...]) -> Column:
            conditions = [path[i] == name for i, name in enumerate(rule) if name != ANY]
            return F.when(
                reduce(operator.and_, conditions, F.lit(True)),
                float(self.weights[rule]),
            )

        return F.coalesce(*map(weight_if_matches, rules), F.lit(1.0))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Column | str],
    config: MixtureConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Return the sampled documents with all their columns, one row per document and 0-based ``epoch``.

    ``levels`` lists the hierarchy columns, top level first. ``token_count`` is the document size and
    defaults to the word count of ``text``. A leaf's partial epoch is the prefix of its seeded order that
    is closest to the quota, so the error is at most half a document; ties go to the shorter prefix.
    If the corpus is too small for the budget, all of it is used ``max_epochs`` times.

    A null level value is treated as a regular node. Documents without tokens, such as null or empty
    texts, are never sampled, and long ones are never truncated. Rows with the same ``doc_id``, or with
    a null id and the same text, are all counted and are sampled together. Empty input returns no rows.
    An existing ``epoch`` column is overwritten; no other column names can collide.
    """
    has_tokens = F.col("text").rlike(r"\S") if token_count is None else token_count > 0
    token_count = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    keyed_docs = docs.filter(has_tokens).select(
        F.struct("*").alias("document"),
        F.to_json(F.array(*levels).cast("array<string>")).alias("leaf"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("identity"),
        token_count.cast("long").alias("tokens"),
    )
    doc_sizes = stage(keyed_docs.drop("document"))
    hot_leaves = HotKeys(doc_sizes, "leaf")

    leaf_totals = stage(doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply")))
    quotas = allocate_quotas(
        leaf_totals.withColumn("path", F.from_json("leaf", "array<string>")),
        len(levels),
        config,
    )
    epochs = stage(
        quotas.selectExpr(
            "leaf", "quota div supply AS whole_epochs", "quota % supply AS rest"
        )
    )
    draw = F.shiftrightunsigned(
        random_bits(config.seed, "epoch", "whole_epochs", "identity"), 64 - _DRAW_BITS
    )
    last_epoch = lookup_join(
        doc_sizes, epochs, "leaf", "identity", "inner", hot_leaves
    ).withColumn("draw", draw)
    sampling_plan = stage(
        epochs.join(
            _find_sampling_thresholds(last_epoch.filter(F.col("rest") > 0), hot_leaves),
            "leaf",
            "left",
        )
    )

    n_epochs = F.col("whole_epochs") + F.when(draw < F.col("prefix_end"), 1).otherwise(
        0
    )
    epoch_indices = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1))
    sampled = lookup_join(
        keyed_docs, sampling_plan, "leaf", "identity", "inner", hot_leaves
    ).withColumn("epoch", F.explode(epoch_indices))
    return sampled.select(
        F.col("document").withField("epoch", F.col("epoch")).alias("used")
    ).select("used.*")


def allocate_quotas(
    leaves: DataFrame, n_levels: int, config: MixtureConfig
) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` and ``supply``. Excluded leaves are dropped."""
    depths = range(1, n_levels + 1)
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = config.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    included_leaves = leaves.filter(
        reduce(
            operator.and_, (config.weight(F.col("path"), depth) > 0 for depth in depths)
        )
    )

    def aggregate_nodes(depth: int) -> DataFrame:
        return (
            included_leaves.groupBy(F.slice("path", 1, depth).alias("node"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth - 1),
                    "weight": config.weight(F.col("node"), depth),
                }
            )
        )

    budgets = _allocate_sibling_quotas(
        aggregate_nodes(1).withColumn("budget", F.lit(float(total_budget)))
    )
    for depth in depths[1:]:
        budgets = _allocate_sibling_quotas(
            aggregate_nodes(depth).join(
                budgets.withColumnRenamed("node", "parent"), "parent"
            )
        )
    quotas = budgets.select(
        F.col("node").alias("path"), F.round("budget").cast("long").alias("quota")
    )
    return included_leaves.join(quotas, "path")


def _allocate_sibling_quotas(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capping each child at its capacity (water-filling).

    Children saturate in ascending order of capacity / weight. For each child, assuming that all preceding
    siblings are saturated gives a candidate allocation rate. The actual rate is the maximum of these.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    preceding_capacity = F.sum("capacity").over(
        sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("capacity")
    reverse_window = Window.partitionBy("parent").orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("node")
    )
    remaining_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_rates = children.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    allocation = F.col("weight") * F.max("rate").over(Window.partitionBy("parent"))
    return with_rates.select(
        "node", F.least(allocation, F.col("capacity")).alias("budget")
    )


def _find_sampling_thresholds(candidates: DataFrame, hot_leaves: HotKeys) -> DataFrame:
    """Find each leaf's exclusive ``draw`` threshold that brings the sampled token count closest to ``rest``."""

    def compute_cumulative_tokens(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("leaf", "rest", order_col).agg(
            F.sum("tokens").alias("tokens")
        )
        return with_running_total(
            totals, ["leaf"], [order_col], F.col("tokens"), "reached"
        )

    for bin_bits in _RANGE_BITS:
        candidates = candidates.withColumn("range", F.shiftright("draw", bin_bits))
        boundary_totals = compute_cumulative_tokens(candidates, "range").filter(
            "reached - tokens < rest AND rest <= reached"
        )
        boundary_bins = stage(
            boundary_totals.selectExpr(
                "leaf", "range AS last_range", "rest - reached + tokens AS rest"
            )
        )
        candidates = lookup_join(
            candidates.drop("rest"),
            boundary_bins,
            "leaf",
            "identity",
            "inner",
            hot_leaves,
        )
        candidates = candidates.filter("range = last_range").drop("last_range")
    first_excluded_draw = F.min(
        F.when(
            2 * F.col("reached") - F.col("tokens") >= 2 * F.col("rest"), F.col("draw")
        )
    )
    threshold = F.coalesce(first_excluded_draw, F.max("draw") + 1)
    return (
        compute_cumulative_tokens(candidates, "draw")
        .groupBy("leaf")
        .agg(threshold.alias("prefix_end"))
    )
