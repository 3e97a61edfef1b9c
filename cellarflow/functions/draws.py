"""Deterministic random values derived from a seed, a purpose and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task retried after
executor loss produces the same values. Each purpose gets an independent random stream.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarflow.functions.labels import bucketize

_MANTISSA_BITS = 52
_SHUFFLE_ROUNDS = 24


def random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Hash the seed, purpose and keys into 64 pseudorandom bits for the samplers in this module."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *keys)


def uniform(bits: Column) -> Column:
    """Sample uniformly from the open interval (0, 1), so the logarithm is always finite."""
    return (F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) + 0.5) / float(
        2**_MANTISSA_BITS
    )


def exponential(bits: Column) -> Column:
    """Sample from an exponential distribution with mean 1."""
    return -F.log(uniform(bits))


def normal(bits: Column, stddev: float = 1.0) -> Column:
    """Sample from a normal distribution with mean 0 using the Box-Muller transform."""
    return (
        stddev
        * F.sqrt(2 * exponential(bits))
        * F.cos(math.tau * uniform(F.xxhash64(bits)))
    )


def choice(
    bits: Column, values: Sequence[str], weights: Sequence[float] | None = None
) -> Column:
    """Sample a value with probability proportional to its weight, or uniformly if no weights are given."""
    *thresholds, total_weight = itertools.accumulate(weights or [1] * len(values))
    return bucketize(uniform(bits) * total_weight, thresholds, values)


def permute_index(bits: Column, index: Column, size: Column) -> Column:
    """Map an index through a random permutation of 0..size-1 seeded by ``bits``.

    Rows with the same bits share a permutation, so they can sample without replacement with no data
    exchange. Uses a rotation followed by the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012).
    """

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - current, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    round_keys = F.transform(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), lambda i: F.xxhash64(bits, i)
    )
    return F.aggregate(
        round_keys, F.pmod(F.pmod(bits, size) + index, size), swap_or_not
    )
