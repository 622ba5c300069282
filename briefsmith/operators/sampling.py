"""Seeded shuffles, holdout splits and samples that are independent of input row order."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefsmith.functions.draws import SEED, random_bits
from briefsmith.runtime.bounded import broadcast_if_small
from briefsmith.runtime.running import hash_shifts, with_row_number

EVAL_FRACTION = 0.1


def split_holdout(
    df: DataFrame, key: str, fraction: float = EVAL_FRACTION, seed: int = SEED
) -> DataFrame:
    """Shuffle rows and hold out an exact fraction of them, rounded up.

    Adds `position`, the 1-based row number in the shuffled order, and `subset`, which is 'eval' for
    the first rows and 'train' for the rest. `key` must be a unique integer column.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The held-out share must lie between 0 and 1")
    n_rows = df.count()
    n_eval = math.ceil(n_rows * Fraction(str(fraction)))
    # The hash is one-to-one on 64-bit integers, so distinct keys never collide.
    shuffled = df.withColumn(
        "_lot", random_bits("holdout", [F.col(key).cast("bigint")], seed)
    )
    return (
        with_row_number(shuffled, [], "_lot", shifts=hash_shifts(df, n_rows))
        .withColumn(
            "subset", F.when(F.col("position") <= n_eval, "eval").otherwise("train")
        )
        .drop("_lot")
    )


def sample_one_per_group(
    df: DataFrame, by: Sequence[str], key: str, seed: int = SEED
) -> DataFrame:
    """Sample one random row per group and add the group size as `n_rows`.

    Sampling uses only the unique `key` column; full rows are joined back for the sampled keys.
    """
    sampled_keys = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.min_by(key, random_bits("pick", [key], seed)).alias(key),
    )
    return df.join(broadcast_if_small(sampled_keys.drop(*by)), key)


def sample_rows(
    df: DataFrame, key: Sequence[str], sample_size: int, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `sample_size` of the `n_rows` input rows, in random order."""
    sample_hash = random_bits("sample", key, seed)
    # Pre-filter so that each partition does not contribute `sample_size` candidates.
    fraction = (2 * sample_size + 64) / max(n_rows, 1)
    if fraction < 1:
        df = df.filter(sample_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(sample_hash).limit(sample_size)
