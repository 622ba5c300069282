"""Deterministic, hash-based random sampling.

Each value is a hash of the seed, a salt naming the decision, and the row key. It does not depend
on row order, partitioning, batch boundaries or task retries, and different salts produce
independent values.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
SPLIT_WEIGHTS = {"train": 0.8, "val": 0.1, "test": 0.1}
SPLITS = tuple(SPLIT_WEIGHTS)

Key = Sequence[Column | str]

_RESOLUTION = 1_000_000_000


def random_bits(salt: str, key: Key, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key)


def random_index(size: int, salt: str, key: Key, seed: int = SEED) -> Column:
    """Return a uniformly distributed integer from 0 to `size` - 1."""
    return F.pmod(random_bits(salt, key, seed), size).cast("int")


def random_choice(
    choices: Sequence[Column], salt: str, key: Key, seed: int = SEED
) -> Column:
    """Sample uniformly from the string `choices`, evaluating only the selected expression."""
    if len(choices) == 1:
        return choices[0]
    return F.elt(random_index(len(choices), salt, key, seed) + 1, *choices)


def assign_split(
    key: Key, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Return a split name, sampled in proportion to `weights`."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Split weights must not be negative and must have a positive sum"
        )
    bucket = random_index(_RESOLUTION, "split", key, seed)
    bounds = [
        int(_RESOLUTION * cum_weight / total)
        for cum_weight in accumulate(weights.values())
    ]
    split_index = sum(
        ((bucket >= bound).cast("int") for bound in bounds[:-1]), F.lit(1)
    )
    return F.elt(split_index, *map(F.lit, weights))
