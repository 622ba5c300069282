"""Cleaning, labelling, capping, splitting and sharding product reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.functions import draws, labels, text
from briefsmith.runtime.running import limit_per_group

KEY_COLUMNS = ("review_id",)
CATEGORY_QUOTA = 10_000
NUM_SHARDS = 16


def drop_null_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews whose `text` is null. Empty strings are kept."""
    return reviews.filter(F.col("text").isNotNull())


def label(
    reviews: DataFrame,
    score: Column | None = None,
    topic_rules: Sequence[tuple[str, str]] = labels.TOPIC_RULES,
    default_topic: str = labels.DEFAULT_TOPIC,
) -> DataFrame:
    """Drop reviews with null `text`, clean the rest, and add `topic`, `score` and `sentiment`.

    The score defaults to each review's `rating`, falling back to `overall`.
    """
    score_col = labels.score() if score is None else score
    return (
        drop_null_text(reviews)
        .withColumns({"text": text.clean_text("text"), "score": score_col})
        .withColumns(
            {
                "topic": labels.topic("text", topic_rules, default_topic),
                "sentiment": labels.rating_sentiment(F.col("score")),
            }
        )
    )


def split(
    reviews: DataFrame,
    key: draws.Key = KEY_COLUMNS,
    weights: Mapping[str, float] = draws.SPLIT_WEIGHTS,
    seed: int = draws.SEED,
) -> DataFrame:
    """Add `split`. Assignments are stable when rows are added or the table is rewritten."""
    return reviews.withColumn("split", draws.assign_split(key, weights, seed))


def limit_per_category(reviews: DataFrame, quota: int = CATEGORY_QUOTA) -> DataFrame:
    """Keep the first `quota` reviews per category by `review_id`, numbered in `position`."""
    return limit_per_group(reviews, ["category"], "review_id", quota)


def shard(
    reviews: DataFrame, n_shards: int = NUM_SHARDS, key: draws.Key = KEY_COLUMNS
) -> DataFrame:
    """Add a uniformly distributed `shard` and rebalance for a write partitioned by shard.

    The hint lets Spark split each shard across as many tasks and files as its size requires.
    """
    sharded = reviews.withColumn("shard", draws.random_index(n_shards, "shard", key))
    return sharded.hint("rebalance", "shard")
