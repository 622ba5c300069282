"""Topic modeling of review texts with online variational latent Dirichlet allocation (LDA).

Words in any script are hashed into a fixed number of features, which bounds the model size without
dropping any words. Each iteration processes a full-size bootstrap sample of the reviews: tasks
infer per-review topic mixtures and Spark sums their expected word counts.

Given the same seed and partitioning, the model matches MLlib's `LDA` with `subsamplingRate=1`,
which is slower on large tables because it runs inference one review at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions.draws import SEED
from briefsmith.functions.text import null_to_empty
from briefsmith.functions.text import words as ascii_words
from briefsmith.learning.mixtures import Bags, expected_logs, pack_bags, trigamma
from briefsmith.operators.vectors import Arrays, reduce_arrays
from briefsmith.runtime.scratch import checkpoint

TOPICS = 12
FEATURES = 1 << 15

# Han ideographs are written without spaces, so treat each one as a word.
_WORD = r"\p{IsHan}|[\p{L}\p{M}&&[^\p{IsHan}]]+"
_TERMS_PER_NAME = 6
_UPDATES = 10
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
# Fitted MLlib models use this seed for topic assignment, regardless of the training seed.
_ASSIGNMENT_SEED = 1_421_925_485
_BATCH_BYTES = 8 << 20


def _terms() -> Column:
    """Tokenize the review text and remove English stop words, which carry no topic signal."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    text = null_to_empty("text")
    # ASCII fast path: skip the per-character Unicode script lookup, which doubles the runtime.
    words = F.when(F.length(text) == F.octet_length(text), ascii_words(text)).otherwise(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
    )
    return F.filter(words, lambda word: ~word.isin(stop_words))


def _hash_term(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FEATURES)).cast("int")


def _features() -> Column:
    return F.transform(_terms(), _hash_term)


def _draw_initial_values(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample one row of initial values near 1 per seed, using the same gamma sampler as MLlib."""
    commons = spark._jvm.org.apache.commons.math3.random
    breeze = spark._jvm.breeze.stats.distributions
    rng = commons.MersenneTwister()
    generator = commons.RandomDataGenerator(rng)
    gamma = breeze.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, breeze.RandBasis(rng)
    )
    rows = []
    for seed in seeds:
        generator.reSeed(seed)
        rows.append(gamma.sample(size).mkString(" ").split())
    return np.array(rows, np.float64)


def _feature_weights(features: list[int], topics: np.ndarray) -> np.ndarray:
    """Build the feature-by-topic weight matrix. Unseen features have zero weight."""
    weights = np.zeros((FEATURES, len(topics)))
    weights[features] = np.exp(expected_logs(topics)).T
    return weights


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model: feature-by-topic weights, topic prior, and names built from top terms."""

    weights: np.ndarray
    prior: np.ndarray
    names: list[str]

    def assign(self, reviews: DataFrame) -> DataFrame:
        """Add each review's dominant `learned_topic`, its `weight` in the review and its `terms`.

        All three are null for a review with no words known to the model.
        """
        spark = reviews.sparkSession
        initial_gamma = _draw_initial_values(spark, [_ASSIGNMENT_SEED], len(self.prior))
        model_bc = spark.sparkContext.broadcast(
            (self.weights, self.prior, initial_gamma)
        )

        @F.arrow_udf("topic int, weight double")
        def infer_dominant_topic(features: pa.Array) -> pa.Array:
            weights, prior, gamma = model_bc.value
            bags = Bags.unpack(pack_bags(features, known=weights.any(axis=1)))
            mixtures = bags.mixtures(weights, prior, gamma)
            is_empty = bags.lengths == 0
            weight = mixtures.max(axis=1) / np.where(is_empty, 1, mixtures.sum(axis=1))
            columns = [mixtures.argmax(axis=1).astype(np.int32), weight]
            return pa.StructArray.from_arrays(
                columns, ["topic", "weight"], mask=pa.array(is_empty)
            )

        topic = F.col("_main.topic")
        return reviews.withColumn("_main", infer_dominant_topic(_features())).select(
            *reviews.columns,
            topic.alias("learned_topic"),
            "_main.weight",
            F.get(F.lit(self.names).cast("array<string>"), topic).alias("terms"),
        )


def _pack_features(features: pa.Array) -> pa.Array:
    return pack_bags(features)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches so that the few slow-converging reviews still fill a block."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= _BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _sum_expectations(
    sample_df: DataFrame,
    weights: np.ndarray,
    prior: np.ndarray,
    initial_gammas: np.ndarray,
) -> Arrays:
    """Sum the expected word counts and log topic proportions over non-empty sampled reviews."""
    weights_bc = sample_df.sparkSession.sparkContext.broadcast(weights)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in _coalesce_batches(batches):
            _, first_idx, sample_counts = np.unique(
                batch["row"], return_index=True, return_counts=True
            )
            deduped = batch.take(first_idx)
            bags = Bags.unpack(deduped["bag"])
            mixtures = bags.mixtures(
                weights_bc.value, prior, initial_gammas[deduped["part"].to_numpy()]
            )
            has_words = bags.lengths > 0
            yield {
                "counts": bags.topic_counts(weights_bc.value, mixtures, sample_counts),
                "logs": sample_counts[has_words] @ expected_logs(mixtures[has_words]),
                "n_reviews": sample_counts[has_words].sum(keepdims=True),
            }

    shapes = {"counts": weights.shape, "logs": prior.shape, "n_reviews": (1,)}
    totals = reduce_arrays(sample_df, compute_stats, shapes)
    weights_bc.destroy()
    return totals


def _update_prior(prior: np.ndarray, mean_logs: np.ndarray, rate: float) -> np.ndarray:
    """Take a Newton step towards the maximum-likelihood prior, only if the result is positive."""
    gradient = mean_logs - expected_logs(prior)
    hessian_diag = -trigamma(prior)
    shift = (gradient / hessian_diag).sum() / (
        1 / trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - rate * (gradient - shift) / hessian_diag
    return updated if (updated > 0).all() else prior


def fit(reviews: DataFrame, n_topics: int = TOPICS, seed: int = SEED) -> TopicModel:
    """Fit an LDA topic model on the `text` column."""
    spark = reviews.sparkSession
    prior = np.full(n_topics, 1 / n_topics)
    # Collect at most one row per feature: the most frequent term that hashes to it.
    term_counts = (
        reviews.select(F.explode(_terms()).alias("term")).groupBy("term").count()
    )
    top_term = F.min_by("term", F.struct(-F.col("count"), "term"))
    term_by_feature = dict(
        term_counts.groupBy(_hash_term(F.col("term"))).agg(top_term).collect()
    )
    if not term_by_feature:
        return TopicModel(np.zeros((FEATURES, n_topics)), prior, [])
    features = sorted(term_by_feature, key=str)
    id_cols = [
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    ]
    packed = reviews.select(
        F.arrow_udf(_pack_features, "binary")(_features()).alias("bag")
    )
    bags = checkpoint(packed.select(*id_cols, "bag"))
    n_partitions = bags.rdd.getNumPartitions()
    next_seed = spark._jvm.java.util.Random(seed).nextLong
    topics = _draw_initial_values(
        spark, [next_seed()], n_topics * len(features)
    ).reshape(n_topics, -1)
    for iteration in range(1, _UPDATES + 1):
        sample_df = bags.sample(withReplacement=True, fraction=1.0, seed=next_seed())
        if sample_df.isEmpty():
            continue
        base_seed = next_seed()
        initial_gammas = _draw_initial_values(
            spark, range(base_seed, base_seed + n_partitions), n_topics
        )
        stats = _sum_expectations(
            sample_df, _feature_weights(features, topics), prior, initial_gammas
        )
        if stats["n_reviews"]:
            rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
            topics = (1 - rate) * topics + rate * (
                stats["counts"][features].T + 1 / n_topics
            )
            prior = _update_prior(prior, stats["logs"] / stats["n_reviews"], rate)
    top_indices = np.argsort(-topics, axis=1, kind="stable")[:, :_TERMS_PER_NAME]
    names = [
        " ".join(term_by_feature[features[index]] for index in topic)
        for topic in top_indices
    ]
    return TopicModel(_feature_weights(features, topics), prior, names)
