"""Tests that batched topic inference matches MLlib's `LDA`."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from briefsmith.learning import mixtures, topics
from tests.helpers import make_df, collect_sorted_rows

WORDS = "parcel courier depot van refund invoice voucher receipt seam zipper café склад 快".split()


def hashed(word):
    return F.pmod(F.xxhash64(word), F.lit(topics.FEATURES)).cast("string")


def test_topics_match_mllib_lda_and_use_single_arrow_eval(spark):
    rng = random.Random(0)
    # Generate synthetic reviews.
    texts = [
        " ".join(rng.choices(WORDS[n % 3 * 4 :][:5], k=n % 11)) for n in range(300)
    ]
    reviews_df = make_df(
        spark, "id int, text string", enumerate([*texts, None, "unseen", "unseen van"])
    )
    train_df = reviews_df.filter("id <= 300").repartition(3, "id").localCheckpoint()
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)
    word_by_hash = dict(
        collect_sorted_rows(
            train_df.select(F.explode(words).alias("word")), hashed("word"), "word"
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted(word_by_hash), "hashes", "features"
    )

    def vectorize(df):
        return vectorizer.transform(df.withColumn("hashes", F.transform(words, hashed)))

    lda = LDA(k=4, maxIter=10, subsamplingRate=1.0, learningOffset=1.0, seed=7).fit(
        vectorize(train_df)
    )
    expected = collect_sorted_rows(
        lda.transform(vectorize(reviews_df)), "id", "topicDistribution"
    )
    topic_names = [
        " ".join(word_by_hash[vectorizer.vocabulary[index]] for index in indices)
        for _, indices in collect_sorted_rows(
            lda.describeTopics(6), "topic", "termIndices"
        )
    ]
    assigned_df = topics.fit(train_df, n_topics=4, seed=7).assign(reviews_df)
    assert collect_sorted_rows(assigned_df.drop("text")) == [
        (
            (
                review_id,
                np.argmax(topic_dist),
                pytest.approx(max(topic_dist), abs=1e-9),
                topic_names[np.argmax(topic_dist)],
            )
            if topic_dist.numNonzeros()
            else (review_id, None, None, None)
        )
        for review_id, topic_dist in expected
    ]
    assert (
        assigned_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_batch_inference_is_vectorized_and_matches_per_document_results(monkeypatch):
    rng = np.random.default_rng(0)
    documents = pa.array(
        [rng.integers(500, size=n % 40) for n in range(4000)] + [np.arange(20_000)]
    )
    model_params = rng.gamma(0.1, size=(20_000, 12)), np.full(12, 1 / 12), np.ones(12)
    packed_bags = mixtures.pack_bags(documents)
    calls = []
    original_explain = mixtures._explain
    monkeypatch.setattr(
        mixtures, "_explain", lambda *args: calls.append(1) or original_explain(*args)
    )
    batch_mixtures = mixtures.Bags.unpack(packed_bags).mixtures(*model_params)
    assert len(calls) < len(documents) / 2
    assert np.allclose(
        batch_mixtures.sum(axis=1), [len(doc) and len(doc) + 1 for doc in documents]
    )
    for n in (0, 1, 39, 2022, 4000):
        assert np.allclose(
            mixtures.Bags.unpack(packed_bags[n : n + 1]).mixtures(*model_params),
            batch_mixtures[n],
        )
