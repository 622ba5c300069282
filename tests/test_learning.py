"""Check fitted models against reference implementations or by accuracy on held-out rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from briefsmith.learning import sentiment, topics
from tests.helpers import make_df, collect_sorted_rows

TOPIC_WORDS = [
    "parcel courier depot tracking doorstep van".split(),
    "refund invoice discount voucher receipt checkout".split(),
    "seam zipper fabric sleeve collar lining".split(),
]


def squared_distances(points, centers):
    return np.square(points[:, None] - centers).sum(axis=2)


def reference_kmeans_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    centers = points[[rng.integers(len(points))]]
    while len(centers) < k:
        min_distances = squared_distances(points, centers).min(axis=1)
        centers = np.vstack(
            [centers, rng.choice(points, p=min_distances / min_distances.sum())]
        )
    for _ in range(30):
        labels = squared_distances(points, centers).argmin(axis=1)
        centers = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return squared_distances(points, centers).min(axis=1).sum()


def assert_converged(spark, points, rows, output_dir):
    labels = np.array([row[1] for row in rows])
    distances = [row[2] for row in rows]
    centroid_rows = collect_sorted_rows(spark.read.parquet(str(output_dir / "means")))
    assert [row[:2] for row in centroid_rows] == sorted(Counter(labels).items())
    means = {cluster_id: mean for cluster_id, _, mean in centroid_rows}
    assert all(
        np.allclose(mean, points[labels == n].mean(axis=0)) for n, mean in means.items()
    )
    assert np.allclose(
        distances, np.square(points - [means[n] for n in labels]).sum(axis=1)
    )
    min_distances = squared_distances(points, np.array([*means.values()])).min(axis=1)
    assert np.isclose(min_distances, distances).mean() >= 0.97


def test_saved_classifier_never_predicts_unseen_class(spark, tmp_path):
    train_df = make_df(
        spark,
        "sentiment string, text string",
        [("positive", "Good"), ("negative", "bad")],
    )
    sentiment.fit(train_df).write.parquet(str(tmp_path / "model"))
    test_df = make_df(
        spark, "id int, text string", enumerate(["so good", "BAD, bad, good", "盒子"])
    )
    predictions_df = sentiment.predict(
        test_df, spark.read.parquet(str(tmp_path / "model"))
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, "positive"),
        (1, "negative"),
        (2, "positive"),
    ]


def test_topic_model_separates_themes_in_unseen_reviews(spark):
    rng = random.Random(0)
    rows = [
        (n % 3, "the " + " ".join(rng.choices(TOPIC_WORDS[n % 3], k=8)))
        for n in range(900)
    ]
    model = topics.fit(make_df(spark, "theme int, text string", rows[:600]), n_topics=6)
    test_df = make_df(spark, "theme int, text string", [(-1, "the 5 ..."), *rows[600:]])
    no_tokens_row, *assigned_rows = collect_sorted_rows(
        model.assign(test_df), "theme", "learned_topic", "weight", "terms"
    )
    assert no_tokens_row == (-1, None, None, None)
    assert (
        np.mean(
            [
                terms.split()[0] in TOPIC_WORDS[theme]
                for theme, _, _, terms in assigned_rows
            ]
        )
        > 0.95
    )
