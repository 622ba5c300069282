"""Sentiment learned from star ratings: a word lexicon and a naive Bayes classifier.

Both are built from word counts. The classifier is a table with one row per word and is applied
with a join, so its vocabulary size needs no limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.functions import labels
from briefsmith.functions.text import words
from briefsmith.runtime.bounded import look_up
from briefsmith.runtime.frames import constant
from briefsmith.runtime.scratch import checkpoint

MIN_REVIEWS = 20

# Ties resolve to the first class, so a review with no known words is predicted neutral.
_CLASSES = ("neutral", "positive", "negative")

# Sentinel word for the class prior, added once to every review. Unseen classes get a null weight.
_PRIOR = ""

# Weights are summed as fixed-point integers so that predictions do not depend on summation order.
_WEIGHT_UNIT = 1e-6


def rated_sentiment() -> Column:
    """Return the sentiment derived from a raw review's star rating, or null if it is unrated."""
    score = labels.score()
    return F.when(score.isNotNull(), labels.rating_sentiment(score))


def build_lexicon(
    labelled_reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Count positive and negative reviews per word, with the smoothed `ratio` of their rates."""
    non_neutral = labelled_reviews.filter(F.col("sentiment") != "neutral")
    count_exprs = [
        F.count_if(F.col("sentiment") == label).alias(f"n_{label}")
        for label in _CLASSES[1:]
    ]
    n_positive, n_negative = non_neutral.agg(*count_exprs).first()
    positive_rate = (F.col("n_positive") + 1) / (n_positive + 2)
    negative_rate = (F.col("n_negative") + 1) / (n_negative + 2)
    return (
        non_neutral.select(
            "sentiment", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .groupBy("word")
        .agg(*count_exprs)
        .filter(F.col("n_positive") + F.col("n_negative") >= min_reviews)
        .withColumn("ratio", positive_rate / negative_rate)
    )


def fit(train_reviews: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes on `text` and `sentiment`.

    Uses uniform priors and add-one smoothing. The model has one row per `word`, with its `count`
    and its log-likelihood under each sentiment.
    """
    word_counts = checkpoint(
        train_reviews.select("sentiment", F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("count"),
            *(
                F.count_if(F.col("sentiment") == label).alias(label)
                for label in _CLASSES
            ),
        )
    )
    vocab_size, *class_totals = word_counts.agg(
        F.count("*"), *(F.zeroifnull(F.sum(label)) for label in _CLASSES)
    ).first()
    log_likelihoods = {}
    prior = {"word": F.lit(_PRIOR), "count": F.lit(sum(class_totals)).cast("bigint")}
    for label, total in zip(_CLASSES, class_totals):
        is_seen = F.lit(total > 0)
        log_likelihoods[label] = F.when(
            is_seen, F.log((F.col(label) + 1) / (total + vocab_size))
        )
        prior[label] = F.when(is_seen, 0.0)
    prior_row = constant(train_reviews.sparkSession).withColumns(prior)
    return word_counts.withColumns(log_likelihoods).unionByName(prior_row)


def predict(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `text` with the `predicted` sentiment. The other columns must form a unique key."""
    key_cols = [column for column in reviews.columns if column != "text"]
    word = F.explode(F.array_append(words("text"), _PRIOR)).alias("word")
    scores = {
        label: F.sum((F.col(label) / _WEIGHT_UNIT).cast("bigint")) for label in _CLASSES
    }
    max_score = F.greatest(*scores.values())
    prediction = F.coalesce(
        *(F.when(scores[label].eqNullSafe(max_score), label) for label in _CLASSES)
    )
    word_weights = look_up(
        reviews.select(*key_cols, word), model, ["word"], weight="count"
    )
    return word_weights.groupBy(*key_cols).agg(prediction.alias("predicted"))


def recall(predictions: DataFrame) -> DataFrame:
    """Return the review count and recall for each true `sentiment`."""
    is_correct = (F.col("predicted") == F.col("sentiment")).cast("int")
    return (
        predictions.filter(F.col("sentiment").isNotNull())
        .groupBy("sentiment")
        .agg(F.count("*").alias("n_reviews"), F.avg(is_correct).alias("recall"))
    )
