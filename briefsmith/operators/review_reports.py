"""Aggregate reports on reviews.

Categories and products are heavily skewed, so every report reduces rows map-side before any
shuffle. `labelled` refers to the output of `reviews.label`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefsmith.functions import labels, text
from briefsmith.functions.draws import SPLITS
from briefsmith.operators.distributions import length_stats
from briefsmith.runtime.bounded import look_up
from briefsmith.runtime.scratch import checkpoint

PERCENTILES = (25, 50, 75, 90, 99)

# Sketch sizes: ranks to within 0.05%, and distinct counts with a standard error of about 0.6%.
_QUANTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 15


def explode_dimensions(**label_columns: Column) -> Column:
    """Explode a row into (`dimension`, `label`) pairs: one for 'all' and one per given column."""
    pairs = {"all": F.lit("all"), **label_columns}.items()
    rows = [
        F.struct(F.lit(name).alias("dimension"), value.alias("label"))
        for name, value in pairs
    ]
    return F.inline(F.array(*rows))


def _is_negative() -> Column:
    return F.col("sentiment") == "negative"


def split_profile(labelled: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Compute counts and text lengths per `split`, overall and by category, topic and sentiment.

    Every label is listed for every split, along with its totals across all splits.
    """
    dimensions = ("category", "topic", "sentiment")
    length = F.length("text")
    aggregated = labelled.groupBy("split", *dimensions).agg(
        F.count("*").alias("n"),
        F.sum(length).alias("chars"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
    )

    def aggregate_split(split: str) -> Column:
        def filter_to_split(column: str) -> Column:
            return F.when(F.col("split") == split, F.col(column))

        return F.struct(
            F.lit(split).alias("split"),
            F.zeroifnull(F.sum(filter_to_split("n"))).alias("n_reviews"),
            (F.sum(filter_to_split("chars")) / F.sum(filter_to_split("n"))).alias(
                "avg_len"
            ),
            F.min(filter_to_split("min_len")).alias("min_len"),
            F.max(filter_to_split("max_len")).alias("max_len"),
        )

    return (
        aggregated.select(
            "*", explode_dimensions(**{name: F.col(name) for name in dimensions})
        )
        .groupBy("dimension", "label")
        .agg(
            F.array(*map(aggregate_split, splits)).alias("splits"),
            F.sum("n").alias("n_total"),
            (F.sum("chars") / F.sum("n")).alias("total_avg_len"),
        )
        .select("*", F.inline("splits"))
        .select(
            *("split", "dimension", "label", "n_reviews"),
            *("avg_len", "min_len", "max_len", "n_total", "total_avg_len"),
        )
    )


def label_profile(labelled: DataFrame) -> DataFrame:
    """Compute counts and text lengths per observed combination of category, topic and sentiment."""
    return labelled.groupBy("category", "topic", "sentiment").agg(
        F.count("*").alias("n_reviews"), *length_stats(F.length("text"))
    )


def label_cube(labelled: DataFrame) -> DataFrame:
    """Compute counts, lengths and mean score by category, topic and sentiment, with subtotals."""
    dimensions = ("category", "topic", "sentiment")
    length = F.length("text")
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    aggregated = labelled.groupBy(*dimensions).agg(
        F.count("*").alias("n"),
        F.sum(length).alias("chars"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
        F.sum("score").alias("stars"),
        F.count("score").alias("n_scored"),
    )
    return aggregated.cube(*dimensions).agg(
        F.sum("n").alias("n_reviews"),
        (F.sum("chars") / F.sum("n")).alias("avg_len"),
        F.min("min_len").alias("min_len"),
        F.max("max_len").alias("max_len"),
        F.try_divide(F.sum("stars"), F.sum("n_scored")).alias("avg_score"),
    )


def daily_sentiment(labelled: DataFrame) -> DataFrame:
    """Compute sentiment counts and the mean score per category and review date."""
    counts = [
        F.count_if(F.col("sentiment") == name).alias(f"n_{name}")
        for name in labels.RATING_SENTIMENTS
    ]
    return (
        labelled.filter(F.col("reviewed_at").isNotNull())
        .groupBy("category", F.to_date("reviewed_at").alias("day"))
        .agg(*counts, F.avg("score").alias("avg_score"))
    )


def compare_rating_rules(reviews: DataFrame) -> DataFrame:
    """Cross-tabulate raw reviews by sentiment and the integer rating used for their responses.

    Sentiment uses one score column per category, while the integer rating coalesces the score
    columns per review and truncates the result. `agrees` is true if both give the same sentiment.
    """
    rating = labels.nan_to_null("rating")
    overall = labels.nan_to_null("overall")
    # A category's score column is only known after aggregation, so count both cases in one scan.
    counts = reviews.groupBy(
        "category",
        labels.rating_sentiment(rating).alias("by_rating"),
        labels.rating_sentiment(overall).alias("by_overall"),
        labels.integer_rating().alias("rating_int"),
    ).agg(F.count("text").alias("n"), F.count(rating).alias("n_rated"))
    uses_rating = F.sum("n_rated").over(Window.partitionBy("category")) > 0
    sentiment = F.when(uses_rating, F.col("by_rating")).otherwise(F.col("by_overall"))
    return (
        counts.withColumn("sentiment", sentiment)
        .groupBy("category", "sentiment", "rating_int")
        .agg(F.sum("n").alias("n_reviews"))
        .filter(F.col("n_reviews") > 0)
        .withColumn(
            "agrees", labels.rating_sentiment(F.col("rating_int")) == F.col("sentiment")
        )
    )


def sentiment_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Build the full 3x3 confusion matrix of rating vs. keyword sentiment for each category."""
    by_keywords = labels.keyword_sentiment(labels.stem_balance("text"))
    axes = ("rating_sentiment", "lexicon_sentiment")
    n_reviews = F.col("n_reviews")
    return (
        labelled.select(
            "category", F.col("sentiment").alias(axes[0]), by_keywords.alias(axes[1])
        )
        .groupBy("category", *axes)
        .count()
        .groupBy("category")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.struct(*axes), "count"))
            ).alias("cells")
        )
        .withColumn(axes[0], F.explode(F.lit(list(labels.RATING_SENTIMENTS))))
        .withColumn(axes[1], F.explode(F.lit(list(labels.KEYWORD_SENTIMENTS))))
        .withColumn(
            "n_reviews", F.zeroifnull(F.try_element_at("cells", F.struct(*axes)))
        )
        .withColumn(
            "share",
            F.try_divide(
                n_reviews,
                F.sum(n_reviews).over(Window.partitionBy("category", axes[0])),
            ),
        )
        .drop("cells")
    )


def monthly_trends(labelled: DataFrame) -> DataFrame:
    """Compute the monthly negative share per category and topic, with the previous month's."""
    window = Window.partitionBy("category", "topic").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return (
        labelled.filter(F.col("reviewed_at").isNotNull())
        .groupBy(
            "category",
            "topic",
            F.trunc(F.to_date("reviewed_at"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(_is_negative()).alias("n_negative"),
        )
        .withColumn("negative_share", F.col("n_negative") / F.col("n_reviews"))
        .withColumn(
            "previous_share",
            F.when(is_consecutive, F.lag("negative_share").over(window)),
        )
    )


def product_summary(
    labelled: DataFrame, topics: Sequence[str] = labels.TOPICS
) -> DataFrame:
    """Summarize each product's reviews and rank it by complaint count within its category.

    Includes review, user and complaint counts, the mean score and the top complaint topic.
    """
    counts = [
        F.struct(
            (-F.count_if(_is_negative() & (F.col("topic") == name))).alias("order"),
            F.lit(name).alias("topic"),
        )
        for name in topics
    ]
    n_negative = F.count_if(_is_negative())
    products = checkpoint(
        labelled.filter(F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            n_negative.alias("n_negative"),
            F.avg("score").alias("avg_score"),
            F.when(n_negative > 0, F.array_min(F.array(*counts))["topic"]).alias(
                "main_complaint"
            ),
        )
    )
    # Ranking the few distinct complaint counts avoids sorting a category's products in one task.
    rank_window = Window.partitionBy("category").orderBy(F.desc("n_negative"))
    ranks = (
        products.groupBy("category", "n_negative")
        .count()
        .withColumn(
            "complaint_rank", F.sum("count").over(rank_window) - F.col("count") + 1
        )
    )
    ranked = look_up(products, ranks, ["category", "n_negative"], weight="count")
    return ranked.select(*products.columns, "complaint_rank")


def get_most_helpful_reviews(labelled: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most helpful positive and negative reviews per category and topic."""
    group_cols = ("category", "topic", "sentiment")
    # Spark also applies the rank limit map-side, before the shuffle.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("helpful_vote"), "review_id"
    )
    return (
        labelled.filter((F.col("sentiment") != "neutral") & (F.col("text") != ""))
        .withColumn("helpful_vote", F.zeroifnull("helpful_vote"))
        .withColumn("excerpt", text.excerpt("text"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(*group_cols, "rank", "review_id", "helpful_vote", "excerpt")
    )


def length_quantiles(
    labelled: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of review length per category with a mergeable sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = F.percentile_approx(F.length("text"), fractions, _QUANTILE_ACCURACY)
    length_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "lengths")
    return (
        labelled.groupBy("category")
        .agg(F.count("*").alias("n_reviews"), lengths.alias("lengths"))
        .select("*", F.explode(length_by_percentile).alias("percent", "length"))
        .select("category", "percent", "n_reviews", "length")
    )


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users and products per category and overall (as a null category)."""
    id_columns = {"n_users": "user_id", "n_products": "product_id"}

    def build_hll_sketch(column: str) -> Column:
        # Hashing first makes the sketch count the empty string, which it would otherwise ignore.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)

    categories = reviews.groupBy("category").agg(
        F.count("*").alias("n_reviews"),
        *(build_hll_sketch(column).alias(name) for name, column in id_columns.items()),
    )
    overall = categories.agg(
        F.zeroifnull(F.sum("n_reviews")).alias("n_reviews"),
        *(F.hll_union_agg(name, True).alias(name) for name in id_columns),
    )
    return categories.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in id_columns}
    )


def find_frequent_complaint_terms(
    labelled: DataFrame, min_share: float = 0.005, min_letters: int = 4
) -> DataFrame:
    """Find terms that make up at least `min_share` of the words in a category's negative reviews.

    Each task keeps a frequent-items sketch per category, so no word list is shuffled. The count
    error is below `min_share / 10` of the total word count, and the threshold is lowered by that
    margin to avoid false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1.25 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_terms = F.call_function(
        "approx_top_k", F.col("word"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        labelled.filter(_is_negative())
        .select("category", F.explode(text.words("text", min_letters)).alias("word"))
        .groupBy("category")
        .agg(F.count("*").alias("n_words"), top_terms.alias("frequent"))
        .select(
            "category", F.inline("frequent").alias("word", "n_occurrences"), "n_words"
        )
        .filter(F.col("n_occurrences") >= F.col("n_words") * threshold)
    )
