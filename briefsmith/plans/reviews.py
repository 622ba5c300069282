"""Queries that prepare parsed reviews for a corpus and report on their content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.operators import review_reports, reviews
from briefsmith.plans import sql
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources.tables import load


def _load_labelled_reviews(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return reviews.label(load(spark, data_dir, "reviews", spread))


def rebalance_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the skewed reviews, with all columns, as 16 balanced shards for downstream jobs."""
    sharded_df = reviews.shard(load(spark, data_dir, "reviews"))
    path = filesystem.join(
        output or create_scratch_folder(spark, "rebalanced"), "shards"
    )
    saved_df = save(sharded_df, path, partition_by=["shard"])
    return saved_df.select("review_id", "shard", "category", "product_id", "text")


def cap_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first 10,000 reviews per category so that no category dominates the corpus.

    Reviews with null text count toward the limit and are dropped afterwards.
    """
    reviews_df = load(spark, data_dir, "reviews").select(
        "review_id", "category", "text"
    )
    capped_df = reviews.drop_null_text(reviews.limit_per_category(reviews_df))
    return capped_df.select(
        "review_id", "category", F.col("position").cast("int"), "text"
    )


CAP_PER_CATEGORY_SQL = """
SELECT review_id, category,
    (row_number() OVER (PARTITION BY category ORDER BY review_id))::int AS position, text
FROM reviews QUALIFY position <= 10000 AND text IS NOT NULL"""


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with non-null text and label each with a topic and sentiment."""
    return _load_labelled_reviews(spark, data_dir).select(
        "review_id", "category", "text", "topic", "score", "sentiment"
    )


LABEL_REVIEWS_SQL = f"""
WITH {sql.LABELLED_CTE} SELECT review_id, category, text, topic, score, sentiment FROM labelled"""


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split reviews with non-null text 80/10/10 into train, val and test."""
    split_df = reviews.split(reviews.drop_null_text(load(spark, data_dir, "reviews")))
    return split_df.select("review_id", "category", "split")


def profile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each split by category, topic and sentiment to compare their distributions."""
    return review_reports.split_profile(
        reviews.split(_load_labelled_reviews(spark, data_dir))
    )


def rating_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the rating rules for sentiment labels and generated responses disagree."""
    return review_reports.compare_rating_rules(load(spark, data_dir, "reviews"))


RATING_RULE_AUDIT_SQL = f"""
WITH rules AS (
    SELECT category, text, {sql.INTEGER_RATING} AS rating_int,
        if(count({sql.RATING}) OVER (PARTITION BY category) > 0, {sql.RATING}, {sql.OVERALL})
            AS stars
    FROM reviews)
SELECT category, {sql.rating_sentiment("stars")} AS sentiment, rating_int, count(*) AS n_reviews,
    {sql.rating_sentiment("stars")} = {sql.rating_sentiment("rating_int")} AS agrees
FROM rules WHERE text IS NOT NULL GROUP BY ALL"""


def review_label_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews over a cube of category, topic and sentiment to reveal class imbalance."""
    return review_reports.label_cube(_load_labelled_reviews(spark, data_dir))


REVIEW_LABEL_CUBE_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT category, topic, sentiment, count(*) AS n_reviews, {sql.length_stats("text")},
    avg(score) AS avg_score
FROM labelled GROUP BY CUBE (category, topic, sentiment) HAVING n_reviews > 0"""


def lexicon_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-category confusion matrix of keyword sentiment against rating sentiment."""
    return review_reports.sentiment_confusion_matrix(
        _load_labelled_reviews(spark, data_dir)
    )


LEXICON_RATING_AGREEMENT_SQL = f"""
WITH {sql.LABELLED_CTE},
pairs AS (
    SELECT review_id, category, sentiment AS rating_sentiment,
        {sql.keyword_sentiment("text")} AS lexicon_sentiment
    FROM labelled),
grid AS (
    SELECT *, unnest(['Positive', 'Negative', 'Neutral']) AS lexicon_sentiment
    FROM (SELECT DISTINCT category, unnest(['positive', 'negative', 'neutral']) AS rating_sentiment
          FROM labelled))
SELECT category, rating_sentiment, lexicon_sentiment, count(review_id) AS n_reviews,
    n_reviews / nullif(sum(n_reviews) OVER (PARTITION BY category, rating_sentiment), 0) AS share
FROM grid LEFT JOIN pairs USING (category, rating_sentiment, lexicon_sentiment)
GROUP BY category, rating_sentiment, lexicon_sentiment"""


def monthly_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of negative reviews by category and topic from month to month."""
    return review_reports.monthly_trends(_load_labelled_reviews(spark, data_dir))


MONTHLY_TOPIC_TRENDS_SQL = f"""
WITH {sql.LABELLED_CTE},
months AS (
    SELECT category, topic, date_trunc('month', reviewed_at)::date AS month, count(*) AS n_reviews,
        count(*) FILTER (score <= 2) AS n_negative, n_negative / n_reviews AS negative_share
    FROM labelled WHERE reviewed_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT months.*, earlier.negative_share AS previous_share
FROM months LEFT JOIN months AS earlier
    ON earlier.category = months.category AND earlier.topic = months.topic
    AND earlier.month + INTERVAL 1 MONTH = months.month"""


def product_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reviews per product and rank by negative review count to flag problem products."""
    return review_reports.product_summary(_load_labelled_reviews(spark, data_dir))


PRODUCT_HEALTH_SQL = f"""
WITH {sql.LABELLED_CTE},
complaints AS (
    SELECT category, product_id, topic AS main_complaint FROM labelled WHERE score <= 2
    GROUP BY category, product_id, topic
    QUALIFY row_number() OVER (
        PARTITION BY category, product_id ORDER BY count(*) DESC, topic) = 1),
products AS (
    SELECT category, product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
        count(*) FILTER (score <= 2) AS n_negative, avg(score) AS avg_score
    FROM labelled WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY category ORDER BY n_negative DESC) AS complaint_rank
FROM products LEFT JOIN complaints USING (category, product_id)"""


def swot_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excerpt the three most helpful reviews per category, topic and non-neutral sentiment."""
    return review_reports.get_most_helpful_reviews(
        _load_labelled_reviews(spark, data_dir)
    )


SWOT_EVIDENCE_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT category, topic, sentiment,
    (row_number() OVER (PARTITION BY category, topic, sentiment
        ORDER BY coalesce(helpful_vote, 0) DESC, review_id))::int AS rank,
    review_id, coalesce(helpful_vote, 0) AS helpful_vote, substr(text, 1, 400) AS excerpt
FROM labelled WHERE text <> '' AND sentiment <> 'neutral' QUALIFY rank <= 3"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of review length to assess excerpt truncation."""
    return review_reports.length_quantiles(_load_labelled_reviews(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts per category and overall."""
    return review_reports.estimate_distinct_counts(
        reviews.drop_null_text(load(spark, data_dir, "reviews"))
    )


def approx_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms in each category's complaints, as candidates for new topic rules."""
    return review_reports.find_frequent_complaint_terms(
        _load_labelled_reviews(spark, data_dir)
    )
