"""Streaming jobs for reviews: corpus generation, incremental reports and per-category quotas."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from briefsmith.operators import ingest, review_reports, synthesis
from briefsmith.operators.reviews import CATEGORY_QUOTA, label
from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import look_up
from briefsmith.runtime.running import limit_per_group
from briefsmith.runtime.scratch import checkpoint
from briefsmith.sources.catalog import Catalog
from briefsmith.sources.store import BatchTable
from briefsmith.sources.tables import SCHEMAS
from briefsmith.streaming.runner import StreamJob, build_upsert_job


def corpus_examples(reviews: DataFrame, path: str, catalog: Catalog) -> StreamJob:
    """Append one example per usable review to a Parquet table partitioned by split.

    The job is stateless, and Spark's file sink commits each batch exactly once.
    """
    examples_df = synthesis.build_corpus_rows(reviews, catalog)

    def read_output(spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(examples_df.schema)
            .parquet(path)
            .select(*examples_df.columns)
        )

    writer = (
        examples_df.writeStream.format("parquet")
        .partitionBy("split")
        .option("path", path)
    )
    return StreamJob(writer, path, read_output)


def review_profile(lines: DataFrame, path: str) -> StreamJob:
    """Aggregate counts and lengths by category, topic and sentiment from raw JSON lines."""
    profile_df = review_reports.label_profile(label(ingest.parse(lines)))
    return build_upsert_job(profile_df, path, key=["category", "topic", "sentiment"])


def daily_sentiment(reviews: DataFrame, path: str) -> StreamJob:
    """Maintain daily sentiment counts by category. State holds one row per category and day."""
    return build_upsert_job(
        review_reports.daily_sentiment(label(reviews)), path, key=["category", "day"]
    )


def read_accepted_reviews(
    spark: SparkSession, path: str, schema: StructType | str = SCHEMAS["reviews"]
) -> BatchTable:
    """Return the table of reviews accepted by the `category_quota` job at `path`."""
    return BatchTable(spark, filesystem.join(path, "admitted"), schema)


def _limit_to_remaining_quota(batch_df: DataFrame, quota_df: DataFrame) -> DataFrame:
    """Limit each category to its remaining quota (`places`), preferring the lowest review ids."""
    within_quota = F.col("n_arrived") <= F.col("places")
    available_df = quota_df.filter(F.col("places") > 0).select(
        "category", "n_arrived", "places"
    )
    candidates_df = look_up(batch_df, available_df, ["category"], weight="n_arrived")
    accepted_df = candidates_df.filter(within_quota).select(*batch_df.columns)
    if available_df.filter(~within_quota).isEmpty():
        return accepted_df
    capped_df = limit_per_group(
        candidates_df.filter(~within_quota),
        ["category", "places"],
        "review_id",
        "places",
    )
    return accepted_df.union(capped_df.select(*batch_df.columns))


def category_quota(
    reviews: DataFrame, path: str, quota: int = CATEGORY_QUOTA
) -> StreamJob:
    """Store up to `quota` reviews per category, and report accepted and rejected counts.

    Per-key streaming state would route an entire category through one task. Instead, each batch is
    counted first, and reviews are ranked only for categories that exceed their quota in that batch.
    A batch depends only on the counts of earlier batches, so replaying it accepts the same reviews.
    """
    spark = reviews.sparkSession
    accepted_table = read_accepted_reviews(spark, path, reviews.schema)
    counts_schema = "category string, n_seen bigint, n_admitted bigint"
    counts_table = BatchTable(
        spark, filesystem.join(path, "tallies"), counts_schema, key=["category"]
    )
    n_arrived = F.col("n_arrived")
    n_already_accepted = F.zeroifnull("n_admitted")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quota_df = checkpoint(
            batch_df.groupBy("category")
            .agg(F.count("*").alias("n_arrived"))
            .join(counts_table.read(before=batch_id), "category", "left")
            .withColumn("places", F.greatest(quota - n_already_accepted, F.lit(0)))
        )
        accepted_table.write(_limit_to_remaining_quota(batch_df, quota_df), batch_id)
        updated_counts_df = quota_df.select(
            "category",
            (F.zeroifnull("n_seen") + n_arrived).alias("n_seen"),
            (n_already_accepted + F.least(n_arrived, "places")).alias("n_admitted"),
        )
        counts_table.write(updated_counts_df, batch_id)

    def read_output(session: SparkSession) -> DataFrame:
        next_batch_id = counts_table.next_batch()
        accepted_counts_df = (
            replace(accepted_table, spark=session)
            .read(next_batch_id)
            .groupBy("category")
            .count()
        )
        return (
            replace(counts_table, spark=session)
            .read(next_batch_id)
            .join(accepted_counts_df, "category", "left")
            .select("category", "n_seen", F.zeroifnull("count").alias("n_admitted"))
            .withColumn("n_refused", F.col("n_seen") - F.col("n_admitted"))
        )

    return StreamJob(reviews.writeStream.foreachBatch(process_batch), path, read_output)
