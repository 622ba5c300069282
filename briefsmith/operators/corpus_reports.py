"""Feature extraction for training examples, and reports on corpus composition.

`examples` has a `text` column, with nulls treated as empty strings. Most reports also need `split`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefsmith.functions import labels, prompts
from briefsmith.functions.draws import SPLITS
from briefsmith.functions.text import null_to_empty
from briefsmith.operators import distributions
from briefsmith.operators.review_reports import explode_dimensions
from briefsmith.runtime.frames import constant
from briefsmith.sources.catalog import Template

TOTAL_LABEL = "total"
UNKNOWN_TASK = "unknown"


def char_length() -> Column:
    """Return the length of `text` in code points."""
    return F.length(null_to_empty("text"))


def _share_of_split() -> Column:
    return F.col("n_examples") / F.sum("n_examples").over(Window.partitionBy("split"))


def with_features(
    examples: DataFrame, categories: Sequence[str] = labels.CATEGORIES
) -> DataFrame:
    """Add `char_length`, `pos_score`, `neg_score`, `sentiment` and `category` based on `text`."""
    return (
        examples.withColumn("_lowered", F.lower(null_to_empty("text")))
        .withColumns(
            {
                "char_length": char_length(),
                "pos_score": labels.stem_count("_lowered", labels.POSITIVE_STEMS),
                "neg_score": labels.stem_count("_lowered", labels.NEGATIVE_STEMS),
            }
        )
        .withColumns(
            {
                "sentiment": labels.keyword_sentiment(
                    F.col("pos_score") - F.col("neg_score")
                ),
                "category": labels.extract_category(null_to_empty("text"), categories),
            }
        )
        .drop("_lowered")
    )


def split_sizes(examples: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Return the example count and length stats for each of `splits`, even if empty, and a total."""
    placeholders = constant(
        examples.sparkSession, F.explode(F.lit([*splits, TOTAL_LABEL])).alias("split")
    )
    return (
        examples.filter(F.col("split").isin(*splits))
        .withColumn("length", char_length())
        .select(
            F.explode(F.array("split", F.lit(TOTAL_LABEL))).alias("split"), "length"
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            F.count("length").alias("n_examples"), *distributions.length_stats("length")
        )
    )


def label_summary(counts: DataFrame) -> DataFrame:
    """Return the example count and mean and median length overall, by sentiment and by category.

    `counts` is a frequency table of lengths by `sentiment` and `category`.
    """
    labeled_counts = counts.select(
        explode_dimensions(
            sentiment=F.col("sentiment"), category=labels.display_name("category")
        ),
        "length",
        "n",
    )
    return distributions.box_stats(labeled_counts, ["dimension", "label"]).select(
        "dimension",
        "label",
        "n_examples",
        "avg_len",
        F.col("median").alias("median_len"),
    )


def category_balance(
    examples: DataFrame, categories: Sequence[str] = labels.CATEGORIES
) -> DataFrame:
    """Return each category's share of each split alongside its share of the training split."""
    train_share = F.max(F.when(F.col("split") == "train", F.col("share")))
    return (
        with_features(examples, categories)
        .groupBy("split", "category")
        .count()
        .groupBy("split")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                "counts"
            )
        )
        .withColumn("category", F.explode(F.lit([*categories, labels.OTHER_CATEGORY])))
        .select(
            "split",
            labels.display_name("category").alias("label"),
            F.zeroifnull(F.try_element_at("counts", F.col("category"))).alias(
                "n_examples"
            ),
        )
        .withColumn("share", _share_of_split())
        .withColumn("train_share", train_share.over(Window.partitionBy("label")))
    )


def count_section_sentiments(examples: DataFrame) -> DataFrame:
    """Count examples by the keyword sentiment of their full text, prompt and response."""
    # No stem overlaps the response header, so prompt score = full text score - response score.
    full, response = F.col("whole"), F.col("response")
    sections = {
        "whole_label": full,
        "prompt_label": full - response,
        "response_label": response,
    }
    return (
        examples.filter(F.col("text").contains(prompts.RESPONSE_HEADER))
        .select("text", prompts.extract_response("text").alias("response"))
        .select(
            F.length(response).alias("length"),
            F.lower("text").alias("whole"),
            F.lower(response).alias("response"),
        )
        .withColumns(
            {name: labels.stem_balance(name) for name in ("whole", "response")}
        )
        .groupBy(
            *(
                labels.keyword_sentiment(score).alias(name)
                for name, score in sections.items()
            )
        )
        .agg(
            F.count("*").alias("n_examples"), F.avg("length").alias("avg_response_len")
        )
    )


def task_distribution(examples: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Infer each example's task type from its instruction prefix, and count tasks per split.

    Templates are matched on the text before their first placeholder. The longest match is used.
    """
    prefixes = [
        (template.instruction.partition("[")[0], template.task_type)
        for template in templates
    ]
    prefixes.sort(key=lambda pair: (-len(pair[0]), pair[1]))
    matches = [
        F.when(F.col("instruction").startswith(prefix), task)
        for prefix, task in prefixes
    ]
    after_header = F.get(F.split("text", f"{prompts.INSTRUCTION_HEADER}\n", 2), 1)
    return (
        examples.select(
            "split", char_length().alias("length"), after_header.alias("instruction")
        )
        .groupBy("split", F.coalesce(*matches, F.lit(UNKNOWN_TASK)).alias("task_type"))
        .agg(F.count("*").alias("n_examples"), F.avg("length").alias("avg_len"))
        .select(
            "split",
            "task_type",
            "n_examples",
            _share_of_split().alias("share"),
            "avg_len",
        )
    )
