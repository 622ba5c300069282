"""Parse, validate and profile raw review lines before building a corpus from them.

`lines` has the columns `category` (the line's source folder) and `line`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefsmith.functions import records
from briefsmith.functions.text import is_blank
from briefsmith.runtime.bounded import collect_bounded
from briefsmith.runtime.frames import constant
from briefsmith.runtime.scratch import checkpoint

STATUS_LOADED = "loaded"

_STRING_KEYS = ("text", "title", "summary", "product_id", "user_id")
_SCORE_KEYS = ("rating", "overall")
_REQUIRED_KEYS = ("text", *_SCORE_KEYS)
_OUTCOMES = ("blank", "malformed", "no_text", "kept")


def _classify_line() -> Column:
    """Classify a parsed line as 'blank', 'malformed', 'no_text' or 'kept'."""
    return (
        F.when(F.col("text").isNotNull(), "kept")
        .when(F.col("record").isNotNull(), "no_text")
        .when(is_blank("line"), "blank")
        .otherwise("malformed")
    )


def parse(lines: DataFrame) -> DataFrame:
    """Add the typed fields of both review schemas, and each line's `outcome`.

    No lines are dropped. Missing fields are null; `has_text`, `has_rating` and `has_overall`
    indicate whether the key is present. Fields that are not used downstream are never decoded.
    """
    fields = {
        **{key: records.field(key) for key in _STRING_KEYS},
        **{key: records.number_field(key) for key in _SCORE_KEYS},
        **{f"has_{key}": records.has_key(key) for key in _REQUIRED_KEYS},
        "timestamp_ms": records.field("timestamp", "bigint"),
        "n_images": F.array_size(records.field("images", "array<variant>")),
    }
    parsed_df = records.with_record(lines).withColumns(fields)
    return parsed_df.withColumn("outcome", _classify_line()).drop("record")


def typed_reviews(lines: DataFrame) -> DataFrame:
    """Return one typed row per non-blank line, keeping and flagging `malformed` lines."""
    return parse(lines.filter(~is_blank("line"))).select(
        *(column for column in lines.columns if column != "line"),
        (F.col("outcome") == "malformed").alias("malformed"),
        *_STRING_KEYS,
        *_SCORE_KEYS,
        "timestamp_ms",
        "n_images",
    )


def _explode_categories(categories: Sequence[str]) -> Column:
    return F.explode(F.lit(list(categories)).cast("array<string>")).alias("category")


def source_status(
    parsed_df: DataFrame, requested_categories: Sequence[str]
) -> DataFrame:
    """Report whether each category in `parsed_df` or `requested_categories` is usable in a corpus.

    `status` is 'missing', 'no_text', 'no_score' or 'loaded'. For loaded categories, `score_field`
    is the field that sentiment is derived from.
    """
    flags = [f"has_{key}" for key in _REQUIRED_KEYS]
    placeholders = constant(
        parsed_df.sparkSession, _explode_categories(requested_categories)
    )
    status = (
        F.when(F.col("n_lines") == 0, "missing")
        .when(~F.col("has_text"), "no_text")
        .when(~F.col("has_rating") & ~F.col("has_overall"), "no_score")
        .otherwise(STATUS_LOADED)
    )
    score_field = F.when(F.col("has_rating"), "rating").otherwise("overall")
    return (
        parsed_df.select("category", *flags)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count("has_text").alias("n_lines"),
            *(F.bool_or(flag).alias(flag) for flag in flags),
        )
        .select(
            "category",
            status.alias("status"),
            F.when(status == STATUS_LOADED, score_field).alias("score_field"),
            "n_lines",
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each line's `outcome` and data quality flags. `line` is null unless it is rejected."""
    is_valid = F.col("outcome") == "kept"
    return parse(lines).select(
        *(column for column in lines.columns if column != "line"),
        "outcome",
        (is_valid & (F.trim("text") == "")).alias("empty_text"),
        (is_valid & F.coalesce(*_SCORE_KEYS).isNull()).alias("unscored"),
        F.when(F.col("outcome").isin("malformed", "no_text"), F.col("line")).alias(
            "line"
        ),
    )


def funnel(validated_df: DataFrame) -> DataFrame:
    """Count each category's lines by outcome, and its kept lines by data quality flag."""
    return validated_df.groupBy("category").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("outcome") == name).alias(f"n_{name}")
            for name in _OUTCOMES
        ),
        F.count_if("empty_text").alias("n_empty_text"),
        F.count_if("unscored").alias("n_unscored"),
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that are malformed or have no text, with the rejection `reason`."""
    rejected_df = validated_df.filter(F.col("line").isNotNull()).drop(
        "empty_text", "unscored"
    )
    return rejected_df.withColumnRenamed("outcome", "reason")


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each field of the merged schema by category: presence, null count and JSON types.

    `conflict` flags fields that have more than one JSON type across all categories.
    """
    # explode_outer preserves categories that only have empty objects, as rows with a null field.
    field_counts = checkpoint(
        records.with_record(lines)
        .filter(F.col("record").isNotNull())
        .select("category", F.explode_outer(records.members()).alias("field", "value"))
        .groupBy("category", "field", records.json_type("value").alias("json_type"))
        .count()
    )
    category_rows = collect_bounded(
        field_counts.select("category").distinct(), "category folders"
    )
    all_categories = _explode_categories([row.category for row in category_rows])
    present_df = field_counts.filter(F.col("field").isNotNull())
    placeholders = (
        present_df.select("field")
        .distinct()
        .select(all_categories, "*", F.lit(0).alias("count"))
    )
    window = Window.partitionBy("field")
    n_null = F.sum(F.when(F.col("json_type").isNull(), F.col("count")))
    has_type_conflict = F.min("least_type").over(window) != F.max("greatest_type").over(
        window
    )
    return (
        present_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("category", "field")
        .agg(
            F.sum("count").alias("n_present"),
            n_null.alias("n_null"),
            F.array_join(F.sort_array(F.collect_set("json_type")), ",").alias(
                "json_types"
            ),
            F.min("json_type").alias("least_type"),
            F.max("json_type").alias("greatest_type"),
        )
        .withColumn("conflict", F.coalesce(has_type_conflict, F.lit(False)))
        .drop("least_type", "greatest_type")
    )
