"""Queries that generate instructions, responses and complete corpora from reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions import labels
from briefsmith.jobs import corpus
from briefsmith.jobs.intake import DEFAULT_CATEGORIES
from briefsmith.operators import reviews, synthesis
from briefsmith.plans import sql
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources.catalog import Catalog, load_catalog
from briefsmith.sources.tables import load

FULL_RUN_QUOTA = 50_000
INITIAL_LOAD_CUTOFF = "2024-07-01"
RATING_INDEPENDENT_TASKS = ("full_swot", "swot_strengths", "competitor_compare")

FEEDBACK_LABELLING = synthesis.Labelling(
    topic_rules=(("refund", "Returns"), ("support", "Service"), *labels.TOPIC_RULES),
    default_topic=labels.UNKNOWN_TOPIC,
    split_weights={"train": 0.6, "val": 0.2, "test": 0.2},
)
FEEDBACK_CATEGORIES = (labels.DEFAULT_CATEGORY, "Clearance", "Home_Improvement")


def _load_template_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthesis.with_template_inputs(
        reviews.label(load(spark, data_dir, "reviews", spread=True))
    )


def _generate_responses(
    inputs: DataFrame, catalog: Catalog, task_types: Sequence[str]
) -> DataFrame:
    return synthesis.with_response(
        synthesis.explode_task_types(inputs, task_types), catalog, task_types
    )


def _generate_rating_based_responses(
    spark: SparkSession, data_dir: str, task_type: str, slot: str, name: str
):
    """Generate one task's response for each review, along with its rating-dependent slot phrase."""
    catalog = load_catalog(spark, data_dir, templates=False)
    return _load_template_inputs(spark, data_dir).select(
        "review_id",
        "topic",
        "snippet",
        "rating_int",
        synthesis.sample_slot_phrase(catalog, task_type, slot).alias(name),
        synthesis.render_task_response(catalog, task_type).alias("response"),
    )


def build_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw review lines and build train, val and test directories of examples.

    Requests every category in the input plus the default ones, with a quota of 50,000 lines each.
    """
    return corpus.land_and_build(
        load(spark, data_dir, "review_lines"),
        DEFAULT_CATEGORIES,
        output or create_scratch_folder(spark, "corpus"),
        load_catalog(spark, data_dir),
        FULL_RUN_QUOTA,
    ).examples


def import_feedback_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labelling: synthesis.Labelling = FEEDBACK_LABELLING,
    categories: Sequence[str] = FEEDBACK_CATEGORIES,
) -> DataFrame:
    """Build and profile a corpus from semi-structured feedback, with custom topics and splits.

    The raw lines are treated as a single batch, so their source directories are ignored.
    """
    lines = load(spark, data_dir, "review_lines", spread=True).drop("category")
    output = output or create_scratch_folder(spark, "feedback-corpus")
    result = corpus.import_feedback(
        lines, output, load_catalog(spark, data_dir), labelling, categories
    )
    return result.examples.select(
        "line_id", "category", "topic", "rating_int", "split", "example", "profiled_as"
    )


def extend_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the first half-year's reviews into a corpus, then append the rest without duplicates.

    The full batch is loaded twice to simulate a retry; the second load adds no rows.
    """
    path = output or create_scratch_folder(spark, "growing-corpus")
    catalog = load_catalog(spark, data_dir)
    all_reviews = load(spark, data_dir, "reviews", spread=True)
    initial_reviews = all_reviews.filter(
        F.col("reviewed_at") < F.lit(INITIAL_LOAD_CUTOFF).cast("timestamp_ntz")
    )
    for batch in (initial_reviews, all_reviews, all_reviews):
        stored_corpus = corpus.extend_corpus(batch, path, catalog)
    return stored_corpus


def generation_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the template inputs (integer rating, excerpt and snippet) from uncleaned reviews."""
    inputs = synthesis.with_template_inputs(load(spark, data_dir, "reviews"))
    return inputs.select("review_id", "rating_int", "excerpt", "snippet")


GENERATION_INPUTS_SQL = f"""
SELECT review_id, {sql.INTEGER_RATING} AS rating_int, substr(coalesce(text, ''), 1, 400) AS excerpt,
    if(length(flat) > 40, substr(flat, 1, 40) || '...', flat) AS snippet
FROM (SELECT *, {sql.strip("replace(coalesce(text, ''), chr(10), ' ')")} AS flat FROM reviews)"""


def render_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every standard template for each review, producing one instruction per task type."""
    catalog = load_catalog(spark, data_dir, phrases=False)
    inputs = synthesis.with_template_inputs(
        reviews.drop_null_text(load(spark, data_dir, "reviews"))
    )
    return synthesis.explode_task_types(inputs, catalog.task_types()).select(
        "review_id", "task_type", synthesis.instruction(catalog).alias("instruction")
    )


RENDER_INSTRUCTIONS_SQL = """
SELECT review_id, template.task_type,
    replace(replace(template.instruction, '[Context]', substr(text, 1, 400)),
        '[Category]', category) AS instruction
FROM (SELECT *, unnest((SELECT list(templates) FROM templates WHERE standard)) AS template
      FROM reviews WHERE text IS NOT NULL)"""


def generate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one training example per review, with a randomly sampled task type and phrases."""
    labelled = reviews.label(load(spark, data_dir, "reviews", spread=True))
    return synthesis.with_examples(labelled, load_catalog(spark, data_dir)).select(
        "review_id", "topic", "snippet", "rating_int", "task_type", "example"
    )


def swot_and_competitor_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the full SWOT, strengths audit and competitor comparison for each review."""
    catalog = load_catalog(spark, data_dir, templates=False)
    return _generate_responses(
        _load_template_inputs(spark, data_dir), catalog, RATING_INDEPENDENT_TASKS
    ).select("review_id", "task_type", "topic", "snippet", "response")


def threat_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a risk report for each review, with the risk level based on its rating."""
    return _generate_rating_based_responses(
        spark, data_dir, "swot_threats", slot="level", name="risk_level"
    )


def trend_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a premium or budget trend forecast for each review, based on its rating."""
    return _generate_rating_based_responses(
        spark, data_dir, "trend_prediction", slot="label", name="trend_label"
    )


def custom_template_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the custom templates for each review and pair them with the generic response."""
    catalog = load_catalog(spark, data_dir)
    instruction = synthesis.instruction(catalog).alias("instruction")
    return _generate_responses(
        _load_template_inputs(spark, data_dir),
        catalog,
        catalog.task_types(standard=False),
    ).select("review_id", "task_type", "topic", "snippet", instruction, "response")
