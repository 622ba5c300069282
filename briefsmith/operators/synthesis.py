"""Generate instructions, responses and complete training examples from reviews.

The catalog is compiled into string expressions, so synthesis is a single map over the reviews with
no join, shuffle or Python worker. Responses are built by concatenation rather than substitution,
so braces, percent signs and backslashes in a review are never interpreted as placeholders.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.errors import CatalogError
from briefsmith.functions import draws, labels, prompts, text
from briefsmith.functions.barrier import optimizer_barrier
from briefsmith.operators import reviews as review_ops
from briefsmith.operators.reviews import KEY_COLUMNS
from briefsmith.sources.catalog import LAYOUT_SLOT, Catalog

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")
_REVIEW_PLACEHOLDERS = ("category", "topic", "snippet")


@dataclass(frozen=True)
class Labelling:
    """Keyword-to-topic rules, default topic and split weights used to label reviews."""

    topic_rules: Sequence[tuple[str, str]] = labels.TOPIC_RULES
    default_topic: str = labels.DEFAULT_TOPIC
    split_weights: Mapping[str, float] = field(default_factory=draws.SPLIT_WEIGHTS.copy)


def with_template_inputs(reviews: DataFrame) -> DataFrame:
    """Add the non-null template inputs `rating_int`, `excerpt` and `snippet`.

    Also fills `category` and `topic` with defaults where they are null or missing.
    """

    def column_or_default(name: str, default: str) -> Column:
        return (
            F.coalesce(name, F.lit(default))
            if name in reviews.columns
            else F.lit(default)
        )

    review_text = text.null_to_empty("text")
    return reviews.withColumns(
        {
            "category": column_or_default("category", labels.DEFAULT_CATEGORY),
            "topic": column_or_default("topic", labels.UNKNOWN_TOPIC),
            "rating_int": labels.integer_rating(),
            "excerpt": text.excerpt(review_text),
            "snippet": text.snippet(review_text),
        }
    )


def explode_task_types(reviews: DataFrame, task_types: Sequence[str]) -> DataFrame:
    """Explode each review into one row per `task_type`."""
    return reviews.withColumn(
        "task_type", F.explode(F.lit(list(task_types)).cast("array<string>"))
    )


def _literal(value: str) -> list[Column]:
    return [F.lit(value)] if value else []


def _render_template(template: str, values: Mapping[str, Column | str]) -> Column:
    """Render a template by concatenation. Unknown placeholders are kept as literal text."""
    parts, offset = [], 0
    for match in _PLACEHOLDER_PATTERN.finditer(template):
        if match[1] in values:
            parts += [*_literal(template[offset : match.start()]), values[match[1]]]
            offset = match.end()
    return F.concat(*parts, *_literal(template[offset:])) if parts else F.lit(template)


def instruction(catalog: Catalog) -> Column:
    """Render the template for the row's `task_type` with its `excerpt` and `category`."""
    pairs = [
        part
        for entry in catalog.templates
        for part in (entry.task_type, entry.instruction)
    ]
    template = F.create_map(*map(F.lit, pairs)).cast("map<string,string>")[
        F.col("task_type")
    ]
    return prompts.fill_instruction(template, "excerpt", "category")


def sample_slot_phrase(
    catalog: Catalog,
    task_type: str,
    slot: str,
    key: draws.Key = KEY_COLUMNS,
    seed: int = draws.SEED,
) -> Column:
    """Sample a phrase for one slot from those eligible for the review's `rating_int`."""
    phrases = catalog.slots(task_type).get(slot, ())
    values = {name: name for name in _REVIEW_PLACEHOLDERS}
    render_phrase = cache(lambda phrase: _render_template(phrase.text, values))

    def sample_for_rating(rating: int) -> Column:
        options = [render_phrase(phrase) for phrase in phrases if phrase.admits(rating)]
        if not options:
            raise CatalogError(
                f"Slot {slot!r} of {task_type!r} has no phrase for {rating} stars"
            )
        return draws.random_choice(options, f"{task_type}.{slot}", key, seed)

    thresholds = sorted({phrase.threshold for phrase in phrases} - {None})
    sampled = sample_for_rating(min(thresholds, default=1) - 1)
    for threshold in thresholds:
        sampled = F.when(
            F.col("rating_int") >= threshold, sample_for_rating(threshold)
        ).otherwise(sampled)
    return sampled


def render_task_response(
    catalog: Catalog,
    task_type: str,
    key: draws.Key = KEY_COLUMNS,
    seed: int = draws.SEED,
) -> Column:
    """Render a review's response for one task. A slot repeated in the layout reuses its phrase."""
    slots = catalog.slots(task_type)
    layout = slots[LAYOUT_SLOT][0].text
    used_slots = set(_PLACEHOLDER_PATTERN.findall(layout)) & (
        set(slots) - {LAYOUT_SLOT}
    )
    values = {
        slot: sample_slot_phrase(catalog, task_type, slot, key, seed)
        for slot in used_slots
    }
    return _render_template(
        layout, values | {name: name for name in _REVIEW_PLACEHOLDERS}
    )


def with_response(
    tasks: DataFrame,
    catalog: Catalog,
    task_types: Sequence[str],
    key: draws.Key = KEY_COLUMNS,
    seed: int = draws.SEED,
) -> DataFrame:
    """Add the `response` for each row's `task_type`, which must be one of `task_types`."""
    tasks = tasks.withColumn("response", F.lit(None).cast("string"))
    for task_type in task_types:
        response = F.when(
            F.col("task_type") == task_type,
            render_task_response(catalog, task_type, key, seed),
        )
        tasks = tasks.withColumn(
            "response", optimizer_barrier(response.otherwise(F.col("response")))
        )
    return tasks


def with_examples(
    labelled: DataFrame,
    catalog: Catalog,
    key: draws.Key = KEY_COLUMNS,
    seed: int = draws.SEED,
) -> DataFrame:
    """Sample a standard `task_type` for each labelled review and generate its `example`."""
    task_types = catalog.task_types()
    if not task_types:
        raise CatalogError("There is no standard template")
    task_type = draws.random_choice(list(map(F.lit, task_types)), "template", key, seed)
    tasks = with_template_inputs(labelled).withColumn("task_type", task_type)
    persona = catalog.persona("training")
    example = prompts.training_example(persona, instruction(catalog), "response")
    return with_response(tasks, catalog, task_types, key, seed).withColumn(
        "example", example
    )


def build_corpus_rows(
    reviews: DataFrame,
    catalog: Catalog,
    key: Sequence[str] = KEY_COLUMNS,
    score: Column | None = None,
    seed: int = draws.SEED,
    labelling: Labelling = Labelling(),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Clean, label and split raw reviews and generate one example each. Supports streaming.

    Every value depends only on the review and its `key`, so a review produces the same row in an
    initial load, an incremental load or a stream. `extra` lists additional columns to keep.
    """
    labelled = review_ops.label(
        reviews, score, labelling.topic_rules, labelling.default_topic
    )
    labelled = review_ops.split(labelled, key, labelling.split_weights, seed)
    return with_examples(labelled, catalog, key, seed).select(
        *(column for column in key if column != "category"),
        "category",
        F.col("text").alias("review_text"),
        "topic",
        "sentiment",
        "split",
        "example",
        *extra,
    )
