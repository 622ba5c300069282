"""Catalog of the instruction templates, phrases and personas used to generate examples.

Each task type has a phrase in the `layout` slot that serves as its response template. In a
layout, `{name}` is a placeholder for one phrase from the task's slot `name`. Layouts and phrases
may also contain `{category}`, `{topic}` and `{snippet}`, which are filled in from the review.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from briefsmith.errors import CatalogError
from briefsmith.runtime.bounded import collect_bounded
from briefsmith.sources import tables

FALLBACK_TASK = "generic"
LAYOUT_SLOT = "layout"

_PERSONA_PREFIX = "persona."
_MAX_ENTRIES = 10_000


@dataclass(frozen=True)
class Template:
    """An instruction template with `[Context]` and `[Category]` placeholders."""

    task_type: str
    instruction: str
    standard: bool = True


@dataclass(frozen=True)
class Phrase:
    """A candidate phrase for a slot. `stars` is 'any' or a rating condition like '<3' or '>=4'."""

    text: str
    stars: str = "any"

    def __post_init__(self):
        if not re.fullmatch(r"any|(<|>=)[0-9]+", self.stars):
            raise CatalogError(f"Cannot read the rating condition {self.stars!r}")

    @property
    def threshold(self) -> int | None:
        """The rating threshold in `stars`, or None if the phrase applies to any rating."""
        return None if self.stars == "any" else int(self.stars.lstrip("<>="))

    def admits(self, rating: int) -> bool:
        """Return whether the phrase can be sampled for a review with this integer rating."""
        return self.threshold is None or (
            rating < self.threshold
        ) == self.stars.startswith("<")


@dataclass(frozen=True)
class Catalog:
    """Templates, phrases by task type and slot, and personas by purpose."""

    templates: Sequence[Template]
    phrases: Mapping[str, Mapping[str, Sequence[Phrase]]]
    personas: Mapping[str, str]

    @classmethod
    def from_tables(
        cls, templates: DataFrame | None, phrases: DataFrame | None
    ) -> "Catalog":
        """Build a catalog from one or both small tables. Row order does not affect sampling."""
        phrases_by_task = defaultdict(lambda: defaultdict(list))
        personas = {}
        for row in _collect_sorted_rows(phrases, "phrase_key"):
            if row.phrase_key.startswith(_PERSONA_PREFIX):
                personas[row.phrase_key.removeprefix(_PERSONA_PREFIX)] = row.phrase
            else:
                phrases_by_task[row.task_type][row.slot].append(
                    Phrase(row.phrase, row.stars)
                )
        template_rows = _collect_sorted_rows(templates, "task_type")
        return cls(
            [
                Template(row.task_type, row.instruction, row.standard)
                for row in template_rows
            ],
            {task: dict(slots) for task, slots in phrases_by_task.items()},
            personas,
        )

    @classmethod
    def from_json(cls, json_text: str) -> "Catalog":
        """Parse a catalog from JSON in the format of the bundled `wording.json`."""
        content = json.loads(json_text)

        def parse_phrase(option: str | dict) -> Phrase:
            return Phrase(option) if isinstance(option, str) else Phrase(**option)

        phrases = {
            task: {
                slot: list(map(parse_phrase, options))
                for slot, options in slots.items()
            }
            for task, slots in content["phrases"].items()
        }
        templates = [Template(**entry) for entry in content["templates"]]
        return cls(templates, phrases, content["personas"])

    @classmethod
    def built_in(cls) -> "Catalog":
        """Load the catalog bundled with the package."""
        resource = resources.files("briefsmith.sources") / "wording.json"
        return cls.from_json(resource.read_text(encoding="utf-8"))

    def task_types(self, standard: bool = True) -> list[str]:
        """Return the task types of either the standard or the custom templates."""
        return [
            template.task_type
            for template in self.templates
            if template.standard == standard
        ]

    def slots(self, task_type: str) -> Mapping[str, Sequence[Phrase]]:
        """Return a task's phrases by slot, falling back to the generic task if it has no layout."""
        for candidate in (task_type, FALLBACK_TASK):
            if LAYOUT_SLOT in self.phrases.get(candidate, {}):
                return self.phrases[candidate]
        raise CatalogError(f"Neither {task_type!r} nor {FALLBACK_TASK!r} has a layout")

    def persona(self, purpose: str) -> str:
        """Return the system prompt for 'training' or 'serving'."""
        if purpose not in self.personas:
            raise CatalogError(f"There is no persona for {purpose}")
        return self.personas[purpose]


def _collect_sorted_rows(df: DataFrame | None, sort_col: str) -> list:
    rows = [] if df is None else collect_bounded(df, "pieces of wording", _MAX_ENTRIES)
    return sorted(rows, key=lambda row: row[sort_col])


def load_catalog(
    spark: SparkSession, data_dir: str, templates: bool = True, phrases: bool = True
) -> Catalog:
    """Load the catalog from the `templates` and `phrases` tables, optionally skipping either."""
    return Catalog.from_tables(
        tables.load(spark, data_dir, "templates") if templates else None,
        tables.load(spark, data_dir, "phrases") if phrases else None,
    )
