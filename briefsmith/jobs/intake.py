"""Validation of incoming review lines before the corpus job runs."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from briefsmith.errors import NoInputError
from briefsmith.operators import ingest
from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import collect_bounded
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import checkpoint

logger = logging.getLogger(__name__)

DEFAULT_CATEGORIES = ("Electronics", "Home_Improvement")


def loadable_sources(statuses: Iterable[Row]) -> dict[str, str]:
    """Map each loadable category to its score field, and log a warning for the others.

    Raises `NoInputError` if no category can be loaded.
    """
    score_fields = {}
    for source in statuses:
        if source.status == ingest.STATUS_LOADED:
            score_fields[source.category] = source.score_field
        else:
            logger.warning("Skipping category %r: %s", source.category, source.status)
    if not score_fields:
        raise NoInputError("No category can be loaded")
    return score_fields


def check_sources(
    lines: DataFrame, requested: Sequence[str] = DEFAULT_CATEGORIES
) -> DataFrame:
    """Return the status of each input or requested category, or raise if none can be loaded."""
    statuses = checkpoint(ingest.source_status(ingest.parse(lines), requested))
    loadable_sources(collect_bounded(statuses, "category folders"))
    return statuses


def audit_and_quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write rejected lines to `quarantine` and return validation outcome counts per category."""
    validated = checkpoint(ingest.validate_lines(lines))
    save(
        ingest.get_rejected_lines(validated).hint("rebalance"),
        filesystem.join(output, "quarantine"),
    )
    return ingest.funnel(validated)
