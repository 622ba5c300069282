"""Loss curves and summaries from the logs of fine-tuning runs.

In `log`, `entry_id` increases in the order a run wrote its entries, and rows with the same ID are
duplicates. Steps cannot be used for ordering, because a resumed run repeats some of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.functions.labels import finite_or_null
from briefsmith.runtime import running


def _select_distinct_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select("entry_id", "run_id", *columns).distinct()


def _training_loss() -> Column:
    """Return the entry's loss, or null for evaluation entries."""
    return F.when(F.col("eval_loss").isNull(), F.col("loss"))


def _first(value: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), F.col("entry_id")))


def _last_non_null(value: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.col("entry_id")))


def curves(log: DataFrame) -> DataFrame:
    """Return the numbered points of each run's 'train' and 'eval' series, including NaN losses."""
    series = (
        F.when(F.col("eval_loss").isNotNull(), "eval")
        .otherwise("train")
        .alias("series")
    )
    points = _select_distinct_entries(
        log, series, "step", F.coalesce("eval_loss", "loss").alias("value")
    )
    numbered = running.with_row_number(
        points.filter(F.col("value").isNotNull()),
        ["run_id", "series"],
        "entry_id",
        shifts=running.id_shifts(log, "entry_id"),
    )
    point_no = F.col("position").cast("int").alias("point_no")
    return numbered.select("run_id", "series", point_no, "step", "value")


def run_summary(log: DataFrame) -> DataFrame:
    """Return each run's point counts, first and last loss, improvement, last eval loss and runtime."""
    loss = _training_loss()
    eval_loss = F.col("eval_loss")
    return (
        _select_distinct_entries(log, "loss", "eval_loss", "train_runtime")
        .groupBy("run_id")
        .agg(
            F.count(loss).alias("n_train_points"),
            F.count(eval_loss).alias("n_eval_points"),
            _first(loss).alias("first_loss"),
            _last_non_null(loss).alias("last_loss"),
            (
                F.try_divide(_first(loss) - _last_non_null(loss), _first(loss)) * 100
            ).alias("improvement_pct"),
            _last_non_null(eval_loss).alias("last_eval_loss"),
            _last_non_null(F.col("train_runtime")).alias("runtime_seconds"),
        )
    )


def evaluation_gaps(log: DataFrame) -> DataFrame:
    """Compare each finite eval loss with the preceding training loss and best earlier eval loss."""
    loss = F.col("loss")
    eval_loss = F.col("eval_loss")
    points = _select_distinct_entries(
        log,
        "step",
        finite_or_null(_training_loss()).alias("loss"),
        finite_or_null(eval_loss).alias("eval_loss"),
    )
    aggregates = {
        "latest": running.running_max(
            F.when(loss.isNotNull(), F.struct("entry_id", "loss"))
        ),
        "best_before": running.running_min(eval_loss),
    }
    shifts = running.id_shifts(log, "entry_id")
    return (
        running.with_preceding_aggregates(
            points, ["run_id"], "entry_id", aggregates, shifts
        )
        .filter(eval_loss.isNotNull())
        .select(
            "entry_id",
            "run_id",
            "step",
            "eval_loss",
            F.col("latest.loss").alias("train_loss"),
            (eval_loss - F.col("latest.loss")).alias("gap"),
            "best_before",
            F.coalesce(eval_loss > F.col("best_before"), F.lit(False)).alias(
                "worsened"
            ),
        )
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["entry_id"], return_index=True)[1])


def run_status(log: DataFrame) -> DataFrame:
    """Return each run's progress, latest and best loss, divergence and completion. Supports streaming."""
    loss = F.col("loss")
    eval_loss = F.col("eval_loss")
    # Spark orders NaN above infinity, so this comparison catches both.
    is_non_finite = F.greatest(F.abs(loss), F.abs(eval_loss)) >= float("inf")
    entries = log.select(
        "entry_id", "run_id", "step", "loss", "eval_loss", "train_runtime"
    )
    # Deduplicate each batch first to avoid skew: streaming dropDuplicates runs only after the
    # shuffle, which would send all duplicates of an entry to one task.
    return (
        entries.mapInArrow(_deduplicate_batches, entries.schema)
        .dropDuplicates(["entry_id"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.max_by("step", "entry_id").alias("last_step"),
            _last_non_null(finite_or_null(_training_loss())).alias("last_loss"),
            F.min(finite_or_null(eval_loss)).alias("best_eval_loss"),
            (F.count_if(is_non_finite) > 0).alias("diverged"),
            (F.count("train_runtime") > 0).alias("finished"),
        )
    )
