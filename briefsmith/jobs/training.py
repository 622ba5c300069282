"""Jobs that prepare fine-tuning data and report on training logs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions.draws import SEED
from briefsmith.operators import sampling, tokens, training_log
from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import broadcast_if_small
from briefsmith.runtime.frames import save
from briefsmith.runtime.running import limit_per_group
from briefsmith.runtime.scratch import checkpoint
from briefsmith.sources import corpus_files, text_files

logger = logging.getLogger(__name__)

TRAINING_EXAMPLES = 70_000


@dataclass(frozen=True)
class TrainingSet:
    """The written examples and the row counts of the train and eval subsets."""

    examples: DataFrame
    n_train: int
    n_eval: int


def training_lines(
    spark: SparkSession,
    corpus_root: str,
    max_examples: int = TRAINING_EXAMPLES,
    strict: bool = False,
) -> DataFrame:
    """Return lines covering the first `max_examples` training examples, numbered by `line_id`.

    A single aggregation counts the examples and bad lines in all files. Only the leading file
    splits are then reread, numbered and materialized.
    """
    lines = corpus_files.read_data_lines(
        spark, corpus_root, [corpus_files.folder_name("train")]
    )
    is_example = F.col("text").isNotNull()
    n_bad = F.count_if(~is_example).alias("n_bad")
    split_counts = checkpoint(
        text_files.aggregate_splits(corpus_files.parse(lines), n_bad, counts=is_example)
    )
    corpus_files.report_bad_lines(split_counts.agg(F.sum("n_bad")).first()[0], strict)
    numbered = text_files.with_line_numbers(
        text_files.filter_leading_splits(lines, max_examples, split_counts)
    )
    return numbered.select(F.col("line_no").alias("line_id"), "line")


def prepare_training_set(
    lines: DataFrame,
    output: str,
    vocabulary: tokens.Vocabulary,
    max_examples: int = TRAINING_EXAMPLES,
    eval_fraction: float = sampling.EVAL_FRACTION,
    strict: bool = False,
    seed: int = SEED,
) -> TrainingSet:
    """Tokenize the first `max_examples` examples by `line_id` and write them to `examples`.

    The output is partitioned by subset ('train' or 'eval'). The limit and the holdout split are
    computed on ids alone, which are then joined back to the text.
    """
    parsed = corpus_files.parse(lines)
    line_validity = checkpoint(
        parsed.select("line_id", F.col("text").isNotNull().alias("is_example"))
    )
    line_counts = dict(line_validity.groupBy("is_example").count().collect())
    corpus_files.report_bad_lines(line_counts.get(False, 0), strict)

    selected_ids = line_validity.filter("is_example").select("line_id")
    exceeds_limit = line_counts.get(True, 0) > max_examples
    if exceeds_limit:
        selected_ids = checkpoint(
            limit_per_group(selected_ids, [], "line_id", max_examples).select("line_id")
        )
    subsets = sampling.split_holdout(
        selected_ids, "line_id", eval_fraction, seed
    ).select("line_id", "subset")
    selected_lines = lines.join(broadcast_if_small(subsets), "line_id")
    if exceeds_limit:
        # Avoid skew: the first lines come from a few files, whose tasks would tokenize everything.
        selected_lines = selected_lines.repartition("line_id")
    tokenized = tokens.with_token_ids(
        corpus_files.parse(selected_lines).drop("line"), vocabulary
    ).select(
        "line_id", "subset", "token_ids", F.array_size("token_ids").alias("n_tokens")
    )
    examples = save(
        tokenized, filesystem.join(output, "examples"), partition_by=["subset"]
    )
    subset_counts = dict(examples.groupBy("subset").count().collect())
    result = TrainingSet(
        examples, subset_counts.get("train", 0), subset_counts.get("eval", 0)
    )
    logger.info(
        "Wrote %d examples to train on and %d to evaluate",
        result.n_train,
        result.n_eval,
    )
    return result


def report_runs(log: DataFrame, output: str) -> DataFrame:
    """Write every run's training and evaluation `curves`, and return one summary row per run."""
    save(
        training_log.curves(log),
        filesystem.join(output, "curves"),
        partition_by=["series"],
    )
    return training_log.run_summary(log)
