"""Queries that prepare training data and analyze trainer logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.jobs import training
from briefsmith.operators import reviews, tokens, training_log
from briefsmith.operators.tokens import Vocabulary, default_vocabulary
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources import corpus_files
from briefsmith.sources.tables import load


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Tokenize the training split's first 70,000 examples, holding out exactly 10%."""
    is_train = F.col("folder") == corpus_files.folder_name("train")
    lines_df = load(spark, data_dir, "corpus_lines", spread=True)
    return training.prepare_training_set(
        lines_df.filter(is_train & corpus_files.is_data_file()),
        output or create_scratch_folder(spark, "training-set"),
        vocabulary or default_vocabulary(),
    ).examples


def tokenize_examples(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Encode the full corpus as token IDs, truncated to the model's maximum sequence length."""
    examples_df = load(spark, data_dir, "examples", spread=True).drop("split")
    return tokens.with_token_ids(examples_df, vocabulary or default_vocabulary())


def decode_truncated_examples(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Decode truncated examples and flag those that lose their response to truncation."""
    examples_df = load(spark, data_dir, "examples").drop("split")
    return tokens.truncation_losses(examples_df, vocabulary or default_vocabulary())


def token_length_report(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Report review token counts per category, for sizing training and context budgets."""
    labelled_df = reviews.label(load(spark, data_dir, "reviews", spread=True))
    return tokens.length_report(labelled_df, vocabulary or default_vocabulary())


def loss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's training and validation loss curves from the trainer log."""
    return training_log.curves(load(spark, data_dir, "trainer_log"))


LOSS_SERIES_SQL = """
SELECT run_id, if(eval_loss IS NULL, 'train', 'eval') AS series,
    (row_number() OVER (PARTITION BY run_id, series ORDER BY entry_id))::int AS point_no,
    step, coalesce(eval_loss, loss) AS value
FROM (SELECT DISTINCT * FROM trainer_log) WHERE value IS NOT NULL"""


def report_training_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each fine-tuning run's loss improvement and write its loss curves."""
    log_df = load(spark, data_dir, "trainer_log")
    return training.report_runs(
        log_df, output or create_scratch_folder(spark, "loss-curves")
    )


REPORT_TRAINING_RUNS_SQL = """
SELECT run_id, count(train_loss) AS n_train_points, count(eval_loss) AS n_eval_points,
    arg_min(train_loss, entry_id) AS first_loss, arg_max(train_loss, entry_id) AS last_loss,
    (first_loss - last_loss) / nullif(first_loss, 0) * 100 AS improvement_pct,
    arg_max(eval_loss, entry_id) AS last_eval_loss,
    arg_max(train_runtime, entry_id) AS runtime_seconds
FROM (SELECT DISTINCT *, if(eval_loss IS NULL, loss, NULL) AS train_loss FROM trainer_log)
GROUP BY run_id"""


def overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for overfitting by comparing each eval loss to the training loss and previous best."""
    return training_log.evaluation_gaps(load(spark, data_dir, "trainer_log"))


OVERFIT_REPORT_SQL = """
SELECT entry_id, run_id, step, eval_loss,
    last_value(if(eval_loss IS NULL AND isfinite(loss), loss, NULL) IGNORE NULLS) OVER earlier
        AS train_loss,
    eval_loss - train_loss AS gap,
    min(if(isfinite(eval_loss), eval_loss, NULL)) OVER earlier AS best_before,
    coalesce(eval_loss > best_before, false) AS worsened
FROM (SELECT DISTINCT * FROM trainer_log)
WINDOW earlier AS (
    PARTITION BY run_id ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY isfinite(eval_loss)"""
