"""Queries that export, read back, validate and profile a corpus before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions import labels
from briefsmith.functions.text import null_to_empty
from briefsmith.jobs import corpus
from briefsmith.operators import corpus_reports, distributions, sampling
from briefsmith.plans import sql
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources import corpus_files, text_files
from briefsmith.sources.catalog import load_catalog
from briefsmith.sources.tables import load

_TEXTS_CTE = "texts AS (SELECT * REPLACE (coalesce(text, '') AS text) FROM examples)"


def _restore_corpus_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the files from the `corpus_lines` table in a scratch directory and return its path."""
    root = create_scratch_folder(spark, "restored-corpus")
    text_files.write_lines(load(spark, data_dir, "corpus_lines"), root)
    return root


def write_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the examples to train, val and test directories for fine-tuning, and read them back."""
    root = output or create_scratch_folder(spark, "exported-corpus")
    corpus_files.write_examples(load(spark, data_dir, "examples"), root)
    return corpus_files.read_examples(spark, root, strict=True).select("split", "text")


WRITE_SPLITS_SQL = f"""
WITH {_TEXTS_CTE} SELECT split, text FROM texts WHERE split IN ('train', 'val', 'test')"""


def read_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read examples from the corpus files, skipping non-data files and malformed lines."""
    return corpus_files.read_examples(
        spark, _restore_corpus_files(spark, data_dir), splits=None
    )


READ_SPLIT_SQL = rf"""
SELECT regexp_replace(folder, '\.jsonl$', '') AS split, file_name,
    coalesce(record ->> 'text', '') AS text
FROM (SELECT *, {sql.JSON_RECORD} AS record FROM corpus_lines)
WHERE starts_with(file_name, 'part-') AND record IS NOT NULL"""


def profile_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the size, balance and text lengths of an exported training split before fine-tuning."""
    root = _restore_corpus_files(spark, data_dir)
    return corpus.profile_corpus(
        spark, root, output or create_scratch_folder(spark, "corpus-profile")
    ).summary


PROFILE_CORPUS_SQL = f"""
SELECT dimension, label, count(*) AS n_examples, avg(length(text)) AS avg_len,
    median(length(text)) AS median_len
FROM (
    SELECT text, unnest(['all', 'sentiment', 'category']) AS dimension,
        unnest(['all', {sql.keyword_sentiment("text")},
            replace({sql.extract_category("text")}, '_', ' ')]) AS label
    FROM ({READ_SPLIT_SQL}) WHERE split = 'train')
GROUP BY ALL"""


def check_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which corpus files are data files, and which would fail a strict load."""
    return corpus_files.file_report(load(spark, data_dir, "corpus_lines"))


CHECK_CORPUS_FILES_SQL = f"""
WITH lines AS (
    SELECT *, {sql.JSON_RECORD} AS record, {sql.IS_BLANK} AS blank, record IS NULL AND NOT blank AS bad,
        row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no,
        bool_or(file_name = '_SUCCESS') OVER (PARTITION BY folder) AS folder_complete
    FROM corpus_lines)
SELECT folder, file_name, starts_with(file_name, 'part-') AS is_data,
    count(*) FILTER (blank) AS n_blank, count(*) FILTER (bad) AS n_bad,
    count(record) - count(record ->> 'text') AS n_no_text, count(record ->> 'text') AS n_good,
    min(line_no) FILTER (bad) AS first_bad_line, folder_complete
FROM lines GROUP BY folder, file_name, folder_complete"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize example counts and text lengths per split, with a total row."""
    return corpus_reports.split_sizes(load(spark, data_dir, "examples"))


SPLIT_SUMMARY_SQL = f"""
WITH {_TEXTS_CTE},
counted AS (
    SELECT unnest([split, 'total']) AS name, text
    FROM texts WHERE split IN ('train', 'val', 'test'))
SELECT name AS split, count(text) AS n_examples, {sql.length_stats("text")}
FROM (SELECT unnest(['train', 'val', 'test', 'total']) AS name) LEFT JOIN counted USING (name)
GROUP BY name"""


def example_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each example's length, keyword sentiment and product category from its text."""
    return corpus_reports.with_features(load(spark, data_dir, "examples")).drop(
        "split", "text"
    )


EXAMPLE_FEATURES_SQL = f"""
WITH {_TEXTS_CTE}
SELECT example_id, length(text)::int AS char_length,
    {sql.stem_count("text", labels.POSITIVE_STEMS)}::int AS pos_score,
    {sql.stem_count("text", labels.NEGATIVE_STEMS)}::int AS neg_score,
    {sql.keyword_sentiment("text")} AS sentiment, {sql.extract_category("text")} AS category
FROM texts"""


def corpus_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's category balance alongside the training split's distribution."""
    return corpus_reports.category_balance(load(spark, data_dir, "examples"))


CORPUS_BALANCE_SQL = f"""
WITH named AS (SELECT example_id, split, {sql.extract_category("text")} AS category FROM examples),
grid AS (
    SELECT DISTINCT split, unnest({sql.string_list_literal([*labels.CATEGORIES, "Other"])}) AS category
    FROM examples),
shares AS (
    SELECT split, replace(category, '_', ' ') AS label, count(example_id) AS n_examples,
        n_examples / sum(n_examples) OVER (PARTITION BY split) AS share
    FROM grid LEFT JOIN named USING (split, category) GROUP BY split, category)
SELECT shares.*, train.share AS train_share
FROM shares LEFT JOIN shares AS train ON train.label = shares.label AND train.split = 'train'"""


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of example lengths per split, with 50 equal-width bins."""
    examples = load(spark, data_dir, "examples")
    counts = distributions.length_counts(
        examples, ["split"], corpus_reports.char_length()
    )
    return distributions.histogram(counts, ["split"])


LENGTH_HISTOGRAM_SQL = f"""
WITH {_TEXTS_CTE},
bins AS (
    SELECT split, if(min(length(text)) = max(length(text)), 0.5, 0)::double AS pad,
        min(length(text)) - pad AS lo, max(length(text)) + pad AS hi, unnest(range(50)) AS bin
    FROM texts GROUP BY split)
SELECT bins.split, bin::int AS bin, lo + bin * (hi - lo) / 50 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_end, count(text) AS n_examples
FROM bins LEFT JOIN texts
    ON texts.split = bins.split AND 50 * (length(text) - lo) >= bin * (hi - lo)
    AND (50 * (length(text) - lo) < (bin + 1) * (hi - lo) OR bin = 49)
GROUP BY bins.split, bin, lo, hi"""


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of example length by split and keyword sentiment."""
    group_cols = ["split", "sentiment"]
    features = corpus_reports.with_features(load(spark, data_dir, "examples"))
    counts = distributions.length_counts(features, group_cols, F.col("char_length"))
    return distributions.box_stats(counts, group_cols).drop("avg_len")


LENGTH_BOX_STATS_SQL = f"""
WITH {_TEXTS_CTE},
lengths AS (
    SELECT split, {sql.keyword_sentiment("text")} AS sentiment, length(text) AS x FROM texts),
boxes AS (
    SELECT split, sentiment, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM lengths GROUP BY split, sentiment)
SELECT split, sentiment, count(*) AS n_examples, q1, median, q3,
    least(min(x) FILTER (x >= low), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= high), q3) AS whisker_high,
    count(*) FILTER (x < low OR x > high) AS n_outliers
FROM lengths JOIN boxes USING (split, sentiment) GROUP BY split, sentiment, q1, median, q3"""


def section_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the keyword sentiment comes from the prompts rather than the responses."""
    return corpus_reports.count_section_sentiments(load(spark, data_dir, "examples"))


SECTION_SENTIMENT_SQL = f"""
SELECT {sql.keyword_sentiment("text")} AS whole_label,
    {sql.keyword_sentiment("prompt")} AS prompt_label,
    {sql.keyword_sentiment("response")} AS response_label,
    count(*) AS n_examples, avg(length(response)) AS avg_response_len
FROM (
    SELECT text, {sql.response_section("text")} AS response,
        substr(text, 1, length(text) - length('### Response:' || response)) AS prompt
    FROM examples WHERE contains(text, '### Response:'))
GROUP BY ALL"""


def corpus_task_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which template generated each example, to check that task types are balanced."""
    templates = load_catalog(spark, data_dir, phrases=False).templates
    return corpus_reports.task_distribution(
        load(spark, data_dir, "examples"), templates
    )


CORPUS_TASK_MIX_SQL = rf"""
WITH {_TEXTS_CTE},
leads AS (SELECT task_type, split_part(instruction, '[', 1) AS lead FROM templates),
tasks AS (
    SELECT split, text, coalesce((
        SELECT first(task_type ORDER BY length(lead) DESC, task_type) FROM leads
        WHERE starts_with(regexp_extract(text, '(?s)### Instruction:\n.*'),
            '### Instruction:' || chr(10) || lead)), 'unknown') AS task_type
    FROM texts)
SELECT split, task_type, count(*) AS n_examples,
    n_examples / sum(n_examples) OVER (PARTITION BY split) AS share, avg(length(text)) AS avg_len
FROM tasks GROUP BY split, task_type"""


def exact_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 10% of the training split for evaluation."""
    train = load(spark, data_dir, "examples").filter(F.col("split") == "train")
    return sampling.split_holdout(train.select("example_id"), "example_id")


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random example per split for manual review."""
    return sampling.sample_one_per_group(
        load(spark, data_dir, "examples"), ["split"], "example_id"
    ).select(
        "split",
        F.col("n_rows").alias("n_examples"),
        "example_id",
        null_to_empty("text").alias("text"),
    )
