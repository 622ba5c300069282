"""Jobs that build, extend and profile a corpus of instruction examples."""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions import labels, records
from briefsmith.functions.draws import SEED, SPLITS
from briefsmith.functions.text import is_blank, null_to_empty
from briefsmith.jobs.intake import loadable_sources
from briefsmith.operators import (
    corpus_reports,
    distributions,
    ingest,
    review_reports,
    synthesis,
)
from briefsmith.operators.reviews import CATEGORY_QUOTA, drop_null_text
from briefsmith.operators.synthesis import Labelling
from briefsmith.runtime import filesystem
from briefsmith.runtime.bounded import broadcast_if_small, collect_bounded
from briefsmith.runtime.frames import constant, save, save_all
from briefsmith.runtime.scratch import checkpoint, materialize_partitioned
from briefsmith.runtime.session import run_concurrently
from briefsmith.sources import corpus_files, raw_reviews, text_files
from briefsmith.sources.catalog import Catalog
from briefsmith.sources.store import BatchTable

logger = logging.getLogger(__name__)

PROFILE_FOLDER = "_profile"
STORED_EXAMPLES_SCHEMA = (
    "review_id bigint, category string, added_in int, split string, example string"
)

# Below this size, parsing every line is cheaper than an extra pass to find the quota cutoff.
SMALL_INPUT_BYTES = 256 << 20

_PREVIEW_CANDIDATES = 64


@dataclass(frozen=True)
class BuiltCorpus:
    """Result of a corpus build: the written examples with their labels, and the review profile.

    `skipped` maps each requested category missing from the corpus to the reason it was skipped.
    """

    examples: DataFrame
    profile: DataFrame
    skipped: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CorpusProfile:
    """Statistics for a written split. `preview` is a sample example, or None if it is empty."""

    summary: DataFrame
    histogram: DataFrame
    box_stats: DataFrame
    preview: str | None


def _read_non_blank_lines(
    spark: SparkSession, root: str, categories: Sequence[str]
) -> DataFrame:
    lines = text_files.read_lines(spark, root, categories)
    return lines.filter(~is_blank("line")).withColumn("category", F.col("folder"))


def _read_leading_reviews(
    spark: SparkSession, root: str, categories: Sequence[str], quota: int
):
    """Parse and number at least the first `quota` lines per folder, skipping most of the rest."""
    lines, n_bytes = text_files.read_leading_files(
        spark, root, categories, quota, ~is_blank("line")
    )
    if n_bytes > SMALL_INPUT_BYTES:
        lines = text_files.filter_leading_splits(lines, quota)
    parsed = ingest.parse(lines.withColumn("category", F.col("folder"))).select(
        *("folder", "file_name", "split_start", "category"),
        *("text", "rating", "overall", "has_text", "has_rating", "has_overall"),
    )
    return text_files.with_line_numbers(parsed)


def _get_category_statuses(
    leading_reviews: DataFrame, root: str, categories: Sequence[str], quota: int
) -> list[Row]:
    """Return the load status of each category, based on all of its lines.

    The leading lines are sufficient if they cover the whole category or contain the preferred
    score field. Only the remaining categories need a full scan.
    """

    def collect_statuses(parsed: DataFrame, names: Sequence[str]) -> dict[str, Row]:
        rows = collect_bounded(ingest.source_status(parsed, names), "category folders")
        return {row.category: row for row in rows}

    statuses = collect_statuses(leading_reviews, categories)
    categories_to_rescan = [
        name
        for name, row in statuses.items()
        if row.score_field != "rating" and row.n_lines >= quota
    ]
    if categories_to_rescan:
        all_lines = _read_non_blank_lines(
            leading_reviews.sparkSession, root, categories_to_rescan
        )
        statuses |= collect_statuses(ingest.parse(all_lines), categories_to_rescan)
    return list(statuses.values())


def _write_corpus(rows: DataFrame, output: str, labelling: Labelling) -> BuiltCorpus:
    examples = materialize_partitioned(rows, "split")
    splits = list(dict.fromkeys([*SPLITS, *labelling.split_weights]))

    def write_splits() -> None:
        corpus_files.write_examples(
            examples.withColumnRenamed("example", "text"), output, splits
        )

    def write_profile() -> DataFrame:
        reviews = examples.withColumnRenamed("review_text", "text")
        profile = review_reports.split_profile(reviews, splits)
        return save(profile, filesystem.join(output, PROFILE_FOLDER))

    _, profile = run_concurrently(
        examples.sparkSession, operator.call, [write_splits, write_profile]
    )
    return BuiltCorpus(examples, profile)


def build_corpus(
    spark: SparkSession,
    input_root: str,
    categories: Sequence[str],
    output: str,
    catalog: Catalog,
    quota: int = CATEGORY_QUOTA,
    seed: int = SEED,
    labelling: Labelling = Labelling(),
) -> BuiltCorpus:
    """Build the three split folders under `output` from raw files in `<input_root>/<category>/`.

    Reads the first `quota` non-blank lines of each category and creates an example for each review
    that has text. Categories that cannot be loaded are skipped with a warning. Reviews are never
    shuffled, and the job is idempotent: a rerun overwrites the output with the same examples.
    """
    if quota < 1:
        raise ValueError("The quota per category must be at least 1")
    existing_categories = raw_reviews.list_existing_categories(
        spark, input_root, categories
    )
    leading_reviews = _read_leading_reviews(
        spark, input_root, existing_categories, quota
    )
    statuses = _get_category_statuses(leading_reviews, input_root, categories, quota)
    score_fields = loadable_sources(statuses)
    skipped = {
        row.category: row.status for row in statuses if row.category not in score_fields
    }

    category = F.col("category")
    rating_categories = [
        name for name, score_field in score_fields.items() if score_field == "rating"
    ]
    score = F.when(category.isin(rating_categories), F.col("rating")).otherwise(
        F.col("overall")
    )
    reviews = leading_reviews.filter(
        category.isin(list(score_fields)) & (F.col("line_no") <= quota)
    )
    rows = synthesis.build_corpus_rows(
        reviews, catalog, ["category", "line_no"], score, seed, labelling
    )
    return replace(
        _write_corpus(rows.drop("line_no"), output, labelling), skipped=skipped
    )


def land_and_build(
    lines: DataFrame,
    requested: Sequence[str],
    output: str,
    catalog: Catalog,
    quota: int = CATEGORY_QUOTA,
    labelling: Labelling = Labelling(),
) -> BuiltCorpus:
    """Land input lines in `raw_input`, then build `corpus` from them and the `requested` folders.

    A category that fails to land is skipped, even if its folder exists from an earlier run. All
    skipped categories and their reasons are returned and written to `skipped`.
    """
    spark = lines.sparkSession
    raw_root = filesystem.join(output, raw_reviews.RAW_FOLDER)
    write_results = raw_reviews.write_raw_lines(lines, raw_root)
    failures = {
        name: f"not landed: {reason}"
        for name, reason in write_results.items()
        if reason
    }
    categories = [name for name in [*write_results, *requested] if name not in failures]
    corpus_root = filesystem.join(output, "corpus")
    corpus = build_corpus(
        spark, raw_root, categories, corpus_root, catalog, quota, labelling=labelling
    )
    skipped = corpus.skipped | failures
    names = F.lit(list(skipped)).cast("array<string>")
    reasons = F.lit(list(skipped.values())).cast("array<string>")
    report = constant(spark, F.inline(F.arrays_zip(names, reasons))).toDF(
        "category", "reason"
    )
    save(report, filesystem.join(output, "skipped"))
    return replace(corpus, skipped=skipped)


def import_feedback(
    lines: DataFrame,
    output: str,
    catalog: Catalog,
    labelling: Labelling,
    categories: Sequence[str],
    seed: int = SEED,
) -> BuiltCorpus:
    """Create an example from each `line` that is a JSON object, even if fields are missing.

    The category is read from each record, if present. Besides the splits and their profile, this
    writes `_categories`: example counts by split and `profiled_as`, a label based on `categories`.
    """
    valid_records = records.with_record(lines).filter(F.col("record").isNotNull())
    feedback = valid_records.select(
        "line_id",
        records.field("category").alias("category"),
        null_to_empty(records.field("text")).alias("text"),
        *(records.number_field(name).alias(name) for name in ("rating", "overall")),
    )
    rows = synthesis.build_corpus_rows(
        feedback,
        catalog,
        ["line_id"],
        seed=seed,
        labelling=labelling,
        extra=["rating_int"],
    )
    categorized = rows.withColumn(
        "profiled_as", labels.extract_category("example", categories)
    )
    corpus = _write_corpus(categorized, output, labelling)
    counts = corpus.examples.groupBy("split", "profiled_as").agg(
        F.count("*").alias("n_examples")
    )
    save(counts, filesystem.join(output, "_categories"))
    return corpus


def corpus_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the corpus table that `extend_corpus` maintains at `path`."""
    return BatchTable(spark, path, STORED_EXAMPLES_SCHEMA)


def extend_corpus(
    reviews: DataFrame, path: str, catalog: Catalog, seed: int = SEED
) -> DataFrame:
    """Append an example for each valid review not yet in the corpus, and return the corpus.

    `review_id` must be unique within a batch. `added_in` numbers the completed runs from 1.
    Existing rows are never modified and the anti join shuffles only ids, so reprocessing the full
    input to pick up a few new reviews is cheap.
    """
    corpus = corpus_table(reviews.sparkSession, path)
    existing = corpus.read()
    batch_id = corpus.next_batch()
    new_reviews = drop_null_text(reviews)
    if batch_id > 0:
        new_ids = broadcast_if_small(
            new_reviews.select("review_id").join(existing, "review_id", "left_anti")
        )
        if new_ids.isEmpty():
            corpus.write(existing.limit(0), batch_id)
            return existing
        new_reviews = new_reviews.join(new_ids, "review_id", "left_semi")
    rows = synthesis.build_corpus_rows(new_reviews, catalog, seed=seed).withColumn(
        "added_in", F.lit(batch_id + 1)
    )
    corpus.write(rows.select(*existing.columns), batch_id)
    return corpus.read()


def _random_example(lines: DataFrame, n_examples: int, seed: int) -> str | None:
    # Sample first so that only a few lines have to be parsed again.
    candidates = lines.sample(min(_PREVIEW_CANDIDATES / max(n_examples, 1), 1.0), seed)
    examples = corpus_files.parse(candidates).filter(F.col("text").isNotNull())
    sampled_row = examples.select("text").orderBy(F.rand(seed + 1)).first()
    return sampled_row and sampled_row.text


def profile_corpus(
    spark: SparkSession,
    corpus_root: str,
    output: str,
    split: str = "train",
    strict: bool = False,
    seed: int = SEED,
    categories: Sequence[str] = labels.CATEGORIES,
) -> CorpusProfile:
    """Write a split's summary, length histogram and box plot statistics under `output`.

    A single pass aggregates counts by sentiment, category and length, and all statistics are
    computed exactly from those counts. Examples that match none of `categories` count as Other.
    """
    lines = corpus_files.read_data_lines(
        spark, corpus_root, [corpus_files.folder_name(split)]
    )
    features = corpus_reports.with_features(corpus_files.parse(lines), categories)
    length_counts = checkpoint(
        distributions.length_counts(
            features, ["sentiment", "category"], F.length("text")
        )
    )
    is_example = F.col("length").isNotNull()
    line_counts = dict(length_counts.groupBy(is_example).sum("n").collect())
    corpus_files.report_bad_lines(line_counts.get(False, 0), strict)

    valid_counts = length_counts.filter(is_example)
    reports = {
        "summary": corpus_reports.label_summary(valid_counts),
        "histogram": distributions.histogram(
            valid_counts.withColumn("split", F.lit(split)), ["split"]
        ),
        "box_stats": distributions.box_stats(valid_counts, ["sentiment"]),
    }
    preview = _random_example(lines, line_counts.get(True, 0), seed)
    logger.info(
        "One of the %d examples of split %s:\n%s",
        line_counts.get(True, 0),
        split,
        preview,
    )
    return CorpusProfile(**save_all(spark, reports, output), preview=preview)
