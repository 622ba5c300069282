"""Queries on raw review lines, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from briefsmith.jobs import intake
from briefsmith.operators import ingest
from briefsmith.plans import sql
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import create_scratch_folder
from briefsmith.sources import raw_reviews
from briefsmith.sources.tables import load


def stage_raw_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage lines in `raw_input/<category>/` for the corpus job and return line and byte counts.

    Categories that fail to write are logged and excluded from the result.
    """
    root = filesystem.join(
        output or create_scratch_folder(spark, "landing"), raw_reviews.RAW_FOLDER
    )
    write_errors = raw_reviews.write_raw_lines(
        load(spark, data_dir, "review_lines"), root
    )
    staged_categories = [
        category for category, error in write_errors.items() if error is None
    ]
    return raw_reviews.count_lines_and_bytes(spark, root, staged_categories)


STAGE_RAW_REVIEWS_SQL = """
SELECT category, count(*) AS n_lines, sum(strlen(line) + 1)::bigint AS n_bytes
FROM review_lines GROUP BY category"""


def read_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write lines from all source schemas to one typed table so later jobs skip JSON parsing."""
    typed_df = ingest.typed_reviews(load(spark, data_dir, "review_lines", spread=True))
    return save(
        typed_df,
        filesystem.join(
            output or create_scratch_folder(spark, "typed"), "typed_reviews"
        ),
    )


READ_REVIEWS_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT line_id, category, record IS NULL AS malformed, text,
    record ->> 'title' AS title, record ->> 'summary' AS summary,
    record ->> 'product_id' AS product_id, record ->> 'user_id' AS user_id, rating, overall,
    (record ->> 'timestamp')::bigint AS timestamp_ms,
    json_array_length(record ->> 'images')::int AS n_images
FROM parsed WHERE NOT blank"""


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's score field, or the reason the corpus job would skip it."""
    return intake.check_sources(load(spark, data_dir, "review_lines", spread=True))


CHECK_SOURCES_SQL = f"""
WITH {sql.PARSED_LINES_CTE},
requested AS (
    SELECT category FROM review_lines
    UNION SELECT unnest({sql.string_list_literal(intake.DEFAULT_CATEGORIES)})),
found AS (
    SELECT category, count(line) AS n_lines,
        list_distinct(flatten(list(coalesce(json_keys(record), [])))) AS keys
    FROM requested LEFT JOIN parsed USING (category) GROUP BY category)
SELECT category,
    CASE WHEN n_lines = 0 THEN 'missing'
        WHEN NOT list_contains(keys, 'text') THEN 'no_text'
        WHEN NOT list_has_any(keys, ['rating', 'overall']) THEN 'no_score'
        ELSE 'loaded' END AS status,
    CASE WHEN status = 'loaded'
        THEN if(list_contains(keys, 'rating'), 'rating', 'overall') END AS score_field,
    n_lines
FROM found"""


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field per category to find schema differences and type conflicts."""
    return ingest.profile_fields(load(spark, data_dir, "review_lines", spread=True))


INFER_SOURCE_SCHEMAS_SQL = f"""
WITH {sql.PARSED_LINES_CTE},
members AS (
    SELECT category, field,
        CASE WHEN json_type(record -> field) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN json_type(record -> field) = 'VARCHAR' THEN 'string'
            ELSE nullif(lower(json_type(record -> field)), 'null') END AS kind
    FROM (SELECT category, record, unnest(json_keys(record)) AS field FROM parsed)),
fields AS (
    SELECT field, count(DISTINCT kind) > 1 AS conflict,
        unnest((SELECT list(DISTINCT category) FROM parsed WHERE record IS NOT NULL)) AS category
    FROM members GROUP BY field)
SELECT category, field, count(members.field) AS n_present,
    count(members.field) - count(kind) AS n_null,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types, conflict
FROM fields LEFT JOIN members USING (category, field) GROUP BY category, field, conflict"""


def ingest_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines by category and outcome, and quarantine those malformed or missing text."""
    lines_df = load(spark, data_dir, "review_lines", spread=True)
    return intake.audit_and_quarantine_lines(
        lines_df, output or create_scratch_folder(spark, "funnel")
    )


INGEST_FUNNEL_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT category, count(*) AS n_lines,
    count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (NOT blank AND record IS NULL) AS n_malformed,
    count(record) - count(text) AS n_no_text,
    count(text) AS n_kept,
    count(*) FILTER (trim(text, ' ') = '') AS n_empty_text,
    count(text) FILTER (rating IS NULL AND overall IS NULL) AS n_unscored
FROM parsed GROUP BY category"""
