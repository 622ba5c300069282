"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from briefsmith.functions import labels


def string_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    whitespace = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
    return rf"regexp_replace({text}, '\A{whitespace}|{whitespace}\z', '', 'g')"


def count_occurrences(text: str, substring: str) -> str:
    """Return SQL that counts occurrences of a literal substring in the text."""
    return f"(len(string_split({text}, '{substring}')) - 1)"


def stem_count(text: str, stems: Iterable[str]) -> str:
    """Return SQL that counts occurrences of all stems in the lowercased text."""
    return (
        "("
        + " + ".join(count_occurrences(f"lower({text})", stem) for stem in stems)
        + ")"
    )


def keyword_sentiment(text: str) -> str:
    """Return SQL that classifies sentiment by comparing positive and negative stem counts."""
    positive_count = stem_count(text, labels.POSITIVE_STEMS)
    negative_count = stem_count(text, labels.NEGATIVE_STEMS)
    return f"['Negative', 'Neutral', 'Positive'][sign({positive_count} - {negative_count}) + 2]"


def extract_category(text: str) -> str:
    """Return SQL that extracts the first category mentioned in the text, or 'Other' if none."""
    boundary = r"[^\p{L}\p{N}_]"
    category_pattern = "|".join(labels.CATEGORIES)
    match_expr = rf"regexp_extract({text}, '(?:\A|{boundary})({category_pattern})(?:\z|{boundary})', 1)"
    return f"coalesce(nullif({match_expr}, ''), 'Other')"


def topic(cleaned_text: str) -> str:
    """Return SQL that assigns a topic to cleaned review text."""
    return f"""CASE WHEN contains({cleaned_text}, 'price') THEN 'Pricing'
        WHEN contains({cleaned_text}, 'delivery') THEN 'Logistics' ELSE 'Quality' END"""


def rating_sentiment(rating: str) -> str:
    """Return SQL that maps a star rating to a sentiment label."""
    return f"""CASE WHEN {rating} >= 4 THEN 'positive'
        WHEN {rating} <= 2 THEN 'negative' ELSE 'neutral' END"""


def response_section(text: str) -> str:
    """Return SQL that extracts the text after the last response header."""
    return f"string_split({text}, '### Response:')[-1]"


def length_stats(text: str) -> str:
    """Return SQL for the `avg_len`, `min_len` and `max_len` aggregates."""
    length = f"length({text})"
    return f"avg({length}) AS avg_len, min({length})::int AS min_len, max({length})::int AS max_len"


def select_passages(documents: str) -> str:
    """Return SQL that chunks a relation with `source`, `upload_id` and `text` into passages."""
    return rf"""
SELECT source, chunk_no::int AS chunk_no, substr(text, chunk_no * 300 + 1, 300) AS chunk, upload_id
FROM (
    SELECT *, unnest(range((length(text) + 299) // 300)) AS chunk_no
    FROM (SELECT source, upload_id, regexp_replace(text, '\r\n?', chr(10), 'g') AS text
          FROM {documents}))"""


def _json_number(key: str) -> str:
    return rf"""CASE WHEN json_type(record, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR regexp_full_match(record ->> '{key}', '[+-]?[0-9]+(\.[0-9]+)?')
        THEN try_cast(record ->> '{key}' AS double) END"""


RATING = "if(isnan(rating), NULL, rating)"
OVERALL = "if(isnan(overall), NULL, overall)"
INTEGER_RATING = f"trunc(coalesce(nullif({RATING}, 0), {OVERALL}, 3))::int"
IS_BLANK = r"regexp_full_match(line, '[ \t]*')"
JSON_RECORD = (
    r"CASE WHEN regexp_matches(line, '^[ \t]*\{') AND json_valid(line) THEN line END"
)
KEYWORDS = string_list_literal(labels.RETRIEVAL_KEYWORDS)
IS_ROUTED = f"regexp_matches(lower(question), '{'|'.join(labels.RETRIEVAL_KEYWORDS)}')"
REPLY = strip(response_section("decoded"))

LABELLED_CTE = f"""labelled AS (
    SELECT *, {topic("text")} AS topic, {rating_sentiment("score")} AS sentiment
    FROM (SELECT * REPLACE (lower(trim(text, ' ')) AS text), coalesce({RATING}, {OVERALL}) AS score
          FROM reviews WHERE text IS NOT NULL))"""

PARSED_LINES_CTE = f"""parsed AS (
    SELECT *, {IS_BLANK} AS blank, record ->> 'text' AS text,
        {_json_number("rating")} AS rating, {_json_number("overall")} AS overall
    FROM (SELECT *, {JSON_RECORD} AS record FROM review_lines))"""

LATEST_UPLOADS_CTE = """latest AS (
    SELECT source, upload_id, text FROM knowledge_uploads
    QUALIFY row_number() OVER (
        PARTITION BY source ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""

LAST_ATTEMPTS_CTE = f"""last_attempts AS (
    SELECT *, {REPLY} AS response FROM model_outputs
    QUALIFY row_number() OVER (PARTITION BY model, question_id ORDER BY output_id DESC) = 1)"""
