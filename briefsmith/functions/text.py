"""Text normalization, truncation, chunking and counting. Lengths are in Unicode code points."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCERPT_LENGTH = 400
SNIPPET_LENGTH = 40
PASSAGE_LENGTH = 300

# Unicode whitespace and the four information separators, matching `str.strip`.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Normalize a review by trimming spaces (not tabs or line breaks) and lowercasing it."""
    return F.lower(F.trim(text))


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def excerpt(text: Column | str, length: int = EXCERPT_LENGTH) -> Column:
    """Return the first `length` characters of a review, for use as instruction context."""
    return F.substring(text, 1, length)


def snippet(text: Column | str, length: int = SNIPPET_LENGTH) -> Column:
    """Return a single-line snippet of a review, with an ellipsis if truncated."""
    stripped = strip(text)
    ellipsis = F.when(F.substring(stripped, length + 1, 1) != "", "...").otherwise("")
    return F.concat(
        F.replace(F.substring(stripped, 1, length), F.lit("\n"), F.lit(" ")), ellipsis
    )


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal `substring`; return 0 for null text."""
    # Check `contains` first: it is much cheaper than the regex, and most rows do not match.
    match_count = F.regexp_count(text, F.lit(re.escape(substring)))
    return F.when(F.contains(text, F.lit(substring)), match_count).otherwise(0)


def words(text: Column | str, min_length: int = 1) -> Column:
    """Lowercase the text and tokenize it into runs of the letters a-z, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[a-z]{{{min_length},}}"), 0)


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF and CR to LF so that passages do not depend on the source's line endings."""
    return F.regexp_replace(text, "\r\n?", "\n")


def pieces(text: Column | str, length: int = PASSAGE_LENGTH) -> Column:
    """Split text into consecutive chunks of `length` characters; the last may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{length}}}"), 0)
