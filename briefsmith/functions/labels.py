"""Rule-based labels: topics, star ratings, keyword sentiment, categories and retrieval routing."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from briefsmith.functions.text import count_occurrences

# (keyword, topic) pairs in priority order. The first matching rule applies.
TOPIC_RULES = (("price", "Pricing"), ("delivery", "Logistics"))
DEFAULT_TOPIC = "Quality"
TOPICS = (*(name for _, name in TOPIC_RULES), DEFAULT_TOPIC)

RATING_SENTIMENTS = ("positive", "negative", "neutral")
KEYWORD_SENTIMENTS = ("Positive", "Negative", "Neutral")

# Fallback values used in examples when a record has no rating, category or topic.
DEFAULT_RATING = 3
DEFAULT_CATEGORY = "General"
UNKNOWN_TOPIC = "Unknown"

# Word stems used to score keyword sentiment.
POSITIVE_STEMS = ("strength", "opportunit", "positive", "excellent", "5-star")
NEGATIVE_STEMS = ("threat", "weakness", "negative", "poor", "1-star", "2-star")

# Product categories to match in example text.
CATEGORIES = (
    "Books",
    "Electronics",
    "Home_and_Kitchen",
    "Pet_Supplies",
    "Grocery_and_Gourmet_Food",
    "Sports_and_Outdoors",
    "Toys_and_Games",
    "Beauty_and_Personal_Care",
    "Clothing_Shoes_and_Jewelry",
)
OTHER_CATEGORY = "Other"

# A question that contains one of these business terms is answered with retrieved context.
RETRIEVAL_KEYWORDS = (
    "swot",
    "competitor",
    "compare",
    "comparison",
    "amazon",
    "alibaba",
    "walmart",
    "trends",
    "market trend",
    "pricing",
    "delivery",
    "logistics",
    "strength",
    "weakness",
    "opportunity",
    "threat",
    "e-commerce",
    "ecommerce",
    "prime",
    "marketplace",
    "fulfillment",
)

_INT_LIMIT = float(2**31 - 1)


def topic(
    cleaned_text: Column | str,
    rules: Sequence[tuple[str, str]] = TOPIC_RULES,
    default: str = DEFAULT_TOPIC,
) -> Column:
    """Return the topic of a lowercased review, matching keywords as substrings."""
    matches = [
        F.when(F.contains(cleaned_text, F.lit(keyword)), name)
        for keyword, name in rules
    ]
    return F.coalesce(*matches, F.lit(default))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def score(rating: Column | str = "rating", overall: Column | str = "overall") -> Column:
    """Return the star `rating`, falling back to the legacy `overall` field. Zero is valid."""
    return F.coalesce(nan_to_null(rating), nan_to_null(overall))


def integer_rating(
    rating: Column | str = "rating", overall: Column | str = "overall"
) -> Column:
    """Return the integer star rating used to generate a response.

    Unlike `score`, this treats a `rating` of zero as missing and never returns null.
    """
    stars = F.coalesce(
        F.nullif(nan_to_null(rating), F.lit(0.0)),
        nan_to_null(overall),
        F.lit(DEFAULT_RATING),
    )
    return F.greatest(F.least(stars, F.lit(_INT_LIMIT)), F.lit(-_INT_LIMIT)).cast("int")


def rating_sentiment(rating: Column) -> Column:
    """Label a rating as positive (>= 4), negative (<= 2) or neutral (in between or null)."""
    return (
        F.when(rating >= 4, "positive")
        .when(rating <= 2, "negative")
        .otherwise("neutral")
    )


def stem_count(lowercase_text: Column | str, stems: Sequence[str]) -> Column:
    """Sum the occurrences of `stems` in lowercased text, counting each stem independently."""
    return reduce(
        operator.add, (count_occurrences(lowercase_text, stem) for stem in stems)
    )


def stem_balance(
    lowercase_text: Column | str,
    positive_stems: Sequence[str] = POSITIVE_STEMS,
    negative_stems: Sequence[str] = NEGATIVE_STEMS,
) -> Column:
    """Return the positive stem count minus the negative stem count for lowercased text."""
    return stem_count(lowercase_text, positive_stems) - stem_count(
        lowercase_text, negative_stems
    )


def keyword_sentiment(net_count: Column) -> Column:
    """Map the sign of the net stem count (positive minus negative) to a sentiment label."""
    label_index = F.signum(net_count).cast("int") + 2
    return F.elt(label_index, F.lit("Negative"), F.lit("Neutral"), F.lit("Positive"))


def extract_category(
    text: Column | str, categories: Sequence[str] = CATEGORIES
) -> Column:
    """Extract the first category in the text, using a case-sensitive, whole-word match."""
    names = "|".join(map(re.escape, categories))
    match = F.regexp_extract(
        text, rf"(?:\A|[^\p{{L}}\p{{N}}_])({names})(?![\p{{L}}\p{{N}}_])", 1
    )
    return F.regexp_replace(match, r"\A\z", OTHER_CATEGORY)


def display_name(category: Column | str) -> Column:
    """Format a category name for reports by replacing underscores with spaces."""
    return F.translate(category, "_", " ")


def needs_retrieval(
    question: Column | str, keywords: Sequence[str] = RETRIEVAL_KEYWORDS
) -> Column:
    """Check whether a question contains a business keyword (case-insensitive substring match)."""
    pattern = "|".join(re.escape(keyword.lower()) for keyword in keywords) or "(?!)"
    return F.coalesce(F.lower(question).rlike(pattern), F.lit(False))
