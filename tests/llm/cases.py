"""Synthetic text and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df, read_table_rows

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ren tas vu pol dri sen ob ul ach ner fi gos ty wé zan".split()
_STOP_WORDS = "the of and a to in is it".split()

# Column names that collide with the operators' internal columns or require escaping.
_CONFLICTING_COLUMNS = (
    "content salt digest node tile row doc wrapped kept n_words contaminated removed_spans shard"
    " range_no host payload token_ids a.b x`y"
).split()


def generate_text(seed, n_words):
    """Generate synthetic words mixed with stop words. Different seeds share no long phrases."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_rows():
    """Return rows with null ids and texts, empty and long texts, duplicates and an id conflict."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "One"),
        (5, "Ünï İstanbul ΣΑΣ 盒子 😀\u00a0nbsp\u2028line\x00nul <|endoftext|>  it's"),
        (6, generate_text(6, 30_000)),
        (7, "x" * 70_000),
        (8, generate_text(8, 120)),
        (8, generate_text(8, 120)),
        (9, generate_text(9, 120)),
        (9, generate_text(90, 120)),
        (None, generate_text(10, 120)),
        (None, None),
        (-(2**63), generate_text(11, 120)),
        (2**63 - 1, generate_text(11, 120)),
    ]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a three-partition DataFrame of (id, text) rows, adding columns to test name collisions."""
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows).repartition(3))


def load_sample_documents(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
