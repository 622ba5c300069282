"""Tests report queries on small synthetic tables against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from briefsmith.plans import named_queries
from tests import awkward
from tests.awkward import NAN
from tests.helpers import NOON, make_df, collect_sorted_rows

JANUARY, FEBRUARY, APRIL = (datetime(2024, month, 9) for month in (1, 2, 4))

TABLES = {
    "reviews": [
        (1, "A", "P", "U1", JANUARY, 1.0, None, None, " Poor PRICE "),
        (2, "A", "P", "U1", JANUARY, 5.0, None, None, "price"),
        (3, "A", "P", None, FEBRUARY, 2.5, None, None, "price!"),
        (4, "A", "Q", "U2", APRIL, NAN, 4.0, None, "excellent price"),
        (5, "A", "Q", "U3", APRIL, 1.0, None, None, None),
        (6, "B", None, "U3", None, None, 0.0, None, "delivery"),
    ],
    "review_lines": [
        (1, "A", '{"n": 1, "s": null}'),
        (2, "A", '{"n": "1"}'),
        (3, "B", '{"s": []}'),
        (4, "C", "{cut"),
    ],
    "examples": [
        (
            1,
            "train",
            "### Instruction:\nSay Pet_Supplies threat### Response: 5-star positive",
        ),
        (2, "train", "### Instruction:\nSay more x_Books### Response:"),
        (3, "train", None),
        (4, "train", "Say Books"),
        (5, "val", "Books"),
    ],
    "corpus_lines": [
        (10, "train.jsonl", "part-0", " "),
        (20, "train.jsonl", "part-0", '{"text": ""}'),
        (30, "train.jsonl", "part-0", "{cut"),
        (40, "train.jsonl", "part-0", '{"text": null}'),
        (50, "train.jsonl", "_SUCCESS", ""),
        (60, "val.jsonl", "PART-0", '{"text": "a"}'),
    ],
    "trainer_log": [
        (1, 7, NOON, 5, None, 3.0),
        (2, 7, NOON, 10, 2.0),
        (3, 7, NOON, 20, NAN),
        (4, 7, NOON, 20, 9.0, 2.5),
        (4, 7, NOON, 20, 9.0, 2.5),
        (5, 7, NOON, 10, None, 2.75),
    ],
    "model_outputs": [
        (1, 1, "tuned", NOON, "ERROR: first try"),
        (
            2,
            1,
            "tuned",
            NOON,
            "x### Response: ## strengths weaknesses opportunities THREATS\n",
        ),
        (3, 2, "tuned", NOON, "### Response: "),
        (4, 1, "base", NOON, None),
    ],
    "passages": [
        (1, "a", 0, "c", [0.0]),
        (2, "a", 1, "c", [2.0]),
        (3, "b", 0, "c", [2.0]),
        (4, "b", 1, "c", [2.0]),
        (5, "c", 0, "c", [50.0]),
    ],
    "questions": [
        (1, NOON, "A SWOT of Walmart", [1.0]),
        (1, NOON, "A SWOT of Walmart", [1.0]),
        (2, NOON, " swot swot", [5.0]),
        (3, NOON, "primer", None),
    ],
}

EXPECTED_PRICING_ROWS = [
    ("negative", 1, 10.0, 10, 10, 1.0),
    ("neutral", 1, 6.0, 6, 6, 2.5),
    ("positive", 2, 10.0, 5, 15, 4.5),
    (None, 4, 9.0, 5, 15, 3.125),
]


@pytest.fixture
def run(spark, sample_dir, data_root, tmp_path):
    """Return a function that runs a named query on the given tables."""

    def run_query(name, tables):
        return named_queries()[name](
            spark, awkward.write(tmp_path, tables, data_root / sample_dir)
        )

    return run_query


def test_corpus_task_mix_matches_template_with_longest_prefix(spark, tmp_path):
    templates = [
        ("short", True, "Say [Context]"),
        ("long", False, "Say more [Category]"),
    ]
    for name, rows in {"templates": templates, "examples": TABLES["examples"]}.items():
        make_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(named_queries()["corpus_task_mix"](spark, tmp_path)) == [
        ("train", "long", 1, 0.25, 46.0),
        ("train", "short", 1, 0.25, 69.0),
        ("train", "unknown", 2, 0.5, 4.5),
        ("val", "unknown", 1, 1.0, 5.0),
    ]


def test_example_features_recognizes_all_sentiment_stems_and_categories(run):
    positive_stems = "strength opportunit positive excellent 5-star".split()
    negative_stems = "threat weakness negative poor 1-star 2-star".split()
    categories = (
        "Books Electronics Home_and_Kitchen Pet_Supplies Grocery_and_Gourmet_Food"
        " Sports_and_Outdoors Toys_and_Games Beauty_and_Personal_Care Clothing_Shoes_and_Jewelry"
    ).split()
    rows = [
        (n, "train", text)
        for n, text in enumerate(positive_stems + negative_stems + categories)
    ]
    result_df = run("example_features", {"examples": rows})
    features = collect_sorted_rows(result_df, "example_id", "sentiment", "category")
    assert [row[1:] for row in features] == [
        *[("Positive", "Other")] * 5,
        *[("Negative", "Other")] * 6,
        *(("Neutral", name) for name in categories),
    ]


def test_cap_per_category_enforces_10k_review_limit(run):
    reviews = [
        {"review_id": n, "category": "AB"[n < 0], "text": ""} for n in range(-1, 10_003)
    ]
    capped_df = run("cap_per_category", {"reviews": reviews})
    assert collect_sorted_rows(capped_df, "review_id") == [
        (n,) for n in range(-1, 10_000)
    ]


def test_build_corpus_enforces_50k_line_limit(run):
    lines = [
        (n, "A", json.dumps({"text": f"{n:05}", "rating": 5})) for n in range(50_002)
    ]
    corpus_df = run("build_corpus", {"review_lines": lines})
    assert collect_sorted_rows(
        corpus_df.selectExpr("count(*) AS n", "max(review_text) AS m")
    ) == [(50_000, "49999")]


def test_prepare_training_set_enforces_70k_example_limit(run):
    lines = [(n, "train.jsonl", "part-0", "{}" if n else "{cut") for n in range(70_005)]
    prepared_df = run("prepare_training_set", {"corpus_lines": lines})
    agg_exprs = (
        "count(*) AS n",
        "max(line_id) AS last",
        "count_if(subset = 'eval') AS held",
    )
    assert collect_sorted_rows(prepared_df.selectExpr(*agg_exprs)) == [
        (70_000, 70_000, 7000)
    ]
