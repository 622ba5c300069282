"""Check each phrase of the generated text against the template and phrase tables."""

from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import pytest

from briefsmith.errors import CatalogError
from briefsmith.operators import reviews, synthesis
from briefsmith.sources.catalog import Catalog, Phrase, Template, load_catalog
from briefsmith.sources.tables import load
from tests.helpers import (
    assert_uniform,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def assert_pairwise_uniform(catalog, samples):
    """Assert that option combinations are uniformly distributed for every pair of slots."""
    outcomes = defaultdict(list)
    for task, review, choices in samples:
        for pair in combinations(choices, 2):
            first_options, second_options = (
                catalog.options(task, slot, review["rating_int"]) for slot in pair
            )
            outcomes[tuple(first_options), tuple(second_options)].append(
                (choices[pair[0]], choices[pair[1]])
            )
    for (first_options, second_options), pairs in outcomes.items():
        assert_uniform(pairs, len(first_options) * len(second_options))


def test_synthesis_is_order_independent_without_shuffles_or_python_udfs(
    spark, sample_dir
):
    reviews_df = load(spark, sample_dir, "reviews")
    corpus_df = synthesis.build_corpus_rows(reviews_df, load_catalog(spark, sample_dir))
    assert "Exchange" not in get_physical_plan(
        corpus_df
    ) and "Python" not in get_physical_plan(corpus_df)
    catalog_dfs = [
        load(spark, sample_dir, name).repartition(3)
        for name in ("templates", "phrases")
    ]
    repartitioned_corpus_df = synthesis.build_corpus_rows(
        reviews_df.repartition(7), Catalog.from_tables(*catalog_dfs)
    )
    assert collect_sorted_rows(corpus_df) == collect_sorted_rows(
        repartitioned_corpus_df
    )


def test_built_in_catalog_fills_all_placeholders(spark):
    catalog = Catalog.built_in()
    rows = [
        {"review_id": n, "category": "Toys", "rating": n % 6, "text": "ok"}
        for n in range(200)
    ]
    tasks = [*catalog.task_types(), "anything else"]
    inputs_df = synthesis.with_template_inputs(
        reviews.label(make_df(spark, "reviews", rows))
    )
    responses_df = synthesis.with_response(
        synthesis.explode_task_types(inputs_df, tasks), catalog, tasks
    )
    responses = collect_sorted_rows(responses_df, "response")
    assert len(responses) == 1200
    assert all("{" not in text and "Toys" in text for (text,) in responses)


def test_incomplete_catalog_is_rejected_before_reading_rows(spark):
    reviews_df = make_df(
        spark, "reviews", [{"review_id": 1, "category": "Toys", "text": "{x}"}]
    )
    slots = {"layout": [Phrase("{x} {unknown}")], "x": [Phrase("{snippet}!")]}
    valid_catalog = Catalog(
        [Template("t", "[Context]")], {"t": slots}, {"training": "P"}
    )
    assert (
        synthesis.build_corpus_rows(reviews_df, valid_catalog)
        .first()
        .example.endswith("\n{x}! {unknown}")
    )
    invalid_overrides = [
        {"templates": []},
        {"personas": {}},
        {"phrases": {}},
        {"phrases": {"t": slots | {"x": [Phrase("low", "<3")]}}},
    ]
    for override in invalid_overrides:
        with pytest.raises(CatalogError):
            synthesis.build_corpus_rows(reviews_df, replace(valid_catalog, **override))
    with pytest.raises(CatalogError):
        Phrase("text", "three")
