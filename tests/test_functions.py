import pytest
from pyspark.sql import functions as F

from briefsmith.functions import draws, labels, prompts, records, text
from tests.awkward import NAN, TEXTS
from tests.helpers import (
    assert_split_shares,
    assert_uniform,
    evaluate,
    make_df,
    collect_sorted_rows,
)

INPUT_COLUMN = "x"


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_clean_text_trims_only_spaces_and_lowercases_unicode(spark):
    cases = {
        "  Great PRICE  ": "great price",
        "\tA\n": "\ta\n",
        "   ": "",
        "\xa0É ": "\xa0é",
    }
    assert_expression_results(
        spark,
        text.clean_text(INPUT_COLUMN),
        cases | {"İ": "i̇", "ΟΔΟΣ": "οδος", None: None},
    )


def test_strip_matches_python_str_strip(spark):
    padded = [
        f"{chr(codepoint)}a b{chr(codepoint)}" for codepoint in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate(spark, text.strip(INPUT_COLUMN), padded) == [
        value.strip() for value in padded
    ]


def test_snippet_is_single_line_and_truncates_with_ellipsis(spark):
    cases = {"a" * 40: "a" * 40, "😀" * 41: "😀" * 40 + "...", " a\nb\rc ": "a b\rc"}
    assert_expression_results(
        spark,
        text.snippet(INPUT_COLUMN),
        cases | {"\n" * 50 + "a" * 40 + " " * 50: "a" * 40},
    )


def test_chunks_are_fixed_size_and_reconstruct_the_text(spark):
    values = ["", "a" * 300, "a" * 301, "😀a\n" * 200, *filter(None, TEXTS)]
    for value, chunks in zip(
        values, evaluate(spark, text.pieces(INPUT_COLUMN), values)
    ):
        assert "".join(chunks) == value and all(chunks)
        assert all(len(chunk) == 300 for chunk in chunks[:-1])
        assert len(chunks) == -(-len(value) // 300)


@pytest.mark.parametrize("needle", ["aa", "a.", "é", "\\"])
def test_occurrences_are_literal_and_do_not_overlap(spark, needle):
    values = ["", "aaa", "aaaa", "a.ab", "éé\\", "a"]
    assert evaluate(spark, text.count_occurrences(INPUT_COLUMN, needle), values) == [
        v.count(needle) for v in values
    ]


def test_topic_uses_first_rule_with_a_substring_match(spark):
    cases = {"delivery price": "Pricing", "overpriced": "Pricing", "pricing": "Quality"}
    assert_expression_results(
        spark,
        labels.topic(INPUT_COLUMN),
        cases | {"\tdelivery": "Logistics", "": "Quality"},
    )
    assert_expression_results(
        spark,
        labels.topic(INPUT_COLUMN, [("fit", "Size")], "Rest"),
        {"misfit": "Size", "price": "Rest"},
    )


def test_rating_sentiment_and_integer_rating(spark):
    expected = [
        (4.0, None, "positive", 4),
        (3.9, None, "neutral", 3),
        (2.5, None, "neutral", 2),
        (2.0, 5.0, "negative", 2),
        (0.0, None, "negative", 3),
        (0.0, 5.0, "negative", 5),
        (None, None, "neutral", 3),
        (None, 0.0, "negative", 0),
        (NAN, 5.0, "positive", 5),
        (NAN, NAN, "neutral", 3),
        (1e30, None, "positive", 2**31 - 1),
    ]
    ratings_df = make_df(spark, "rating double, overall double", expected)
    actual = ratings_df.select(
        labels.rating_sentiment(labels.score()), labels.integer_rating()
    ).collect()
    assert list(map(tuple, actual)) == [row[2:] for row in expected]


def test_keyword_sentiment_counts_each_stem_independently(spark):
    cases = {
        "strengths, opportunities, threats": "Positive",
        "poor, 1-star": "Negative",
        "excellent but poor": "Neutral",
        "positivexcellent but poor": "Positive",
        "": "Neutral",
    }
    assert_expression_results(
        spark, labels.keyword_sentiment(labels.stem_balance(INPUT_COLUMN)), cases
    )


def test_category_is_the_leftmost_whole_word_match(spark):
    cases = {
        "Electronics and Books": "Electronics",
        "e-Books": "Books",
        "Bookshop Books": "Books",
    }
    non_matches = ["books", "x_Books", "éBooks", "Books2", "𝐀Books", "Books𝐀", ""]
    assert_expression_results(
        spark,
        labels.extract_category(INPUT_COLUMN),
        cases | dict.fromkeys(non_matches, "Other"),
    )


def test_routing_matches_substrings_case_insensitively(spark):
    cases = {
        "A PRIMER": True,
        "E-Commerce": True,
        "opportunities": False,
        "one trend": False,
    }
    assert_expression_results(
        spark, labels.needs_retrieval(INPUT_COLUMN), cases | {None: False}
    )
    assert_expression_results(
        spark, labels.needs_retrieval(INPUT_COLUMN, []), {"swot": False}
    )


def test_reply_follows_last_response_header_and_lead_precedes_first(spark):
    two_header_text = "a### Response:b### Response: c\xa0"
    assert_expression_results(
        spark,
        prompts.reply(INPUT_COLUMN),
        {two_header_text: "c", " abc ": "abc", "### Response:": "", None: None},
    )
    assert_expression_results(
        spark, prompts.lead(INPUT_COLUMN), {two_header_text: "a", "abc": "abc"}
    )


def test_instruction_placeholders_are_replaced_in_order(spark):
    instruction_col = prompts.fill_instruction(
        F.lit("[Category]: [Context]"), INPUT_COLUMN, F.lit("$1")
    )
    assert_expression_results(
        spark, instruction_col, {"[Category] [Context] \\": "$1: $1 [Context] \\"}
    )


def test_only_a_single_valid_json_object_parses_as_a_record(spark):
    # These lines are intentionally malformed.
    invalid_lines = [
        "",
        "[{}]",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "{}\xa0",
    ]
    valid_lines = ["{}", ' \t{"a": null} ', '{"a": "}]"}']
    parsed_df = records.with_record(
        make_df(spark, "line string", [(line,) for line in invalid_lines + valid_lines])
    )
    assert collect_sorted_rows(
        parsed_df.filter("record IS NOT NULL"), "line"
    ) == sorted((line,) for line in valid_lines)


def test_number_field_parses_only_numbers_and_numeric_strings(spark):
    cases = {"4": 4.0, "4.50": 4.5, "5e-1": 0.5, '"4.5"': 4.5, '"-1"': -1.0}
    cases |= dict.fromkeys(['"five"', '""', '"NaN"', '"4d"', "true", "null", "[4]"])
    lines_df = make_df(
        spark, "x string, line string", [(x, f'{{"n": {x}}}') for x in cases]
    )
    assert (
        dict(
            records.with_record(lines_df)
            .select(INPUT_COLUMN, records.number_field("n"))
            .collect()
        )
        == cases
    )


def test_random_indices_are_uniform_independent_and_seeded(spark):
    first, second = (
        draws.random_index(3, name, ["id"]) for name in ("first", "second")
    )
    reseeded = draws.random_index(3, "first", ["id"], seed=1)
    rows = (
        spark.range(20_000)
        .select(first, second, reseeded, draws.assign_split(["id"]))
        .collect()
    )
    assert_uniform([row[:3] for row in rows], 27)
    assert_split_shares([row[3] for row in rows if row[0] == 0])


def test_split_weights_are_relative(spark):
    splits_df = spark.range(3000).select(
        draws.assign_split(["id"], {"a": 2, "never": 0, "b": 2})
    )
    assert_uniform([name for (name,) in splits_df.collect()], 2)
    with pytest.raises(ValueError):
        draws.assign_split(["id"], {"a": 2, "b": -1})
