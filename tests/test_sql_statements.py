"""Check each query that has a reference SQL statement against DuckDB's result for it."""

import inspect

import pytest

from briefsmith.errors import NoInputError
from briefsmith.plans import named_queries
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    create_sql_connection,
    collect_sorted_rows,
)

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
QUERIES_REQUIRING_INPUT = {"build_corpus", "check_sources"}
TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_matches_statement(result_df, name, data_dir):
    expected = create_sql_connection(data_dir).sql(STATEMENTS[name])
    expected_types = [
        TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not any(
        operator in get_physical_plan(result_df) for operator in UNSCALABLE_OPERATORS
    )
    assert_matches_statement(result_df, name, data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_INPUT))
def test_query_raises_when_no_category_loads(spark, empty_dir, name):
    with pytest.raises(NoInputError):
        QUERIES[name](spark, empty_dir)


def test_training_run_report_writes_loss_curves(spark, awkward_dir, tmp_path):
    QUERIES["report_training_runs"](spark, awkward_dir, tmp_path)
    curves_df = spark.read.parquet(str(tmp_path / "curves"))
    result_df = curves_df.select("run_id", "series", "point_no", "step", "value")
    assert_matches_statement(result_df, "loss_series", awkward_dir)
