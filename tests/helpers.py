"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from briefsmith.sources.tables import SCHEMAS

NOON = datetime(2024, 6, 1, 12)


def make_arrow_table(schema, rows):
    """Build a table from tuples or dicts, with missing columns null. `schema` is DDL or a table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return in_order(map(tuple, df.select(*columns or "*").collect()))


def in_order(rows):
    def sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression over column `x` for each value, returning results in input order."""
    indexed_df = make_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return [value for _, value in sorted(indexed_df.select("n", expression).collect())]


def assert_same_rows(actual, expected):
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def create_sql_connection(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def write_files(root, lines_by_path):
    """Write files from a mapping of relative paths to lists of lines."""
    for name, lines in lines_by_path.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def read_part_lines(folder):
    """Read the lines of a directory's part files in filename order."""
    content = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def assert_split_shares(splits):
    counts, n = Counter(splits), len(splits)
    assert set(counts) <= {"train", "val", "test"}
    for name, fraction in {"train": 0.8, "val": 0.1, "test": 0.1}.items():
        assert abs(counts[name] - fraction * n) <= 2 * math.sqrt(n) + 2


def assert_uniform(samples, n_options):
    counts = Counter(samples)
    n = len(samples)
    probability = 1 / n_options
    assert len(counts) <= n_options
    for count in [*counts.values(), *[0] * (n_options - len(counts))]:
        assert (
            abs(count - n * probability)
            <= 5 * math.sqrt(n * probability * (1 - probability)) + 2
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
