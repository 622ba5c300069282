"""Shared column expressions and helpers for adding result columns to an input DataFrame."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.runtime.frames import named


def utf8(name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def long_id(name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to bigint."""
    return F.col(name).cast("bigint").alias(name)


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def other_columns(df: DataFrame, exclude: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `exclude`, ignoring case."""
    excluded_names = {name.lower() for name in exclude}
    return [named(name) for name in df.columns if name.lower() not in excluded_names]


def nest_columns(docs: DataFrame, *top_level_cols: str) -> DataFrame:
    """Nest all columns except `text` in a struct, so operator output cannot overwrite them."""
    return docs.select(
        *top_level_cols,
        "text",
        F.struct(*other_columns(docs, ["text"])).alias("wrapped")
    )


def unnest_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Reverse `nest_columns`, restoring the columns and column order of `like`."""
    return df.select("wrapped.*", "text").select(*other_columns(like, []))
