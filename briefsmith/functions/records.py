"""Strict parsing and field access for JSON Lines.

Lines are parsed into Spark's variant type. Unlike `from_json`, this distinguishes missing keys
from nulls, preserves each value's JSON type, and keeps an invalid value from affecting other
fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefsmith.functions.barrier import optimizer_barrier

# A JSON number, or a plain decimal in quotes.
_NUMBER = r'\A(?:-?[0-9][0-9.eE+-]*|"[+-]?[0-9]+(?:\.[0-9]+)?")\z'
_STRING_BRACE_OR_REST = r'"(?:[^"\\]++|\\.)*+"|[{}]|[^"{}]++'


def _empty_nested_objects(line: Column) -> Column:
    """Replace every nested object in a JSON line with an empty object."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + (token == "{").cast("int") - (token == "}").cast("int")
        output_token = F.when(F.least(depth, acc["depth"]) < 2, token).otherwise("")
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], output_token).alias("text")
        )

    tokens = F.regexp_extract_all(line, F.lit(_STRING_BRACE_OR_REST), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(tokens, initial_state, consume_token)["text"]


def with_record(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into the `record` column used by the accessors below.

    The record is null unless the line is exactly one JSON object with no duplicate top-level keys.
    """
    # The parser ignores anything after the first value. To detect trailing content, parse the line
    # as `[line, checksum]` and verify that the second element matches the checksum.
    line, checksum = F.col("line"), F.xxhash64("line")

    def parse(text: Column) -> Column:
        json_array = F.concat(
            F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
        )
        return F.try_parse_json(json_array)

    # The parser also rejects duplicate keys in nested objects. Those objects are never read, so
    # retry with them emptied.
    fallback = F.when(
        F.json_object_keys(line).isNotNull(), parse(_empty_nested_objects(line))
    )
    starts_with_brace = F.ltrim(line, F.lit(" \t")).startswith("{")
    parsed_array = optimizer_barrier(
        F.when(starts_with_brace, F.coalesce(parse(line), fallback))
    )
    checksum_matches = F.try_variant_get("_listed", "$[1]", "bigint") == checksum
    return (
        lines_df.withColumn("_listed", parsed_array)
        .withColumn("record", F.when(checksum_matches, F.col("_listed")))
        .drop("_listed")
    )


def members() -> Column:
    """Return the record as a map of top-level keys to variants."""
    return F.try_variant_get("record", "$[0]", "map<string,variant>")


def field(key: str, data_type: str = "string") -> Column:
    """Return a top-level field, or null if it is missing, null or not of `data_type`."""
    value = F.try_variant_get("record", f"$[0].{key}", data_type)
    if data_type not in ("string", "bigint"):
        return value
    # Spark would otherwise coerce objects to strings, and booleans or decimals to integers.
    return F.when(
        F.schema_of_variant(field(key, "variant")) == data_type.upper(), value
    )


def has_key(key: str) -> Column:
    """Check whether the record has a top-level key, even if its value is null."""
    return field(key, "variant").isNotNull()


def number_field(key: str) -> Column:
    """Parse a top-level number or quoted decimal as a double; return null for other values."""
    as_json = F.to_json(field(key, "variant"))
    return F.when(as_json.rlike(_NUMBER), field(key, "double"))


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type (array, boolean, number, object or string), or null if null."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    is_json_name = spark_type.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING")
    return F.when(is_json_name, F.lower(spark_type)).when(
        ~F.is_variant_null(value), "number"
    )
