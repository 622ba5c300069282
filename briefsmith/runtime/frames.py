"""Helpers for creating, saving and evaluating DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from briefsmith.runtime import filesystem
from briefsmith.runtime.session import run_concurrently


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def constant(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from literal columns, which may be exploded into multiple rows."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return constant(spark, *columns).limit(0)


def save(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write `df` as Parquet, overwriting by default, and return the table read back from `path`."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(str(path))
    saved_df = df.sparkSession.read.schema(df.schema).parquet(filesystem.literal(path))
    return saved_df.select(*map(named, df.columns)) if partition_by else saved_df


def save_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to `root/<name>`, and return the saved tables by name."""

    def save_table(name: str) -> tuple[str, DataFrame]:
        return name, save(tables[name], filesystem.join(root, name))

    return dict(run_concurrently(spark, save_table, tables))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of `df` and discard the results."""
    df.write.format("noop").mode("append").save()
