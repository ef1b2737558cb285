"""Readers and writers for text and Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.parsing import parse_decimal_comma


def read_csv(spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8",
             sep: str = ",") -> DataFrame:
    """A header CSV with a declared schema (UTF-8 or, say, ISO-8859-1)."""
    return spark.read.schema(schema).option("header", True).option("encoding", encoding).option("sep", sep).csv(path)


def read_locale_csv(spark: SparkSession, path: str, columns: list[str], numeric: list[str],
                    sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """A CSV written with a decimal comma: every column is read as text and
    the numeric ones are parsed (null when not a number)."""
    schema = StructType.fromDDL(", ".join(f"`{c}` string" for c in columns))
    df = read_csv(spark, path, schema, encoding, sep)
    return df.withColumns({c: parse_decimal_comma(F.col(c)) for c in numeric})


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
