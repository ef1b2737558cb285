"""Schema-checked reads of the input tables and their registration as views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _describe(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The stored footer schema is compared with the declaration first (a
    metadata-only read), so a drifted file fails loudly, naming the table,
    instead of loading nulls or wrong types.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        stored = spark.read.parquet(path).schema
        if _describe(stored) != _describe(declared):
            raise SchemaMismatch(
                f"table {name!r} at {path} has columns {_describe(stored)}, "
                f"expected {_describe(declared)}")
    return spark.read.schema(declared).parquet(path)


def load_catalog(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Read every table with its schema, register it as a temp view by name,
    and return one row per table: name, stored row count and column count.

    Counts come from one aggregate per table; Parquet answers ``count(*)``
    from footers, so no data pages are read.
    """
    frames = []
    for name in names or list(SCHEMAS):
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(name)
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "n_rows",
                              F.lit(len(df.columns)).cast("int").alias("n_columns")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
