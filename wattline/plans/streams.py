"""Streaming jobs run to completion over the feed files present now
(``availableNow``); on a live feed the same queries run continuously."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.catalog import table_path
from ..sources.schemas import SCHEMAS
from ..streaming.upsert import (daily_table, halfhourly_table, read_segment_energy, segment_energy_batch,
                                start_upsert)


def stream_halfhourly_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the half-hourly feed into a keyed (area, DateTime) table."""
    out = out or run_folder(spark, "stream_halfhourly_upsert")
    table = halfhourly_table(os.path.join(out, "table"))
    q = start_upsert(spark, table_path(root, "halfhourly_load"), SCHEMAS["halfhourly_load"], table,
                     "Conso_moy", "Date", os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return table.read(spark)


def stream_daily_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the daily feed into a keyed (area, Date) table."""
    out = out or run_folder(spark, "stream_daily_upsert")
    table = daily_table(os.path.join(out, "table"))
    q = start_upsert(spark, table_path(root, "daily_load"), SCHEMAS["daily_load"], table, "Conso_kWh", "Date",
                     os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return table.read(spark)


def stream_segment_energy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain household energy per segment and day from the half-hourly
    stream; late rows and corrections revise the totals of their day."""
    out = out or run_folder(spark, "stream_segment_energy")
    table = halfhourly_table(os.path.join(out, "table"))
    energy_log = os.path.join(out, "energy")
    q = start_upsert(spark, table_path(root, "halfhourly_load"), SCHEMAS["halfhourly_load"], table, "Conso_moy",
                     "Date", os.path.join(out, "checkpoint"),
                     extra_batch=segment_energy_batch(spark, table, energy_log))
    q.awaitTermination()
    return read_segment_energy(spark, energy_log)


def segment_energy(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the streaming segment totals: household energy per
    segment and day over the latest half-hourly versions."""
    from ..plans.inputs import halfhourly_series
    from ..streaming.upsert import segment_totals
    return segment_totals(halfhourly_series(spark, root, ["Acorn", "Date", "nb_clients", "Conso_moy"]))
