"""Streaming upserts of the load feeds into keyed tables.

The feed is read as a file stream in arrival order.  Each micro-batch keeps
the latest version of every key it holds (and segment) and appends those rows to the
table's log, partitioned by day; the table is the latest version per key over
the log.  A micro-batch takes as many files as fit its size, and its rows are
dealt to tasks by day, so that the log gets few files however the feed is cut.
Resolution keeps the greatest arrival time, so an older version
arriving late changes nothing, a correction replaces the earlier value, and a
micro-batch replayed after a restart (Spark re-runs the last uncommitted
batch from the checkpoint) only appends copies that resolution collapses:
nothing is lost and nothing is applied twice.  ``compact`` writes the
resolved table to a new snapshot folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.numeric import nan_to_null
from ..operators.versions import latest_of_many, latest_versions, text_columns


# Size of the feed files read in one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 512_000_000
# Tasks that write one day of a micro-batch.
WRITERS_PER_DAY = 4


@dataclass
class KeyedTable:
    """A keyed table kept as an append-only log of resolved versions."""
    path: str
    keys: list[str]
    columns: list[str]
    version: str = "received_at"

    @property
    def log(self) -> str:
        return os.path.join(self.path, "log")

    def read(self, spark: SparkSession, days: list | None = None) -> DataFrame:
        """The current table: the latest version of each key over the log.
        With ``days`` only the log's partitions of those dates are read."""
        log = spark.read.parquet(self.log).select(*self.columns)
        if days is not None:
            log = log.where(F.col("Date").isin(days))
        return latest_of_many(log, self.keys, self.version)

    def append(self, batch: DataFrame, partition_col: str) -> None:
        batch.write.mode("append").partitionBy(partition_col).parquet(self.log)

    def compact(self, spark: SparkSession, out: str) -> DataFrame:
        """Write the resolved table to a new snapshot folder and return it."""
        self.read(spark).write.parquet(out)
        return spark.read.parquet(out)


def stream_path(path: str) -> str:
    """A file stream needs a directory or a glob; a single local file becomes
    a glob that matches only itself."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def feed_stream(spark: SparkSession, source: str, schema: StructType, max_bytes: int = BATCH_BYTES) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .parquet(stream_path(source)))


def upsert_batch(table: KeyedTable, value: str, partition_col: str):
    """The foreachBatch function: resolve the batch, append to the log."""
    series, time = table.keys

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(series).isNotNull() & F.col(time).isNotNull())
        rows = rows.withColumn(value, nan_to_null(value)).select(*table.columns)
        # Both follow from the key, so one shuffle serves the resolution and the writing by day.
        place = {"_day": F.to_date(time), "_writer": F.pmod(F.hash(series), F.lit(WRITERS_PER_DAY))}
        rows = rows.withColumns(place).repartition(*place)
        # Texts are part of the key here, which spares a sort: a reading whose segment changes within
        # the batch has a row for each in the log, and reading the table resolves them.
        keys = [*table.keys, *place, *text_columns(rows, table.keys)]
        table.append(latest_versions(rows, keys, table.version).drop(*place), partition_col)
    return run


def start_upsert(spark: SparkSession, source: str, schema: StructType, table: KeyedTable, value: str,
                 partition_col: str, checkpoint: str, available_now: bool = True,
                 extra_batch=None) -> StreamingQuery:
    """Start the stream that upserts ``source`` into ``table``.

    ``extra_batch(batch_df, batch_id)`` runs after the upsert of each batch,
    for tables derived from the keyed one.
    """
    apply = upsert_batch(table, value, partition_col)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply(batch, batch_id)
        if extra_batch is not None:
            extra_batch(batch, batch_id)

    w = feed_stream(spark, source, schema).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


HALFHOURLY_COLUMNS = ["area", "DateTime", "Acorn", "Date", "nb_clients", "Conso_moy", "received_at"]
DAILY_COLUMNS = ["area", "Date", "Acorn", "nb_clients", "nb_pts", "Conso_kWh", "received_at"]


def halfhourly_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["area", "DateTime"], HALFHOURLY_COLUMNS)


def daily_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["area", "Date"], DAILY_COLUMNS)


def segment_energy_batch(spark: SparkSession, table: KeyedTable, energy_log: str):
    """Recompute the (Acorn, Date) totals touched by a batch from the keyed
    table and append them to the energy log, tagged with the batch id.

    Only the log partitions of the touched days are read back, so the work per
    batch follows the batch, not the table.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        touched = batch.where(F.col("area").isNotNull() & F.col("DateTime").isNotNull()).select("Date").distinct()
        days = [r["Date"] for r in touched.collect()]
        if not days:
            return
        totals = segment_totals(table.read(spark, days)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        totals.write.mode("append").parquet(energy_log)
    return run


def segment_totals(latest: DataFrame) -> DataFrame:
    """Household energy per segment and day over latest half-hourly versions."""
    v = F.col("Conso_moy")
    e = F.when(v.isNotNull() & ~F.isnan(v), v * F.col("nb_clients"))
    return latest.groupBy("Acorn", "Date").agg(
        F.sum(e).alias("total_kwh"), F.count(e).alias("n_readings"), F.count_distinct("area").alias("n_areas"))


def read_segment_energy(spark: SparkSession, energy_log: str) -> DataFrame:
    """The latest recomputation of each day over the energy log.

    A batch recomputes all segments of a day, so older rows of that day no
    longer hold, also those of a segment that has lost its last reading.
    """
    log = spark.read.parquet(energy_log)
    newest = log.groupBy("Date").agg(F.max("batch_id").alias("batch_id"))
    # A batch replayed after a restart has written its rows twice.
    return log.join(newest, ["Date", "batch_id"], "left_semi").dropDuplicates(["Acorn", "Date"]).drop("batch_id")
