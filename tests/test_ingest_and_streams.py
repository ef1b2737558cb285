"""Ingestion, incremental merge and streaming upserts."""

import datetime as dt
import os
from wattline.sources.catalog import SchemaMismatch, read_table
from wattline.sources.schemas import SCHEMAS
from wattline.streaming.upsert import (WRITERS_PER_DAY, halfhourly_table, read_segment_energy, segment_energy_batch,
                                       start_upsert, upsert_batch)

T = dt.datetime


def hh_rows():
    # Made-up half-hourly feed rows for the test: a correction, an exact copy,
    # an older version arriving last, and invalid rows.
    d = dt.date(2014, 1, 1)
    return [
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 0, 0), d, 10, 0.2, T(2014, 1, 1, 1, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 0, 0), d, 10, 0.3, T(2014, 1, 3, 0, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 0, 0), d, 10, 0.3, T(2014, 1, 3, 0, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 0, 30), d, 10, float("nan"), T(2014, 1, 1, 2, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 1, 0), d, 10, 0.5, T(2014, 1, 4, 0, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 1, 0), d, 10, 0.4, T(2014, 1, 2, 0, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 1, 10), d, 10, 0.4, T(2014, 1, 2, 0, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 1, 30), d, 0, 0.4, T(2014, 1, 2, 0, 0)),
        ("ACORN-A", "Affluent", "X1", T(2014, 1, 1, 2, 0), d, 10, -1.0, T(2014, 1, 2, 0, 0)),
        ("ACORN-B", "Affluent", "X2", T(2014, 1, 1, 0, 0), dt.date(2014, 1, 2), 5, 0.1, T(2014, 1, 1, 1, 0)),
    ]


def test_energy_follows_a_reading_to_another_segment(spark, scratch):
    # Made up for the test: a correction moves a segment's only reading of the day.
    first = [("ACORN-A", "Affluent", "X1", T(2014, 1, 1), dt.date(2014, 1, 1), 10, 0.2, T(2014, 1, 1, 1))]
    moved = [("ACORN-B", "Affluent", "X1", T(2014, 1, 1), dt.date(2014, 1, 1), 10, 0.5, T(2014, 1, 2, 1))]
    table, energy = halfhourly_table(os.path.join(scratch, "t")), os.path.join(scratch, "e")
    for i, rows in enumerate((first, moved)):
        batch = spark.createDataFrame(rows, SCHEMAS["halfhourly_load"])
        upsert_batch(table, "Conso_moy", "Date")(batch, i)
        segment_energy_batch(spark, table, energy)(batch, i)
    assert [(r.Acorn, r.total_kwh) for r in read_segment_energy(spark, energy).collect()] == [("ACORN-B", 5.0)]


def test_schema_mismatch_names_the_table(spark, scratch):
    path = os.path.join(scratch, "bank_holidays.parquet")
    spark.createDataFrame([(1, "x")], "holiday_date int, Type string").write.parquet(path)
    try:
        read_table(spark, scratch, "bank_holidays")
        raise AssertionError("expected a schema mismatch")
    except SchemaMismatch as e:
        assert "bank_holidays" in str(e)


def test_stream_log_has_few_files(spark, scratch):
    # Made up for the test: 40 areas over 3 days, cut into 6 feed files.
    src = os.path.join(scratch, "feed")
    times = [T(2014, 1, 1 + d, h) for d in range(3) for h in range(24)]
    rows = [("ACORN-A", "Affluent", f"X{a}", t, t.date(), 10, 0.5, t + dt.timedelta(hours=1)) for t in times for a in range(40)]
    spark.createDataFrame(rows, SCHEMAS["halfhourly_load"]).repartition(6).write.parquet(src)
    table = halfhourly_table(os.path.join(scratch, "table"))
    start_upsert(spark, src, SCHEMAS["halfhourly_load"], table, "Conso_moy", "Date", os.path.join(scratch, "ck")).awaitTermination()
    assert len(spark.read.parquet(table.log).inputFiles()) <= 3 * WRITERS_PER_DAY
    assert table.read(spark).count() == len(rows)


def test_segment_energy_takes_files_together(spark, scratch):
    # Made up for the test: a day cut into 4 feed files is totalled once, not once for each file.
    rows = [("ACORN-A", "Affluent", "X1", T(2014, 1, 1, h), dt.date(2014, 1, 1), 10, 0.5, T(2014, 1, 2)) for h in range(24)]
    spark.createDataFrame(rows, SCHEMAS["halfhourly_load"]).repartition(4).write.parquet(os.path.join(scratch, "feed"))
    table, energy = halfhourly_table(os.path.join(scratch, "t")), os.path.join(scratch, "e")
    start_upsert(spark, os.path.join(scratch, "feed"), SCHEMAS["halfhourly_load"], table, "Conso_moy", "Date",
                 os.path.join(scratch, "ck"), extra_batch=segment_energy_batch(spark, table, energy)).awaitTermination()
    assert spark.read.parquet(energy).count() == 1
    assert [r.total_kwh for r in read_segment_energy(spark, energy).collect()] == [120.0]


def test_stream_segment_energy_equals_batch(spark, small, scratch):
    from wattline.plans import streams
    got = streams.stream_segment_energy(spark, small, os.path.join(scratch, "s"))
    want = streams.segment_energy(spark, small)
    cols = want.columns
    a = {(r.Acorn, r.Date): r for r in got.select(*cols).collect()}
    b = {(r.Acorn, r.Date): r for r in want.collect()}
    assert set(a) == set(b)
    for k in b:
        assert a[k].n_readings == b[k].n_readings and a[k].n_areas == b[k].n_areas
        assert (a[k].total_kwh is None and b[k].total_kwh is None) or abs(a[k].total_kwh - b[k].total_kwh) < 1e-6
