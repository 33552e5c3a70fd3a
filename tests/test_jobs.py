"""Jobs that write: outputs read back equal the queries, and reruns are idempotent."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tarmac.plans import events, flights, ingest, reports
from tarmac.functions.text import utc_text

from compare import normalise


def rows(df, columns=None):
    columns = columns or df.columns
    return normalise([tuple(r) for r in df.select(*columns).collect()])


def scratch():
    return tempfile.mkdtemp(prefix="tarmac-job-")


def test_flight_and_event_text(spark, small):
    out = scratch()
    events.run_flight_events(spark, small, os.path.join(out, "f"), os.path.join(out, "e"))
    f_lines = [r[0] for r in spark.read.text(os.path.join(out, "f")).collect()]
    e_lines = [r[0] for r in spark.read.text(os.path.join(out, "e")).collect()]
    assert len(f_lines) == flights.time_correct_flights(spark, small).count()
    assert len(e_lines) == events.flight_events(spark, small).count()
    assert all(len(line.split(",")) == 33 for line in f_lines)
    assert all(len(line.split(",")) == 35 for line in e_lines)
    assert all(line.split(",")[33] in ("departed", "arrived") for line in e_lines)


def test_times_do_not_depend_on_the_session_zone(spark, small):
    latency = rows(ingest.delivery_latency(spark, small))
    moments = spark.sql("select timestamp_micros(1446359400000000 + id * 1800000000) t from range(8)")
    text = [r[0] for r in moments.select(utc_text("t")).collect()]
    assert text[0] == "2015-11-01 06:30:00"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in moments.select(utc_text("t")).collect()] == text
        assert rows(ingest.delivery_latency(spark, small)) == latency
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_report_passes_over_a_comma_that_hides_a_lost_distance(spark, small):
    folder = tempfile.mkdtemp(prefix="tarmac-comma-")
    for name in ("airport_lines", "zone_polygons"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{small}/flight_lines.parquet")
    one = F.col("line_no") == 7
    # Damaged for the test: line 7 of each archive gets a comma in its flight number and loses its distance.
    damaged = F.regexp_replace(F.regexp_replace("line_text", '^(([^,]*,){4}"[0-9]+)', "$1,F"), r",[0-9.]+,(\s*)$", ",,$1")
    lines.withColumn("line_text", F.when(one, damaged).otherwise(F.col("line_text"))).write.parquet(
        f"{folder}/flight_lines.parquet")
    got = reports.carrier_month_delays(spark, folder).agg(F.sum("flights")).first()[0]
    assert got == flights.parse_flight_lines(spark, small).where(~one).count()
