"""Airport versions by date, and what happens to flights without one."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tarmac.operators.correct import join_airports
from tarmac.operators.versions import find_versions, versions_by_airport
from tarmac.plans import flights as P

from compare import normalise


def test_the_version_valid_on_the_day_stands_in(spark):
    # Airport lines made up for the test: ids 1 and 2, three versions of the first.
    line = lambda seq, airport, first, last: ",".join(
        [seq, airport] + ["x"] * 26 + [first, last] + ["x"] * 3)
    lines = spark.createDataFrame([(i, line(*v)) for i, v in enumerate([
        ("101", "1", "", "2015-01-31"), ("102", "1", "2015-01-31", "2015-02-10"), ("103", "1", "2015-03-01", ""),
        ("201", "2", "soon", "")])], "line_no long, line_text string")
    dim = spark.createDataFrame([("101",), ("102",), ("103",), ("201",)], "seq_id string")
    made = [("2015-01-30", "1", None), ("2015-01-31", "1", "999"), ("2015-02-10", "1", ""),
            ("2015-02-11", "1", None), ("2020-01-01", "1", "101"), ("2020-01-01", "1", None),
            ("2020-01-01", "2", None), ("no date", "1", None), ("2020-01-01", None, None)]
    flights = spark.createDataFrame([(i, *r, "2", "201") for i, r in enumerate(made)],
                                    "n int, FL_DATE string, ORIGIN_AIRPORT_ID string, ORIGIN_AIRPORT_SEQ_ID string, "
                                    "DEST_AIRPORT_ID string, DEST_AIRPORT_SEQ_ID string")
    got = find_versions(flights, dim, versions_by_airport(lines)).orderBy("n").collect()
    assert [(r["ORIGIN_AIRPORT_SEQ_ID"], r["origin_match"]) for r in got] == [
        ("101", "dated"), ("102", "dated"), ("102", "dated"), (None, None), ("101", "named"),
        ("103", "dated"), (None, None), (None, None), (None, None)]
    assert {r["dest_match"] for r in got} == {"named"}


def test_flights_without_a_version_are_set_aside(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    flights = P.parse_flight_lines(spark, small)
    lost = F.col("line_no") % 5 == 0
    given = flights.withColumn("ORIGIN_AIRPORT_SEQ_ID", F.when(~lost, F.col("ORIGIN_AIRPORT_SEQ_ID"))).withColumn(
        "ORIGIN_AIRPORT_ID", F.when(~lost, F.col("ORIGIN_AIRPORT_ID")))
    aside = tempfile.mkdtemp(prefix="tarmac-aside-")
    got = P.correct_by_date(given, read("airport_lines"), read("zone_polygons"), aside)
    want = P.time_correct_flights(spark, small).where(~lost)
    assert normalise(map(tuple, got.drop("origin_match", "dest_match").collect())) == normalise(
        map(tuple, want.collect()))
    assert {(r["side"], r["count"]) for r in spark.read.parquet(aside).groupBy("side").count().collect()} == {
        ("origin", flights.where(lost).count())}


def test_a_flight_without_airport_can_be_dropped_or_kept(spark, small):
    flights = P.parse_flight_lines(spark, small)
    dim = P.airport_zone_dimension(spark, small).where("seq_id <> '" + flights.first()["ORIGIN_AIRPORT_SEQ_ID"] + "'")
    kept, dropped = (join_airports(flights, dim, how) for how in ("null", "drop"))
    assert kept.count() == flights.count()
    assert 0 < dropped.count() == kept.where("DEP_AIRPORT_TZ is not null and ARR_AIRPORT_TZ is not null").count() \
        < flights.count()
