"""Worked cases for the column functions, the zone join and the time correction, on small rows
built here, plus a differential check of the midnight rule against pytz."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.functions.periods import following_month, period_from_name
from tarmac.functions.text import clean_line, clean_line_one_comma, csv_line, split_csv
from tarmac.functions.time import local_to_utc, midnight_offset_seconds, wall_clock_to_utc
from tarmac.operators.correct import correct_flights
from tarmac.operators.parse import drop_reasons, parse_flights
from tarmac.operators.zones import zone_of_points
from tarmac.schema import FLIGHT_FIELDS


def utc(spark_ts):
    return None if spark_ts is None else spark_ts.strftime("%Y-%m-%d %H:%M")


@pytest.mark.parametrize("line, expected, shell", [
    ('"a","b",1,\r', "a,b,1", 'a,b,1,\r'),
    ("a,b,,,", "a,b", "a,b,,"),
    ('a,"",', "a,", "a,"),
    ('"x, y",1,', "x, y,1", "x, y,1"),
    ("a,b,   \t ", "a,b", "a,b,   \t "),
    ("a,b, 　", "a,b", "a,b, 　"),
    ("", "", ""),
])
def test_line_cleaning(spark, line, expected, shell):
    row = spark.createDataFrame([(line,)], "v string").select(
        clean_line("v").alias("c"), clean_line_one_comma("v").alias("s")).first()
    assert row["c"] == expected
    assert row["s"] == shell


def test_csv_split_honours_quotes(spark):
    row = spark.createDataFrame([('1,"x, y",,"z",',)], "v string").select(
        split_csv("v").alias("f")).first()
    assert row["f"] == ["1", "x, y", "", "z", ""]


def test_csv_line_keeps_empty_fields(spark):
    row = spark.createDataFrame([("a", None, "c")], "a string, b string, c string").select(
        csv_line(F.col("a"), F.col("b"), F.col("c")).alias("l")).first()
    assert row["l"] == "a,,c"


CLOCK_CASES = [
    ("2015-03-08", "1200", "America/New_York", "2015-03-08 17:00", "2015-03-08 16:00"),
    ("2015-11-01", "1200", "America/New_York", "2015-11-01 16:00", "2015-11-01 17:00"),
    ("2015-11-01", "1200", "America/Havana", "2015-11-01 17:00", "2015-11-01 17:00"),
    ("2015-10-18", "1200", "America/Sao_Paulo", "2015-10-18 15:00", "2015-10-18 14:00"),
    ("2015-07-01", "0600", "Asia/Kolkata", "2015-07-01 00:30", "2015-07-01 00:30"),
    ("2015-01-01", "0099", "UTC", "2015-01-01 01:39", "2015-01-01 01:39"),
    ("2015-01-01", "630", "UTC", "2015-01-03 15:00", "2015-01-03 15:00"),
    ("2015-01-31", "2400", "America/New_York", "2015-02-01 05:00", "2015-02-01 05:00"),
    ("2015-01-05", None, "America/New_York", None, None),
]


@pytest.mark.parametrize("date, clock, zone, midnight_rule, wall_rule", CLOCK_CASES)
def test_clock_conversion(spark, date, clock, zone, midnight_rule, wall_rule):
    df = spark.createDataFrame([(date, clock, zone)], "d string, c string, z string")
    d = F.to_date("d")
    row = df.select(local_to_utc(d, "c", "z").alias("m"),
                    wall_clock_to_utc(d, "c", "z").alias("w")).first()
    assert utc(row["m"]) == midnight_rule
    assert utc(row["w"]) == wall_rule


def test_midnight_rule_matches_pytz(spark):
    import pytz
    zones = ["America/New_York", "America/Havana", "America/Sao_Paulo", "Europe/London",
             "Australia/Lord_Howe", "Asia/Kolkata", "America/St_Johns", "Pacific/Apia",
             "America/Santiago", "Asia/Tehran"]
    rng = random.Random(3)
    days = [dt.date(1995, 1, 1) + dt.timedelta(days=i) for i in range(0, 9500, 3)]
    rows = [(d.isoformat(), z) for z in zones for d in days]
    rows += [(d.isoformat(), z) for z in zones
             for d in rng.sample([dt.date(2015, 1, 1) + dt.timedelta(days=i)
                                  for i in range(365)], 60)]
    df = spark.createDataFrame(rows, "d string, z string")
    got = {(r["d"], r["z"]): r["off"] for r in df.select(
        "d", "z", midnight_offset_seconds(F.to_date("d"), "z").alias("off")).collect()}
    for (d, z), off in got.items():
        tz = pytz.timezone(z)
        local = tz.localize(dt.datetime.fromisoformat(d), is_dst=False)
        assert off == local.utcoffset().total_seconds(), (d, z)


def _flight(date, o_seq, d_seq, clocks):
    values = {f: None for f in FLIGHT_FIELDS}
    values.update(FL_DATE=date, UNIQUE_CARRIER="ZZ", FL_NUM="1", ORIGIN_AIRPORT_SEQ_ID=o_seq,
                  DEST_AIRPORT_SEQ_ID=d_seq, ORIGIN=o_seq, DEST=d_seq, DEP_DELAY="0.00",
                  ARR_DELAY="0.00", TAXI_OUT="5.00", CANCELLED="0.00", DIVERTED="0.00")
    for name, value in zip(["CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF", "WHEELS_ON",
                            "CRS_ARR_TIME", "ARR_TIME"], clocks):
        values[name] = value
    return tuple(values[f] for f in FLIGHT_FIELDS)


ZONES = {"NY": "America/New_York", "LA": "America/Los_Angeles", "GU": "Pacific/Guam",
         "HN": "Pacific/Honolulu"}

# (date, origin, destination, six clocks, expected UTC of the six, departed?, arrived?)
FLIGHT_CASES = [
    ("2015-01-05", "NY", "LA", ["0800", "0805", "0820", "1110", "1115", "1120"],
     ["01-05 13:00", "01-05 13:05", "01-05 13:20", "01-05 19:10", "01-05 19:15", "01-05 19:20"],
     True, True),
    ("2015-01-05", "LA", "NY", ["2200", "2205", "2220", "0610", "0615", "0620"],
     ["01-06 06:00", "01-06 06:05", "01-06 06:20", "01-06 11:10", "01-06 11:15", "01-06 11:20"],
     True, True),
    ("2015-01-31", "NY", "NY", ["2355", "2400", "0015", "0110", "0115", "0120"],
     ["02-01 04:55", "02-01 05:00", "02-01 05:15", "02-01 06:10", "02-01 06:15", "02-01 06:20"],
     True, True),
    ("2015-01-05", "NY", "NY", ["2300", None, None, None, "0100", None],
     ["01-06 04:00", None, None, None, "01-05 06:00", None], False, False),
    ("2015-01-05", "NY", "LA", ["0800", "0805", "0820", None, "1115", None],
     ["01-05 13:00", "01-05 13:05", "01-05 13:20", None, "01-05 19:15", None], True, False),
    ("2015-01-05", "NY", "NY", ["2350", "0010", "0025", "0120", "0110", "0130"],
     ["01-06 04:50", "01-05 05:10", "01-05 05:25", "01-05 06:20", "01-05 06:10", "01-05 06:30"],
     True, True),
    ("2015-01-05", "NY", "NY", ["0900", "1100", "1110", "1150", "1000", "1200"],
     ["01-05 14:00", "01-05 16:00", "01-05 16:10", "01-05 16:50", "01-06 15:00", "01-05 17:00"],
     True, True),
    ("2015-03-08", "NY", "NY", ["1200", "1200", "1210", "1250", "1300", "1300"],
     ["03-08 17:00", "03-08 17:00", "03-08 17:10", "03-08 17:50", "03-08 18:00", "03-08 18:00"],
     True, True),
    ("2015-11-01", "NY", "NY", ["1200", "1200", "1210", "1250", "1300", "1300"],
     ["11-01 16:00", "11-01 16:00", "11-01 16:10", "11-01 16:50", "11-01 17:00", "11-01 17:00"],
     True, True),
    ("2015-01-05", "GU", "HN", ["0700", "0700", "0715", "1805", "1815", "1815"],
     ["01-04 21:00", "01-04 21:00", "01-04 21:15", "01-06 04:05", "01-06 04:15", "01-06 04:15"],
     True, True),
]


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.createDataFrame([(k, "1.0", "2.0", z) for k, z in ZONES.items()],
                                 "seq_id string, lat string, lon string, zone string")


def _flights(spark, cases):
    rows = [(f"a{i}", i) + _flight(c[0], c[1], c[2], c[3]) for i, c in enumerate(cases)]
    schema = "archive string, line_no long, " + ", ".join(f"{f} string" for f in FLIGHT_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_time_correction_cases(spark, dimension):
    corrected = {r["line_no"]: r for r in
                 correct_flights(_flights(spark, FLIGHT_CASES), dimension).collect()}
    clocks = ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]
    for i, case in enumerate(FLIGHT_CASES):
        got = [None if corrected[i][c] is None else corrected[i][c].strftime("%m-%d %H:%M")
               for c in clocks]
        assert got == case[4], (i, got)


@pytest.mark.parametrize("clocks", [["30", None, None, None, None, None],
                                    ["12a0", None, None, None, None, None]])
def test_unusable_clock_fails(spark, dimension, clocks):
    df = _flights(spark, [("2015-01-05", "NY", "NY", clocks)])
    with pytest.raises(Exception):
        correct_flights(df, dimension).collect()


def test_missing_airport_fails_even_when_cancelled(spark, dimension):
    df = _flights(spark, [("2015-01-05", "NY", "XX", [None] * 6)])
    with pytest.raises(Exception):
        correct_flights(df, dimension).collect()


def test_a_comma_in_quotes_drops_the_line_also_when_its_last_field_is_lost(spark):
    # Lines made up for the test: as delivered, with a comma in the flight number, and with the distance lost too.
    line = ('"2015-01-05","AA",19805,"AA",{},12332,1233204,30332,"EWN",16634,1663401,34635,"TYN","0535","0558",'
            '23.00,25.00,"0623","0838",8.00,"0817","0846",29.00,0.00,"{}",0.00,{},')
    texts = [line.format(*x) for x in [('"1165"', "", "1959.00"), ('"1165"', "B", "1959.00"),
                                       ('"1165,F"', "", "1959.00"), ('"1165,F"', "", ""), ('"1165,F"', "B", "")]]
    lines = spark.createDataFrame([("a", n, t) for n, t in enumerate(texts)], "archive string, line_no long, t string")
    lines = lines.withColumn("value", clean_line("t"))
    assert sorted(r["line_no"] for r in parse_flights(lines).collect()) == [0, 1]
    assert sorted((r["line_no"], r["reason"], r["field_count"]) for r in drop_reasons(lines).collect()) == [
        (2, "field_count", 28), (3, "field_count", 27), (4, "field_count", 27)]


def test_unusable_zone_fails_only_with_a_clock(spark):
    dim = spark.createDataFrame([("NY", "x", "y", "TIMEZONE"), ("LA", "1", "2", "UTC")],
                                "seq_id string, lat string, lon string, zone string")
    ok = _flights(spark, [("2015-01-05", "NY", "LA", [None, None, None, "0100", "0100", None])])
    assert correct_flights(ok, dim).count() == 1
    bad = _flights(spark, [("2015-01-05", "NY", "LA", ["0100", None, None, None, None, None])])
    with pytest.raises(Exception):
        correct_flights(bad, dim).collect()


def test_zone_join(spark):
    square = [[{"lon": 0.0, "lat": 0.0}, {"lon": 10.0, "lat": 0.0}, {"lon": 10.0, "lat": 10.0},
               {"lon": 0.0, "lat": 10.0}, {"lon": 0.0, "lat": 0.0}],
              [{"lon": 4.0, "lat": 4.0}, {"lon": 6.0, "lat": 4.0}, {"lon": 6.0, "lat": 6.0},
               {"lon": 4.0, "lat": 6.0}, {"lon": 4.0, "lat": 4.0}]]
    triangle = [[{"lon": 10.0, "lat": 0.0}, {"lon": 20.0, "lat": 0.0},
                 {"lon": 10.0, "lat": 10.0}, {"lon": 10.0, "lat": 0.0}]]
    polygons = spark.createDataFrame(
        [("A", 1, square), ("B", 2, triangle), ("B", 2, triangle)],
        "zone string, polygon_id long, rings array<array<struct<lon: double, lat: double>>>")
    points = spark.createDataFrame(
        [(1, 2.0, 2.0), (2, 5.0, 5.0), (3, 12.0, 2.0), (4, 19.0, 9.0), (5, 10.0, 5.0),
         (6, None, 1.0)], "id long, lon_value double, lat_value double")
    got = {r["id"]: r["zone"] for r in zone_of_points(points, polygons, "id").collect()}
    assert got == {1: "A", 2: "UTC", 3: "B", 4: "UTC", 5: "B", 6: None}


@pytest.mark.parametrize("name, period", [
    ("flights/raw/201511.csv", (2015, 11)), ("flights/raw/20144.csv", (2014, 4)),
    ("flights/raw/year=2014/month=10/part-0.csv", (2014, 10)), ("flights/raw/notes.txt", None),
    ("flights/raw/201413.csv", None), ("flights/raw/README", None),
    ("flights/raw/201412_001.csv.tmp", (2014, 12)),
])
def test_period_from_name(spark, name, period):
    y, m = period_from_name(F.col("n"))
    row = spark.createDataFrame([(name,)], "n string").select(y.alias("y"), m.alias("m")).first()
    assert (None if row["y"] is None else (row["y"], row["m"])) == period


def test_following_month(spark):
    y, m = following_month(F.col("y"), F.col("m"))
    rows = spark.createDataFrame([(2015, 12), (2016, 1)], "y int, m int").select(
        y.alias("y"), m.alias("m")).collect()
    assert [(r["y"], r["m"]) for r in rows] == [(2016, 1), (2016, 2)]

