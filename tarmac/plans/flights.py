"""Flight parsing, airport zoning and time correction.

The inputs are published lines (see ``plans.ingest``), the airport master list and the zone
polygons. Corrected flights carry the 27 delivered fields with six UTC clocks, then the origin
and destination coordinates and zones; they are the base of every event job and report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import csv_line, render_fields
from tarmac.functions.time import NO_ZONE, parse_date
from tarmac.operators import airports as A
from tarmac.operators.correct import (MIDNIGHT, WALL, clock_zone, correct_flights,
                                     join_airports, require_usable_clocks, rolled_clocks,
                                     utc_clocks, with_midnights, with_wall_locals)
from tarmac.operators.deliveries import published_lines
from tarmac.operators.parse import drop_reasons, parse_flights
from tarmac.operators.versions import find_versions, versions_by_airport
from tarmac.schema import CLOCKS, CORRECTED_FIELDS, DEST_CLOCKS, ORIGIN_CLOCKS, ROLLED_CLOCKS
from tarmac.sources import tables
from tarmac.sources.sinks import write_text_lines


def _published(spark: SparkSession, folder: str) -> DataFrame:
    return published_lines(tables.flight_lines(spark, folder))


def parse_flight_lines(spark: SparkSession, folder: str,
                       keep: tuple[str, ...] = ("archive", "line_no")) -> DataFrame:
    """Published lines split into the 27 named text fields; headers and lines without exactly 27
    fields drop."""
    return parse_flights(_published(spark, folder), keep=keep)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every published line the parse drops, with the reason and its field count."""
    return drop_reasons(_published(spark, folder))


def zoned_airports(spark: SparkSession, folder: str) -> DataFrame:
    return A.zoned_airport_lines(tables.airport_lines(spark, folder),
                                 tables.zone_polygons(spark, folder))


def airport_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The airport lookup ``seq_id, lat, lon, zone``, unique by sequence id."""
    return A.airport_dimension(zoned_airports(spark, folder))


def airport_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the airport master list, one row per line and issue."""
    return A.airport_line_issues(zoned_airports(spark, folder))


def broadcast_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The airport dimension, computed once for all joins of a query and hinted for broadcast when
    it is proven small."""
    return small_dimension(tables.airport_lines(spark, folder), tables.zone_polygons(spark, folder))


def small_dimension(airport_lines: DataFrame, zones: DataFrame) -> DataFrame:
    """``broadcast_dimension`` for master-list lines from anywhere, such as an airport file."""
    return tables.broadcast_if_small(tables.durable(
        A.airport_dimension(A.zoned_airport_lines(airport_lines, zones))))


def correct_by_date(flights: DataFrame, airport_lines: DataFrame, zones: DataFrame, quarantine: str,
                    dst: str = MIDNIGHT, keep: tuple[str, ...] = ("archive", "line_no")) -> DataFrame:
    """Corrected flights of a feed that may name no usable airport version: the version valid on the flight
    date stands in, and ``origin_match`` and ``dest_match`` say how each was found. Flights without a
    version on some side are written to ``quarantine`` with the ``side`` that lacks it (``origin``,
    ``dest`` or ``both``) and fail nothing."""
    dim = small_dimension(airport_lines, zones)
    versions = tables.broadcast_if_small(versions_by_airport(airport_lines), bound=airport_lines)
    found = tables.durable(find_versions(flights, dim, versions))
    no_origin, no_dest = F.col("origin_match").isNull(), F.col("dest_match").isNull()
    side = F.when(no_origin & no_dest, "both").when(no_origin, "origin").otherwise("dest")
    found.where(no_origin | no_dest).withColumn("side", side).write.mode("overwrite").parquet(quarantine)
    matches = ("origin_match", "dest_match")
    return correct_flights(found.where(~no_origin & ~no_dest), dim, dst=dst, keep=(*keep, *matches)).select(
        *keep, *CORRECTED_FIELDS, *matches)


def corrected_flights(spark: SparkSession, folder: str, dst: str = MIDNIGHT,
                      keep: tuple[str, ...] = ("archive", "line_no")) -> DataFrame:
    flights = parse_flight_lines(spark, folder, keep=keep)
    return correct_flights(flights, broadcast_dimension(spark, folder), dst=dst, keep=keep)


def time_correct_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flights with airport coordinates and zones, clocks in UTC by the midnight-offset
    rule and overnight times repaired. Fails on an absent airport or an unusable clock."""
    return corrected_flights(spark, folder, MIDNIGHT)


def corrected_flights_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The time correction with true wall-clock conversion of every clock."""
    return corrected_flights(spark, folder, WALL)


def flight_text_lines(flights: DataFrame) -> DataFrame:
    """Corrected flights as 33-field text lines (no header, no quoting, null as empty, times as
    ``yyyy-MM-dd HH:mm:ss`` UTC)."""
    return flights.select(csv_line(*render_fields(CORRECTED_FIELDS, set(CLOCKS))).alias("line"))


def run_time_correction(spark: SparkSession, folder: str, flights_out: str) -> None:
    """The time-correction job: write every corrected flight as a text line to ``flights_out``.
    """
    write_text_lines(flight_text_lines(time_correct_flights(spark, folder)), flights_out)


def dst_conversion_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight clock whose UTC value differs between the midnight-offset rule and wall-clock
    conversion (each after its own overnight repair). Both conversions are computed side by side
    in one pass over the flights and unpivoted, so the two results are never joined."""
    joined = join_airports(parse_flight_lines(spark, folder), broadcast_dimension(spark, folder))
    default = rolled_clocks(utc_clocks(MIDNIGHT))
    wall = rolled_clocks(utc_clocks(WALL))
    pairs = F.array(*[F.struct(F.lit(c).alias("clock_column"), F.col(clock_zone(c)).alias("zone"),
                               default[c].alias("default_utc"), wall[c].alias("wall_utc"))
                      for c in CLOCKS])
    staged = with_wall_locals(with_midnights(require_usable_clocks(joined)))
    rows = staged.select("archive", "line_no", "FL_DATE", F.inline(pairs))
    return (rows.filter(F.col("default_utc").isNotNull() & F.col("wall_utc").isNotNull()
                        & (F.col("default_utc") != F.col("wall_utc")))
            .withColumn("diff_minutes",
                        ((F.unix_seconds("wall_utc") - F.unix_seconds("default_utc")) / 60)
                        .cast("int")))


def rolled_clock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each repaired clock column, how many corrected flights have it and how many had 24
    hours added by the overnight repair."""
    joined = join_airports(parse_flight_lines(spark, folder), broadcast_dimension(spark, folder))
    before = utc_clocks(MIDNIGHT)
    dep = before["DEP_TIME"]
    counts = []
    for c in ROLLED_CLOCKS:
        counts += [F.count(before[c]).alias(f"{c}_n"),
                   F.count_if(before[c].isNotNull() & dep.isNotNull() & (before[c] < dep))
                   .alias(f"{c}_r")]
    agg = with_midnights(require_usable_clocks(joined)).agg(*counts)
    stacked = F.array(*[F.struct(F.lit(c).alias("clock_column"),
                                 F.col(f"{c}_n").alias("non_null"), F.col(f"{c}_r").alias("rolled"))
                        for c in ROLLED_CLOCKS])
    return agg.select(F.inline(stacked))


def clock_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Clock values that are not plain four-digit times of day: ``midnight_2400``, ``short``,
    ``out_of_range`` or ``malformed``."""
    flights = parse_flight_lines(spark, folder)
    cells = F.array(*[F.struct(F.lit(c).alias("clock_column"), F.col(c).alias("value"))
                      for c in CLOCKS])
    rows = flights.select("archive", "line_no", F.inline(cells)).filter(F.col("value").isNotNull())
    v = F.col("value")
    four = v.rlike("^[0-9]{4}$")
    plain = four & (F.substring(v, 1, 2).try_cast("int") <= 23) \
        & (F.substring(v, 3, 2).try_cast("int") <= 59)
    kind = (F.when(v == "2400", F.lit("midnight_2400"))
            .when(F.length(v) < 4, F.lit("short"))
            .when(four, F.lit("out_of_range"))
            .otherwise(F.lit("malformed")))
    return rows.filter(~plain).select("archive", "line_no", "clock_column", "value",
                                      kind.alias("kind"))


def missing_airport_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights the time correction would fail on because of airports: a sequence id absent from
    the lookup, or a lookup zone of unusable coordinates while a clock of that side is set."""
    flights = parse_flight_lines(spark, folder)
    dim = broadcast_dimension(spark, folder).select(F.col("seq_id").alias("_seq"), "zone")
    sides = F.array(
        F.struct(F.lit("origin").alias("side"), F.col("ORIGIN_AIRPORT_SEQ_ID").alias("seq_id"),
                 F.coalesce(*[F.col(c) for c in ORIGIN_CLOCKS]).isNotNull().alias("clocked")),
        F.struct(F.lit("dest").alias("side"), F.col("DEST_AIRPORT_SEQ_ID").alias("seq_id"),
                 F.coalesce(*[F.col(c) for c in DEST_CLOCKS]).isNotNull().alias("clocked")))
    rows = flights.select("archive", "line_no", F.inline(sides))
    found = rows.join(dim, F.col("seq_id") == F.col("_seq"), "left")
    problem = (F.when(F.col("_seq").isNull(), F.lit("absent"))
               .when((F.col("zone") == NO_ZONE) & F.col("clocked"), F.lit("no_zone")))
    return (found.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("archive", "line_no", "side", "seq_id", "problem"))


def airport_version_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Flights naming an airport version whose validity range does not cover the flight date.
    Sequence ids absent from the master list are not reported. The master list gives one row of
    ranges per id, so flights are not shuffled."""
    flights = parse_flight_lines(spark, folder)
    ranges = A.version_ranges(A.parse_airport_lines(tables.airport_lines(spark, folder)))
    ranges = ranges.groupBy(F.col("seq_id").alias("_seq")).agg(
        F.collect_list(F.struct("valid_from", "valid_to")).alias("ranges"))
    ranges = tables.broadcast_if_small(ranges, bound=tables.airport_lines(spark, folder))
    sides = F.array(
        F.struct(F.lit("origin").alias("side"), F.col("ORIGIN_AIRPORT_SEQ_ID").alias("seq_id")),
        F.struct(F.lit("dest").alias("side"), F.col("DEST_AIRPORT_SEQ_ID").alias("seq_id")))
    rows = flights.select("archive", "line_no", "FL_DATE", parse_date("FL_DATE").alias("d"),
                          F.inline(sides))

    def covers(r: Column) -> Column:
        return F.coalesce((F.col("d") >= r["valid_from"])
                          & (r["valid_to"].isNull() | (F.col("d") <= r["valid_to"])), F.lit(False))
    return (rows.join(ranges, F.col("seq_id") == F.col("_seq"))
            .filter(~F.exists("ranges", covers))
            .select("archive", "line_no", "side", "seq_id", "FL_DATE"))
