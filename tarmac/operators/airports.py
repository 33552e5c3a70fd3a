"""The airport master list: parsing, zoning and the lookup dimension.

The master list is a versioned dimension: one airport has several sequence ids, each valid for a
date range, and a flight names the exact version. It is fixed reference data (hundreds of lines),
so the dimension is broadcast to the flight joins behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import split_csv
from tarmac.operators.zones import zone_of_points
from tarmac.functions.time import NO_ZONE

# 0-based positions of the fields read from a master-list line.
SEQ_ID, LATITUDE, LONGITUDE, VALID_FROM, VALID_TO = 0, 21, 26, 28, 29
AIRPORT_LINE_FIELDS = 33


def parse_airport_lines(airport_lines: DataFrame) -> DataFrame:
    """Every line (the header too) as ``line_no, seq_id, lat, lon, valid_from, valid_to,
    n_fields`` plus numeric ``lat_value``/``lon_value`` (null when not a number)."""
    f = split_csv("line_text")
    return (airport_lines
            .select("line_no", f.alias("f"))
            .select("line_no",
                    F.col("f")[SEQ_ID].alias("seq_id"),
                    F.get(F.col("f"), LATITUDE).alias("lat"),
                    F.get(F.col("f"), LONGITUDE).alias("lon"),
                    F.get(F.col("f"), VALID_FROM).alias("valid_from"),
                    F.get(F.col("f"), VALID_TO).alias("valid_to"),
                    F.size("f").alias("n_fields"))
            .withColumn("lat_value", F.col("lat").try_cast("double"))
            .withColumn("lon_value", F.col("lon").try_cast("double")))


def zoned_airport_lines(airport_lines: DataFrame, polygons: DataFrame) -> DataFrame:
    """Parsed airport lines with ``zone``: the containing zone, ``UTC`` outside every zone and
    ``TIMEZONE`` when a coordinate is not a number."""
    parsed = parse_airport_lines(airport_lines)
    zones = zone_of_points(parsed, polygons, key="line_no")
    return (parsed.join(zones, "line_no", "left")
            .withColumn("zone", F.coalesce("zone", F.lit(NO_ZONE))))


def airport_dimension(zoned: DataFrame) -> DataFrame:
    """The lookup ``seq_id, lat, lon, zone``, unique by sequence id; a repeated sequence id keeps
    its greatest ``(lat, lon, zone)`` compared as text."""
    best = F.max(F.struct(F.col("lat"), F.col("lon"), F.col("zone"))).alias("best")
    return (zoned.groupBy("seq_id").agg(best)
            .select("seq_id", "best.lat", "best.lon", "best.zone"))


def airport_line_issues(zoned: DataFrame) -> DataFrame:
    """One row per airport line and problem: ``duplicate_seq_id``, ``bad_coordinates``,
    ``no_zone`` (numbers, but outside every polygon) and ``field_count`` (not 33 fields)."""
    from pyspark.sql import Window
    repeats = F.count("*").over(Window.partitionBy("seq_id"))
    flagged = zoned.withColumn("repeats", repeats)
    issues = F.array(
        F.when(F.col("repeats") > 1, F.lit("duplicate_seq_id")),
        F.when(F.col("lat_value").isNull() | F.col("lon_value").isNull(),
               F.lit("bad_coordinates")),
        F.when(F.col("lat_value").isNotNull() & F.col("lon_value").isNotNull()
               & (F.col("zone") == "UTC"), F.lit("no_zone")),
        F.when(F.col("n_fields") != AIRPORT_LINE_FIELDS, F.lit("field_count")))
    return (flagged.select("line_no", "seq_id", F.explode(F.array_compact(issues)).alias("issue")))


def version_ranges(parsed: DataFrame) -> DataFrame:
    """``seq_id, valid_from, valid_to`` as dates; an empty end means still valid."""
    return parsed.select(
        "seq_id",
        F.try_to_timestamp("valid_from", F.lit("yyyy-MM-dd")).cast("date").alias("valid_from"),
        F.when(F.col("valid_to") == "", F.lit(None).cast("date"))
        .otherwise(F.try_to_timestamp("valid_to", F.lit("yyyy-MM-dd")).cast("date"))
        .alias("valid_to"),
        F.col("valid_to").alias("valid_to_text"))
