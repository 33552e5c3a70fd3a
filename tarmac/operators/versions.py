"""Flights that name no usable airport version: the version valid on the flight date stands in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import split_csv
from tarmac.functions.time import parse_date
from tarmac.operators.airports import SEQ_ID, VALID_FROM, VALID_TO

AIRPORT_ID = 1
NAMED, DATED = "named", "dated"
# Each side's airport id, the version it names, and the column that says how the version was found.
SIDES = {"origin": ("ORIGIN_AIRPORT_ID", "ORIGIN_AIRPORT_SEQ_ID", "origin_match"),
         "dest": ("DEST_AIRPORT_ID", "DEST_AIRPORT_SEQ_ID", "dest_match")}


def versions_by_airport(airport_lines: DataFrame) -> DataFrame:
    """One row per airport of the master list: ``airport_id`` and its ``versions``, each with the days it is
    valid from and to. An empty bound is open; one that is no date makes the version valid on no day."""
    fields = airport_lines.select(split_csv("line_text").alias("f"))

    def bound(i: int, if_open: str) -> Column:
        text = F.coalesce(F.get("f", F.lit(i)), F.lit(""))
        return F.when(text == "", F.to_date(F.lit(if_open))).otherwise(parse_date(text))

    return (fields.select(F.get("f", F.lit(AIRPORT_ID)).alias("airport_id"), F.struct(
        F.col("f")[SEQ_ID].alias("seq_id"), bound(VALID_FROM, "0001-01-01").alias("first"),
        bound(VALID_TO, "9999-12-31").alias("last")).alias("v"))
            .where("airport_id is not null").groupBy("airport_id")
            .agg(F.collect_list("v").alias("versions")))


def find_versions(flights: DataFrame, dim: DataFrame, versions: DataFrame) -> DataFrame:
    """``flights`` with the airport version of each side in its ``*_AIRPORT_SEQ_ID``, and ``origin_match``
    and ``dest_match``: ``named`` where the lookup ``dim`` has the version that the flight names, else
    ``dated`` where a version of its airport covers FL_DATE (the greatest such id), else null.

    An airport's versions are few and come as one array, so no flight is multiplied by a range join.
    ``dim`` and ``versions`` are joined as they are hinted, by broadcast where they are small."""
    day = parse_date("FL_DATE")
    for airport, seq_id, match in SIDES.values():
        known = dim.select(F.col("seq_id").alias("_known")).distinct()
        valid = versions.select(F.col("airport_id").alias("_airport"), F.col("versions").alias("_versions"))
        dated = F.array_max(F.transform(F.filter("_versions", lambda v: day.between(v["first"], v["last"])),
                                        lambda v: v["seq_id"]))
        named = F.col("_known").isNotNull()
        flights = (flights.join(known, F.col(seq_id) == F.col("_known"), "left")
                   .join(valid, F.col(airport) == F.col("_airport"), "left")
                   .withColumns({match: F.when(named, NAMED).when(dated.isNotNull(), DATED),
                                 seq_id: F.when(named, F.col(seq_id)).otherwise(dated)})
                   .drop("_known", "_airport", "_versions"))
    return flights
