"""Column names and types shared by every job.

Flight records are positional text in the delivered files; these lists give the positions names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a delivered flight line, in file order; joined by commas they are also the
# exact header line an archive must start with.
FLIGHT_FIELDS = [
    "FL_DATE", "UNIQUE_CARRIER", "AIRLINE_ID", "CARRIER", "FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN_AIRPORT_SEQ_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN",
    "DEST_AIRPORT_ID", "DEST_AIRPORT_SEQ_ID", "DEST_CITY_MARKET_ID", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN",
    "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED", "CANCELLATION_CODE", "DIVERTED",
    "DISTANCE",
]
EXPECTED_HEADER = ",".join(FLIGHT_FIELDS)

# Local hhmm clocks, by the airport whose zone they are written in.
ORIGIN_CLOCKS = ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF"]
DEST_CLOCKS = ["WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]
CLOCKS = ORIGIN_CLOCKS + DEST_CLOCKS

# Clocks that the overnight repair moves a day on when they fall before the actual departure.
ROLLED_CLOCKS = ["WHEELS_OFF", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]

# Fields not yet known when a flight departs; blanked in a departed event.
MASKED_AT_DEPARTURE = ["TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME", "ARR_DELAY",
                       "DIVERTED"]

# Airport attributes appended to a corrected flight: origin triple, then destination triple.
AIRPORT_FIELDS = ["DEP_AIRPORT_LAT", "DEP_AIRPORT_LON", "DEP_AIRPORT_TZ",
                  "ARR_AIRPORT_LAT", "ARR_AIRPORT_LON", "ARR_AIRPORT_TZ"]

CORRECTED_FIELDS = FLIGHT_FIELDS + AIRPORT_FIELDS
EVENT_FIELDS = CORRECTED_FIELDS + ["EVENT", "NOTIFY_TIME"]

# A flight is identified by its date, carrier, number, airport versions and UTC schedule.
FLIGHT_KEY = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_SEQ_ID",
              "DEST_AIRPORT_SEQ_ID", "CRS_DEP_TIME"]

NUMERIC_FIELDS = ["DEP_DELAY", "TAXI_OUT", "TAXI_IN", "ARR_DELAY", "DISTANCE"]


def _event_table_type(name: str) -> T.DataType:
    if name == "FL_DATE":
        return T.DateType()
    if name in ("ORIGIN_AIRPORT_SEQ_ID", "DEST_AIRPORT_SEQ_ID"):
        return T.LongType()
    if name in CLOCKS or name == "NOTIFY_TIME":
        return T.TimestampType()
    if name in NUMERIC_FIELDS or name.endswith(("_LAT", "_LON", "_TZOFFSET")):
        return T.DoubleType()
    return T.StringType()


# The typed event table: the 35 event fields with zone names replaced by offsets, then the
# event's own text line.
EVENT_TABLE_FIELDS = [f.replace("_TZ", "_TZOFFSET") if f in ("DEP_AIRPORT_TZ", "ARR_AIRPORT_TZ")
                      else f for f in EVENT_FIELDS] + ["EVENT_DATA"]
EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField(n, _event_table_type(n)) for n in EVENT_TABLE_FIELDS])

FLIGHT_LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("csv_member", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line_text", T.StringType()),
])

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("archive", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
