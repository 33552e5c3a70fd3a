"""Time correction of parsed flights: airport lookups, local clocks to UTC, overnight repair.

Plan: two broadcast hash joins against the airport dimension (fixed reference data, size
checked), then one projection. Flights are never shuffled, and everything stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import (NO_ZONE, add_day_if_before, clock_offset,
                                   local_datetime_to_utc, parse_date,
                                   resolve_repeated_midnight, valid_clock)
from tarmac.schema import (AIRPORT_FIELDS, CLOCKS, DEST_CLOCKS, FLIGHT_FIELDS, ORIGIN_CLOCKS,
                           ROLLED_CLOCKS)

MIDNIGHT = "midnight"
WALL = "wall"


def join_airports(flights: DataFrame, dim: DataFrame, on_missing: str = "fail") -> DataFrame:
    """Append the origin and destination ``lat, lon, zone`` of the dimension, matched on the
    sequence ids as text. An airport absent from the dimension fails the job by default, even
    for a cancelled flight; ``on_missing="null"`` keeps the flight with nulls instead, and ``"drop"``
    leaves it out."""
    if on_missing not in ("fail", "null", "drop"):
        raise ValueError(f"on_missing is fail, null or drop, not {on_missing!r}")
    origin = dim.select(F.col("seq_id").alias("_o_seq"), F.col("lat").alias("DEP_AIRPORT_LAT"),
                        F.col("lon").alias("DEP_AIRPORT_LON"), F.col("zone").alias("DEP_AIRPORT_TZ"))
    dest = dim.select(F.col("seq_id").alias("_d_seq"), F.col("lat").alias("ARR_AIRPORT_LAT"),
                      F.col("lon").alias("ARR_AIRPORT_LON"), F.col("zone").alias("ARR_AIRPORT_TZ"))
    joined = (flights
              .join(origin, F.col("ORIGIN_AIRPORT_SEQ_ID") == F.col("_o_seq"), "left")
              .join(dest, F.col("DEST_AIRPORT_SEQ_ID") == F.col("_d_seq"), "left"))
    absent = F.col("_o_seq").isNull() | F.col("_d_seq").isNull()
    if on_missing == "drop":
        joined = joined.where(~absent)
    if on_missing == "fail":
        joined = joined.filter(F.when(absent, F.raise_error(F.concat(
            F.lit("airport absent from the zone lookup: "),
            F.coalesce(F.col("ORIGIN_AIRPORT_SEQ_ID"), F.lit("null")), F.lit(" / "),
            F.coalesce(F.col("DEST_AIRPORT_SEQ_ID"), F.lit("null"))))).otherwise(F.lit(True)))
    return joined.drop("_o_seq", "_d_seq")


def _clock_guard(clock: str, zone: str) -> Column:
    """True when the clock can be converted; otherwise fails the job: a clock shorter than three
    characters or not all digits, a clock in a zone of unusable coordinates, or a clock on a
    flight date that is not a date (``_date`` must hold the parsed FL_DATE)."""
    c = F.col(clock)
    bad = c.isNotNull() & (~valid_clock(c) | (F.col(zone) == NO_ZONE) | F.col("_date").isNull())
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unusable {clock} '"), c,
                                              F.lit("' in zone "), F.col(zone),
                                              F.lit(" on "),
                                              F.coalesce(F.col("FL_DATE"), F.lit("null")))))\
        .otherwise(F.lit(True))


def with_date(flights: DataFrame) -> DataFrame:
    """Add ``_date``, the parsed FL_DATE, once per row for every later step."""
    return flights.withColumn("_date", parse_date("FL_DATE"))


def require_usable_clocks(flights: DataFrame) -> DataFrame:
    """The flights (with ``_date``), failing the job on the first clock that cannot be
    converted."""
    flights = flights if "_date" in flights.columns else with_date(flights)
    guards = [_clock_guard(c, "DEP_AIRPORT_TZ") for c in ORIGIN_CLOCKS] + \
             [_clock_guard(c, "ARR_AIRPORT_TZ") for c in DEST_CLOCKS]
    usable = guards[0]
    for g in guards[1:]:
        usable = usable & g
    return flights.filter(usable)


def clock_zone(clock: str) -> str:
    """The zone column a clock is written in: origin for departure-side clocks."""
    return "DEP_AIRPORT_TZ" if clock in ORIGIN_CLOCKS else "ARR_AIRPORT_TZ"


def with_midnights(flights: DataFrame) -> DataFrame:
    """Add ``_dep_midnight`` and ``_arr_midnight``: the instant of local midnight of FL_DATE in
    the origin and destination zones (null where the zone is unusable or the date invalid).

    Each intermediate value is its own column, computed once per row: Spark does not merge a
    projection into the next when that would repeat a costly expression."""
    flights = flights if "_date" in flights.columns else with_date(flights)
    d = F.col("_date")

    def first(zone: str) -> Column:
        z = F.col(zone)
        return F.when(z.isNotNull() & (z != NO_ZONE) & d.isNotNull(),
                      F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0),
                                       F.lit(0), F.lit(0), z))
    staged = flights.withColumns({
        "_dep_first": first("DEP_AIRPORT_TZ"), "_arr_first": first("ARR_AIRPORT_TZ"),
        "_wall_midnight": F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                               F.lit(0), F.lit(0), F.lit(0))})

    def midnight(zone: str, first_col: str) -> Column:
        return resolve_repeated_midnight(F.col(first_col), F.col(zone), F.col("_wall_midnight"))
    return staged.withColumns({
        "_dep_midnight": midnight("DEP_AIRPORT_TZ", "_dep_first"),
        "_arr_midnight": midnight("ARR_AIRPORT_TZ", "_arr_first")}) \
        .drop("_dep_first", "_arr_first", "_wall_midnight")


def with_wall_locals(flights: DataFrame) -> DataFrame:
    """Add ``_local_<clock>``: each clock's local date-time (FL_DATE 00:00 plus the clock)."""
    flights = flights if "_date" in flights.columns else with_date(flights)
    d = F.col("_date")
    day = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                               F.lit(0))
    return flights.withColumns({f"_local_{c}": F.when(F.col(c).isNotNull(),
                                                      day + clock_offset(F.col(c)))
                                for c in CLOCKS})


def utc_clocks(dst: str = MIDNIGHT) -> dict[str, Column]:
    """The six clocks as UTC instants, before the overnight repair (``with_midnights`` must have
    run for the midnight rule, ``with_wall_locals`` for the wall rule).

    ``dst="midnight"`` takes the zone offset at local midnight and adds the clock to it (so on a
    daylight-saving day times after the change keep the midnight offset); ``dst="wall"`` reads
    the local date-time with the offset in force at that moment."""
    if dst == MIDNIGHT:
        def convert(c: str) -> Column:
            base = F.col("_dep_midnight" if c in ORIGIN_CLOCKS else "_arr_midnight")
            return F.when(F.col(c).isNotNull(), base + clock_offset(F.col(c)))
        return {c: convert(c) for c in CLOCKS}
    return {c: local_datetime_to_utc(F.col(f"_local_{c}"), F.col(clock_zone(c))) for c in CLOCKS}


def rolled_clocks(clocks: dict[str, Column]) -> dict[str, Column]:
    """Overnight repair of a set of UTC clocks: WHEELS_OFF, WHEELS_ON, CRS_ARR_TIME and ARR_TIME
    gain 24 hours once when they fall before a non-null DEP_TIME."""
    return {c: add_day_if_before(v, clocks["DEP_TIME"]) if c in ROLLED_CLOCKS else v
            for c, v in clocks.items()}


_WORK = ["_date", "_dep_midnight", "_arr_midnight"] + [f"_local_{c}" for c in CLOCKS]


def localize_times(flights: DataFrame, dst: str = MIDNIGHT) -> DataFrame:
    """Turn the six local clocks into UTC instants: departure-side clocks in the origin zone,
    arrival-side clocks in the destination zone, always from ``FL_DATE``."""
    checked = require_usable_clocks(flights)
    staged = with_midnights(checked) if dst == MIDNIGHT else with_wall_locals(checked)
    return staged.withColumns(utc_clocks(dst)).drop(*[c for c in _WORK if c in staged.columns])


def roll_overnight(flights: DataFrame) -> DataFrame:
    """Add 24 hours once to WHEELS_OFF, WHEELS_ON, CRS_ARR_TIME and ARR_TIME when they fall
    before a non-null actual DEP_TIME."""
    return flights.withColumns({c: add_day_if_before(c, "DEP_TIME") for c in ROLLED_CLOCKS})


def correct_flights(flights: DataFrame, dim: DataFrame, dst: str = MIDNIGHT,
                    on_missing: str = "fail", keep: tuple[str, ...] = ("archive", "line_no")
                    ) -> DataFrame:
    """Parsed flights to corrected flights: ``keep`` columns, the 27 fields with six UTC
    clocks, then origin and destination ``lat, lon, zone``."""
    joined = join_airports(flights, dim, on_missing)
    corrected = roll_overnight(localize_times(joined, dst))
    return corrected.select(*keep, *FLIGHT_FIELDS, *AIRPORT_FIELDS)
