"""Operational reports over corrected flights.

Every report reads the corrected flights (every row counts, repeated flights too), reads numeric
fields from their text (``try_cast``: a value that is not a number counts as missing) and is one
grouped aggregate with map-side partial aggregation, so a hot airport or carrier never funnels its
rows into one task: each task ships one partial row per group. Windows, where a report needs
them, run over the small aggregated table, never over flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import utc_wall
from tarmac.functions.time import hour_start, parse_date
from tarmac.operators.timeline import connection_counts as count_connections
from tarmac.operators.timeline import late_departures_next_day, ordered_gaps, rolling_mean
from tarmac.plans.flights import (corrected_flights_wall_clock, parse_flight_lines,
                                  time_correct_flights)
from tarmac.sources.tables import durable


def num(name: str) -> Column:
    """A text field read as a number; null when missing or not a number."""
    return F.col(name).try_cast("double")


def is_one(name: str) -> Column:
    """A ``0.00``/``1.00`` flag that equals 1."""
    return F.coalesce(num(name) == 1, F.lit(False))


def carrier_month_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and flight month: flights, departures, mean delays, cancellations and
    diversions."""
    d = parse_date("FL_DATE")
    return (time_correct_flights(spark, folder)
            .groupBy(F.col("UNIQUE_CARRIER").alias("carrier"), F.year(d).alias("year"),
                     F.month(d).alias("month"))
            .agg(F.count("*").alias("flights"), F.count("DEP_TIME").alias("departed"),
                 F.avg(num("DEP_DELAY")).alias("avg_dep_delay"),
                 F.avg(num("ARR_DELAY")).alias("avg_arr_delay"),
                 F.count_if(is_one("CANCELLED")).alias("cancelled"),
                 F.count_if(is_one("DIVERTED")).alias("diverted")))


def carrier_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's mean departure delay against its previous calendar month, if it flew then."""
    monthly = carrier_month_delays(spark, folder).select("carrier", "year", "month",
                                                         "avg_dep_delay")
    idx = F.col("year") * 12 + F.col("month")
    by_month = Window.partitionBy("carrier").orderBy(idx)
    prev = F.when(F.lag(idx).over(by_month) == idx - 1, F.lag("avg_dep_delay").over(by_month))
    return monthly.withColumn("prev_avg_dep_delay", prev).withColumn(
        "change", F.col("avg_dep_delay") - F.col("prev_avg_dep_delay"))


def route_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin-destination pair: flights, arrivals, arrivals under 15 minutes late, their
    share and the mean arrival delay."""
    delay = num("ARR_DELAY")
    agg = (time_correct_flights(spark, folder)
           .groupBy(F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"))
           .agg(F.count("*").alias("flights"), F.count(delay).alias("arrived"),
                F.count_if(delay < 15).alias("on_time"), F.avg(delay).alias("avg_arr_delay")))
    rate = F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived"))
    return agg.select("origin", "dest", "flights", "arrived", "on_time",
                      rate.alias("on_time_rate"), "avg_arr_delay")


def airport_hourly_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, mean departure delay and mean taxi-out per origin airport version and UTC
    hour of departure."""
    return (time_correct_flights(spark, folder).filter(F.col("DEP_TIME").isNotNull())
            .groupBy(F.col("ORIGIN_AIRPORT_SEQ_ID").alias("origin_seq_id"),
                     hour_start("DEP_TIME").alias("hour"))
            .agg(F.count("*").alias("departures"), F.avg(num("DEP_DELAY")).alias("avg_dep_delay"),
                 F.avg(num("TAXI_OUT")).alias("avg_taxi_out")))


def cancellation_by_carrier_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code (null code its own group), with
    their share of all the carrier's flights. One aggregate by (carrier, code, cancelled); the
    carrier totals come from a window over that small table."""
    cancelled = is_one("CANCELLED")
    groups = (time_correct_flights(spark, folder)
              .groupBy(F.col("UNIQUE_CARRIER").alias("carrier"),
                       F.when(cancelled, F.col("CANCELLATION_CODE")).alias("code"),
                       cancelled.alias("is_cancelled"))
              .agg(F.count("*").alias("n")))
    total = F.sum("n").over(Window.partitionBy("carrier"))
    return (groups.withColumn("total", total).filter("is_cancelled")
            .select("carrier", "code", F.col("n").alias("cancelled"),
                    (F.col("n") / F.col("total")).alias("share")))


def diversions_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, departures, diversions and diversion rate per origin airport code."""
    agg = (time_correct_flights(spark, folder).groupBy(F.col("ORIGIN").alias("origin"))
           .agg(F.count("*").alias("flights"), F.count("DEP_TIME").alias("departed"),
                F.count_if(is_one("DIVERTED")).alias("diverted")))
    return agg.withColumn("diversion_rate",
                          F.when(F.col("departed") > 0, F.col("diverted") / F.col("departed")))


def airport_local_day_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per airport code and calendar day in the airport's own zone, by the
    times they took place. A flight due before midnight that left after it counts on the later day."""
    def day(ts: str, zone: str) -> Column:
        return F.to_date(F.convert_timezone(F.lit("UTC"), F.col(zone), utc_wall(ts)))
    flights = late_departures_next_day(corrected_flights_wall_clock(spark, folder))
    sides = F.array(
        F.struct(F.col("ORIGIN").alias("airport"), F.lit(1).alias("left"),
                 F.when(F.col("DEP_TIME").isNotNull(), day("DEP_TIME", "DEP_AIRPORT_TZ"))
                 .alias("local_day")),
        F.struct(F.col("DEST").alias("airport"), F.lit(0).alias("left"),
                 F.when(F.col("ARR_TIME").isNotNull(), day("ARR_TIME", "ARR_AIRPORT_TZ"))
                 .alias("local_day")))
    return (flights.select(F.inline(sides)).where("local_day is not null")
            .groupBy("airport", "local_day")
            .agg(F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals")))


def taxi_times_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Mean taxi-out of departures and mean taxi-in of arrivals per airport code, from one pass
    that emits each flight once for its origin and once for its destination."""
    sides = F.array(
        F.struct(F.col("ORIGIN").alias("airport"), num("TAXI_OUT").alias("taxi_out"),
                 F.lit(None).cast("double").alias("taxi_in")),
        F.struct(F.col("DEST").alias("airport"), F.lit(None).cast("double").alias("taxi_out"),
                 num("TAXI_IN").alias("taxi_in")))
    return (time_correct_flights(spark, folder).select(F.inline(sides))
            .groupBy("airport")
            .agg(F.count("taxi_out").alias("taxi_out_n"), F.avg("taxi_out").alias("avg_taxi_out"),
                 F.count("taxi_in").alias("taxi_in_n"), F.avg("taxi_in").alias("avg_taxi_in")))


def top_delayed_routes(spark: SparkSession, folder: str, top: int = 10,
                       min_arrivals: int = 30) -> DataFrame:
    """Per flight month, the ``top`` routes by mean arrival delay among routes with at least
    ``min_arrivals`` arrivals (ties by origin, then destination)."""
    d = parse_date("FL_DATE")
    delay = num("ARR_DELAY")
    routes = (time_correct_flights(spark, folder)
              .groupBy(F.year(d).alias("year"), F.month(d).alias("month"),
                       F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"))
              .agg(F.count(delay).alias("n"), F.avg(delay).alias("avg_arr_delay"))
              .filter(F.col("n") >= min_arrivals))
    order = Window.partitionBy("year", "month").orderBy(
        F.col("avg_arr_delay").desc(), F.col("origin").asc_nulls_first(),
        F.col("dest").asc_nulls_first())
    return (routes.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= top)
            .select("year", "month", "rank", "origin", "dest", "n", "avg_arr_delay"))


def airport_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport code and flight date: scheduled movements (as origin or destination),
    departures and arrivals."""
    sides = F.array(
        F.struct(F.col("ORIGIN").alias("airport"),
                 F.col("DEP_TIME").isNotNull().alias("dep"), F.lit(False).alias("arr")),
        F.struct(F.col("DEST").alias("airport"), F.lit(False).alias("dep"),
                 F.col("ARR_TIME").isNotNull().alias("arr")))
    return (time_correct_flights(spark, folder)
            .select(F.col("FL_DATE").alias("fl_date"), F.inline(sides))
            .groupBy("airport", "fl_date")
            .agg(F.count("*").alias("scheduled"), F.count_if("dep").alias("departures"),
                 F.count_if("arr").alias("arrivals"))
            .select("airport", "fl_date", "scheduled", "departures", "arrivals"))


def delay_histogram_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delays per carrier in 15-minute buckets; bucket -15 holds every negative delay
    and bucket 180 every delay of 180 minutes or more."""
    delay = num("DEP_DELAY")
    bucket = F.least(F.greatest(F.floor(delay / 15) * 15, F.lit(-15)), F.lit(180)).cast("int")
    return (time_correct_flights(spark, folder).filter(delay.isNotNull())
            .groupBy(F.col("UNIQUE_CARRIER").alias("carrier"), bucket.alias("bucket_start"))
            .agg(F.count("*").alias("flights")))


def distance_band_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, arrivals and mean arrival delay per 500-mile distance band (3000 and more in
    the last band)."""
    distance = num("DISTANCE")
    band = F.least(F.floor(distance / 500) * 500, F.lit(3000)).cast("int")
    return (time_correct_flights(spark, folder).filter(distance.isNotNull())
            .groupBy(band.alias("band_start"))
            .agg(F.count("*").alias("flights"), F.count(num("ARR_DELAY")).alias("arrived"),
                 F.avg(num("ARR_DELAY")).alias("avg_arr_delay")))


def busiest_hour_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin code, the local scheduled hour with the most departures over the whole period
    (ties to the smallest hour), from the parsed flights."""
    clock = F.col("CRS_DEP_TIME")
    hour = F.substring(clock, 1, 2).try_cast("int")
    hour = F.when(hour == 24, F.lit(0)).otherwise(hour)
    usable = (F.length(clock) >= 4) & clock.rlike("^[0-9]{2}")
    counts = (parse_flight_lines(spark, folder)
              .filter(usable)
              .select(F.col("ORIGIN").alias("origin"), hour.alias("hour"))
              .filter(F.col("hour").between(0, 23))
              .groupBy("origin", "hour").agg(F.count("*").alias("departures")))
    best = F.max(F.struct(F.col("departures"), (-F.col("hour")).alias("neg_hour"))).alias("best")
    return (counts.groupBy("origin").agg(best, F.sum("departures").alias("total"))
            .select("origin", (-F.col("best.neg_hour")).cast("int").alias("hour"),
                    F.col("best.departures").alias("departures"),
                    F.col("total").cast("long").alias("total")))


def carrier_cumulative_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flights per carrier and the running total since its first flight date; the
    running sum is a window over the small (carrier, date) table."""
    daily = (time_correct_flights(spark, folder)
             .groupBy(F.col("UNIQUE_CARRIER").alias("carrier"), F.col("FL_DATE").alias("fl_date"))
             .agg(F.count("*").alias("flights")))
    order = Window.partitionBy("carrier").orderBy(parse_date("fl_date"), "fl_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("flights").over(order).cast("long"))


def airport_rolling_delay(spark: SparkSession, folder: str) -> DataFrame:
    """For every departure with a delay: the count and mean departure delay of departures from
    the same airport version in the hour up to and including it."""
    rows = (time_correct_flights(spark, folder)
            .filter(F.col("DEP_TIME").isNotNull() & num("DEP_DELAY").isNotNull())
            .select("archive", "line_no", F.col("ORIGIN_AIRPORT_SEQ_ID").alias("origin_seq_id"),
                    F.col("DEP_TIME").alias("dep_time"), num("DEP_DELAY").alias("dep_delay")))
    return (rolling_mean(rows, "origin_seq_id", "dep_time", "dep_delay")
            .select("archive", "line_no", "origin_seq_id", "dep_time", "dep_delay", "n",
                    F.col("rolling_avg").alias("rolling_avg_dep_delay")))


def departure_gaps_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Departures of each airport version in time order (ties by archive, then line), with
    their position and the minutes since the previous departure."""
    rows = (time_correct_flights(spark, folder).filter(F.col("DEP_TIME").isNotNull())
            .select("archive", "line_no", F.col("ORIGIN_AIRPORT_SEQ_ID").alias("origin_seq_id"),
                    F.col("DEP_TIME").alias("dep_time")))
    return (ordered_gaps(durable(rows), "origin_seq_id", "dep_time", ["archive", "line_no"])
            .select("archive", "line_no", "origin_seq_id", "dep_time", "seq",
                    F.floor(F.col("gap_seconds") / 60).cast("long").alias("gap_minutes")))


def connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feasible passenger connections per airport and UTC arrival date over the deduplicated
    flights: an arrival followed at the same airport by a departure 30 to 180 minutes later
    that does not fly back to where the arrival came from."""
    from tarmac.plans.events import distinct_flights
    return count_connections(distinct_flights(spark, folder))
