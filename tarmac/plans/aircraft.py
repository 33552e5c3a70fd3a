"""Reports that follow single aircraft from flight to flight.

Windows run per aircraft. An aircraft flies a few times a day and larger data has more aircraft, so
no window grows with the data; flights without a known aircraft leave before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.timeline import late_departures_next_day
from tarmac.plans.events import distinct_flights
from tarmac.plans.reports import is_one, num
from tarmac.sources.tables import read_table

# Longest stay on the ground, in minutes, over which a delay counts as carried on.
LONGEST_TURNAROUND = 180


def aircraft_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flights each known aircraft flew, in order: distinct flights that left and were not
    cancelled, with ``tail_number``, ``leg`` (1-based position among the aircraft's flights) and the
    previous flight's ``prev_dest``, ``prev_arr_time`` and ``prev_arr_delay``."""
    tail = F.upper(F.trim("tail_number"))
    tails = (read_table(spark, folder, "tail_numbers")
             .select("archive", "line_no", tail.alias("tail_number"))
             .where("tail_number not in ('', 'UNKNOWN')").dropDuplicates(["archive", "line_no"]))
    flown = distinct_flights(spark, folder).where(F.col("DEP_TIME").isNotNull()
                                                  & ~is_one("CANCELLED"))
    flights = late_departures_next_day(flown).select(
        "archive", "line_no", "FL_DATE", "ORIGIN", "DEST", "DEP_TIME", "ARR_TIME",
        num("DEP_DELAY").alias("dep_delay"), num("ARR_DELAY").alias("arr_delay"))
    order = Window.partitionBy("tail_number").orderBy("DEP_TIME", "archive", "line_no")
    return flights.join(tails, ["archive", "line_no"]).select(
        "*", F.row_number().over(order).alias("leg"), F.lag("DEST").over(order).alias("prev_dest"),
        F.lag("ARR_TIME").over(order).alias("prev_arr_time"),
        F.lag("arr_delay").over(order).alias("prev_arr_delay"))


def delay_propagation_by_tail(spark: SparkSession, folder: str) -> DataFrame:
    """For each flight that follows another of the same aircraft: the delay it took over, and the
    number of flights in unbroken succession, up to this one, that took over a delay.

    A flight takes over the lesser of the earlier arrival delay and its own departure delay if both
    are above 0, it leaves from where the aircraft arrived, and the stay on the ground was 0 to 180
    minutes."""
    ground = F.floor((F.unix_seconds("DEP_TIME") - F.unix_seconds("prev_arr_time")) / 60)
    passed_on = ((F.col("prev_arr_delay") > 0) & (F.col("dep_delay") > 0)
                 & (F.col("prev_dest") == F.col("ORIGIN"))
                 & F.col("ground_minutes").between(0, LONGEST_TURNAROUND))
    flights = (aircraft_flights(spark, folder).withColumn("ground_minutes", ground.cast("long"))
               .withColumn("carried_delay", F.when(passed_on, F.least("prev_arr_delay", "dep_delay"))
                           .otherwise(F.lit(0.0))))
    so_far = Window.partitionBy("tail_number").orderBy("leg").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last_without = F.max(F.when(F.col("carried_delay") == 0, F.col("leg"))).over(so_far)
    return (flights.withColumn("chain", (F.col("leg") - last_without).cast("long"))
            .where("leg > 1")
            .select("tail_number", "archive", "line_no", F.col("prev_arr_delay").alias("arr_delay"),
                    "dep_delay", "ground_minutes", "carried_delay", "chain"))


def aircraft_daily_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """The legs each aircraft flew per flight date, in order as ``ORIGIN-DEST``, and how many of them
    do not start where the aircraft's previous flight ended. An unknown airport breaks the path."""
    broken = (F.col("leg") > 1) & ~F.coalesce(F.col("ORIGIN") == F.col("prev_dest"), F.lit(False))
    text = F.concat(F.coalesce("ORIGIN", F.lit("")), F.lit("-"), F.coalesce("DEST", F.lit("")))
    legs = F.array_sort(F.collect_list(F.struct("leg", text.alias("text"))))
    return (aircraft_flights(spark, folder)
            .groupBy("tail_number", F.col("FL_DATE").alias("fl_date"))
            .agg(F.count("*").alias("legs"), legs.getField("text").alias("route"),
                 F.count_if(broken).alias("breaks")))
