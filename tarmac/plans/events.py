"""Event jobs: corrected flights to departed/arrived events, text files and the typed table;
deduplicated flights and the per-flight status table.

The local job writes corrected flights and events as text; the cloud job writes flights as text
and loads events into a typed 36-column table. Both compute the corrected flights once: the
flight set is checkpointed to the shared working folder and feeds both sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import hour_start, parse_date
from tarmac.operators.events import ARRIVED, event_text_lines, flight_events as expand_events
from tarmac.operators.events import typed_event_rows
from tarmac.operators.upsert import merge_into
from tarmac.plans.flights import corrected_flights, flight_text_lines, time_correct_flights
from tarmac.schema import CORRECTED_FIELDS, FLIGHT_KEY
from tarmac.sources import tables
from tarmac.sources.sinks import (EVENT_MONTH, clear_partitions, replace_partitions,
                                  with_event_month, write_event_table, write_text_lines)


def flight_events(spark: SparkSession, folder: str) -> DataFrame:
    """Departed and arrived events of every corrected flight, with archive and line_no."""
    return expand_events(time_correct_flights(spark, folder))


def flight_events_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the typed 36-column event table."""
    return typed_event_rows(flight_events(spark, folder))


def run_flight_events(spark: SparkSession, folder: str, flights_out: str, events_out: str
                      ) -> None:
    """The local job: corrected flights and their events, both written as text lines. The
    corrected flights are computed once and checkpointed for both outputs."""
    tables.shared_dir(spark)
    flights = time_correct_flights(spark, folder).transform(tables.durable)
    write_text_lines(flight_text_lines(flights), flights_out)
    write_text_lines(event_text_lines(expand_events(flights)), events_out)


def run_flight_events_table(spark: SparkSession, folder: str, flights_out: str,
                            table: str | None = None, table_path: str | None = None) -> None:
    """The cloud job: corrected flights as text, and their events loaded into the typed event
    table, which is created if absent and whose contents each run replaces."""
    tables.shared_dir(spark)
    flights = time_correct_flights(spark, folder).transform(tables.durable)
    write_text_lines(flight_text_lines(flights), flights_out)
    write_event_table(typed_event_rows(expand_events(flights)), table=table, path=table_path)


def reprocess_month_events(spark: SparkSession, folder: str, year: int | None = None,
                           month: int | None = None) -> DataFrame:
    """The typed event rows of flights whose FL_DATE lies in one month, from the published lines
    as they are now (late-reported flights count in their own month); by default the month after
    the latest stored month."""
    if year is None or month is None:
        from tarmac.plans.ingest import default_month
        year, month = default_month(spark, folder)
    d = parse_date("FL_DATE")
    flights = time_correct_flights(spark, folder).filter(
        (F.year(d) == year) & (F.month(d) == month))
    return typed_event_rows(expand_events(flights))


def run_reprocess_month(spark: SparkSession, folder: str, table_path: str, year: int,
                        month: int) -> None:
    """Replace only one flight month of the event table that ``run_flight_events_table`` writes;
    every other month stays as it was, and a month without events ends up empty. Running it twice
    equals running it once."""
    replace_event_month(reprocess_month_events(spark, folder, year, month), table_path, year, month)


def replace_event_month(rows: DataFrame, table_path: str, year: int, month: int) -> None:
    """Put ``rows`` in the place of one flight month of the event table at ``table_path``."""
    tables.shared_dir(rows.sparkSession)
    rows = with_event_month(rows).transform(tables.durable)
    if rows.isEmpty():
        clear_partitions(table_path, rows, [{EVENT_MONTH: f"{year:04d}-{month:02d}"}])
    else:
        replace_partitions(rows, table_path, [EVENT_MONTH])


# ---------------------------------------------------------------------------------------------
# One row per flight
# ---------------------------------------------------------------------------------------------

def latest_version_per_flight(flights: DataFrame) -> DataFrame:
    """One row per flight key (nulls in the key compare equal): the row with the greatest
    ``(landed_at, archive, line_no)``, plus ``copies``, the number of rows with that key.
    A grouped aggregate with map-side partial aggregation; keys are near-unique, so no key is
    hot."""
    rest = [c for c in CORRECTED_FIELDS if c not in FLIGHT_KEY]
    best = F.max(F.struct(F.col("landed_at"), F.col("archive"), F.col("line_no"),
                          *[F.col(c) for c in rest])).alias("best")
    grouped = flights.groupBy(*FLIGHT_KEY).agg(best, F.count("*").alias("copies"))
    return grouped.select(*FLIGHT_KEY, *[F.col(f"best.{c}").alias(c) for c in rest],
                          F.col("best.archive").alias("archive"),
                          F.col("best.line_no").alias("line_no"), "copies") \
        .select(*CORRECTED_FIELDS, "archive", "line_no", "copies")


def distinct_flights(spark: SparkSession, folder: str) -> DataFrame:
    """One corrected row per flight, keeping its most recently delivered version."""
    flights = corrected_flights(spark, folder, keep=("archive", "line_no", "landed_at"))
    return latest_version_per_flight(flights)


def run_distinct_flights(spark: SparkSession, folder: str, path: str, n_buckets: int = 64
                         ) -> None:
    """Write the deduplicated flights as a table keyed by the flight key (bucketed by a hash of
    the key, so later keyed joins and merges touch only the buckets they need)."""
    from tarmac.operators.upsert import key_bucket
    rows = distinct_flights(spark, folder)
    (rows.withColumn("bucket", key_bucket(FLIGHT_KEY, n_buckets)).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


STATUS_COLUMNS = FLIGHT_KEY + ["status", "status_time", "dep_time", "arr_time", "dep_delay",
                               "arr_delay"]


def status_updates(events: DataFrame) -> DataFrame:
    """Each event as a candidate status row of its flight."""
    arrived = F.col("EVENT") == ARRIVED
    return events.select(
        *FLIGHT_KEY, F.col("EVENT").alias("status"), F.col("NOTIFY_TIME").alias("status_time"),
        F.col("DEP_TIME").alias("dep_time"),
        F.when(arrived, F.col("ARR_TIME")).alias("arr_time"),
        F.col("DEP_DELAY").cast("double").alias("dep_delay"),
        F.when(arrived, F.col("ARR_DELAY").cast("double")).alias("arr_delay"))


def reduce_status(rows: DataFrame) -> DataFrame:
    """One status row per flight key: an arrival beats a departure; among equals the greatest
    row wins, so the result does not depend on order, batching or replays."""
    rank = F.when(F.col("status") == ARRIVED, F.lit(2)).otherwise(F.lit(1))
    best = F.max(F.struct(rank.alias("_rank"), *[F.col(c) for c in STATUS_COLUMNS
                                                 if c not in FLIGHT_KEY])).alias("best")
    return rows.groupBy(*FLIGHT_KEY).agg(best).select(
        *FLIGHT_KEY, *[F.col(f"best.{c}").alias(c) for c in STATUS_COLUMNS if c not in FLIGHT_KEY])


def flight_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The per-flight status table over the events of the deduplicated flights: one row per
    flight key with at least one event."""
    events = expand_events(distinct_flights(spark, folder))
    return reduce_status(status_updates(events))


def run_flight_status_upsert(spark: SparkSession, events: DataFrame, table_path: str,
                             n_buckets: int = 64) -> None:
    """Merge a batch of events into the status table at ``table_path``: matched flights are
    updated, new ones inserted, no key duplicated; re-applying a batch changes nothing."""
    merge_into(spark, status_updates(events), table_path, FLIGHT_KEY, reduce_status, n_buckets)


def event_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Departed and arrived events per UTC hour of NOTIFY_TIME: the load an event consumer
    sees. Only the two notify times are projected from the corrected flights, so the other
    event fields are never built; the count is partially aggregated before the shuffle."""
    flights = time_correct_flights(spark, folder)
    kinds = F.array(F.struct(F.lit("departed").alias("event"), F.col("DEP_TIME").alias("t")),
                    F.struct(F.lit(ARRIVED).alias("event"), F.col("ARR_TIME").alias("t")))
    events = flights.select(F.inline(kinds)).filter(F.col("t").isNotNull())
    return (events.groupBy(hour_start("t").alias("hour"), "event")
            .agg(F.count("*").alias("events")))
