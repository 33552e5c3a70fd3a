"""Each query with a reference SQL statement returns the same rows as DuckDB over the same
tables, at the smallest scale and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from tarmac.plans import events, flights, ingest, reports
from tarmac.plans.reference_sql import STATEMENTS

from compare import assert_same, duckdb_over

QUERIES = {
    "validate_deliveries": ingest.validate_deliveries,
    "monthly_ingest": ingest.monthly_ingest,
    "clean_landing_lines": ingest.clean_landing_lines,
    "shell_ingest": ingest.shell_ingest,
    "parse_flight_lines": flights.parse_flight_lines,
    "quarantine_bad_lines": flights.quarantine_bad_lines,
    "late_reported_flights": ingest.late_reported_flights,
    "delivery_latency": ingest.delivery_latency,
    "latest_stored_month": ingest.latest_stored_month,
    "airport_zone_dimension": flights.airport_zone_dimension,
    "airport_line_issues": flights.airport_line_issues,
    "time_correct_flights": flights.time_correct_flights,
    "flight_events": events.flight_events,
    "rolled_clock_counts": flights.rolled_clock_counts,
    "carrier_month_delays": reports.carrier_month_delays,
    "route_on_time_rate": reports.route_on_time_rate,
    "airport_hourly_departures": reports.airport_hourly_departures,
    "cancellation_by_carrier_reason": reports.cancellation_by_carrier_reason,
    "diversions_by_origin": reports.diversions_by_origin,
    "taxi_times_by_airport": reports.taxi_times_by_airport,
    "top_delayed_routes": reports.top_delayed_routes,
    "airport_daily_traffic": reports.airport_daily_traffic,
    "delay_histogram_by_carrier": reports.delay_histogram_by_carrier,
    "distance_band_delays": reports.distance_band_delays,
    "busiest_hour_per_airport": reports.busiest_hour_per_airport,
    "carrier_cumulative_flights": reports.carrier_cumulative_flights,
    "event_counts_by_hour": events.event_counts_by_hour,
    "airport_rolling_delay": reports.airport_rolling_delay,
    "departure_gaps_by_airport": reports.departure_gaps_by_airport,
    "distinct_flights": events.distinct_flights,
    "connection_counts": reports.connection_counts,
    "flight_status_upsert": events.flight_status_upsert,
    "carrier_month_over_month": reports.carrier_month_over_month,
    "clock_anomalies": flights.clock_anomalies,
    "missing_airport_flights": flights.missing_airport_flights,
    "airport_version_validity": flights.airport_version_validity,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, small, name):
    assert_same(QUERIES[name](spark, small), duckdb_over(small), STATEMENTS[name])


@pytest.mark.parametrize("name", ["validate_deliveries", "monthly_ingest", "parse_flight_lines",
                                  "quarantine_bad_lines", "airport_zone_dimension",
                                  "airport_line_issues", "shell_ingest", "clean_landing_lines"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), duckdb_over(odd), STATEMENTS[name])
