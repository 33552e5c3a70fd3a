"""tarmac: airline on-time data pipelines on Spark.

The package turns monthly on-time archives into analysis-ready tables:

* ``plans.ingest``   cleans, validates and publishes delivered archives;
* ``plans.flights``  parses published lines, zones airports and converts clocks to UTC;
* ``plans.events``   expands flights into departed / arrived events and loads event tables;
* ``plans.reports``  aggregates, windows, sketches, samples and models over corrected flights;
* ``plans.network``  graph analytics over the route network;
* ``streaming``      the same jobs as restartable Structured Streaming queries.

Every public query takes ``(spark, folder)`` where ``folder`` holds the input tables as Parquet
(``flight_lines``, ``airport_lines``, ``zone_polygons``, ``store_objects``, ``ingest_requests``)
and returns a DataFrame; jobs that write take their output locations as arguments.
"""
