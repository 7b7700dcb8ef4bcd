"""ridegrid: fleet telemetry analytics for shared scooters on Apache Spark.

The package turns raw JSONL sensor readings into stored readings, routes
anomalies to an alert store, bills trips, counts grid hotspots, totals daily
revenue, answers the alert dashboard's queries and audits data quality.

Layout:

* ``functions`` -- column helpers (rounding, grid cells, UTC days, wire parsing).
* ``sources``   -- table locations, log-line readers and JSONL writers.
* ``operators`` -- pure DataFrame -> DataFrame steps shared by batch and streaming.
* ``plans``     -- jobs over table folders: ingest, nightly rollups, audits, exports.
* ``streaming`` -- Structured Streaming ingest and live counters.

Any job of ``plans.folder_jobs`` also runs from a shell:
``python -m ridegrid JOB DATA_DIR [--param NAME=VALUE ...]``.
"""

__version__ = "0.1.0"
