"""flightdeck: airline flight and ground operations on Spark.

Validated ingest, operational reports, load-balanced resource assignment and
flight-phase tracking over aircraft telemetry, written as DataFrame functions
that Catalyst plans and a cluster runs.

Layout:

* ``functions``  column expressions and small reusable DataFrame steps
  (great-circle distance, row keys, ordered look-backs that survive hot keys).
* ``sources``    readers and writers: the table catalog, CSV ingest, typed
  coercion, appends, keyed updates and snapshot switching.
* ``operators``  the domain operators: reports, integrity checks, deletes,
  assignment, telemetry rules, planning steps and the described-only rules.
* ``streaming``  the telemetry rules on Structured Streaming.
* ``plans``      one job per named query, taking ``(spark, root)`` where
  ``root`` is the folder that holds the tables as Parquet.
"""

__version__ = "0.1.0"
