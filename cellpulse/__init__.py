"""cellpulse: mobile-network telemetry analytics on Apache Spark.

Cell towers publish JSON measurements to a message broker.  This package
archives those messages untouched (Bronze), parses, validates and enriches
them (Silver), and publishes an event table plus 60-second tower and
time-of-day KPI tables (Gold), in batch or as Structured Streaming jobs.
On top of Gold it offers data-quality, registry and network-health reports,
and a seeded, distributed generator of realistic test traffic.

Every transform is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves backfills and live streams
and is planned by Catalyst end to end.
"""

__version__ = "0.1.0"
