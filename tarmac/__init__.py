"""tarmac: booking analytics and a schema-agnostic JSON loader on Apache Spark.

The package turns raw booking and airport tables, and JSON files landed in an
inbox, into checked, analytics-ready tables. Everything is expressed with the
DataFrame API so that Catalyst plans the scans, joins and aggregates.

Sub-packages:

* ``functions``  Column expressions: JSON access, timestamps, aggregates.
* ``operators``  DataFrame -> DataFrame building blocks (lookups, checks,
  normalisation, graph, sketches, learning).
* ``sources``    Reading raw tables and landed JSON files, storing tables.
* ``plans``      The booking models, reports, checks and the refresh job.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
