"""Triage analytics for ground-survey probe telemetry on Spark.

Probes that search for buried hazards send JSON readings (position, size,
depth, metal content, a confidence score and the surrounding ground
conditions). This package turns those readings into the reports a clearance
team works from: false alarms separated from probable hazards, each hazard
classed by material, depth and alarm grade, a durable detection history,
running totals and map markers. Every operator is a ``DataFrame -> DataFrame``
function, so the same code serves batch tables and Structured Streaming.

Subpackages:

* ``functions`` -- column-level rules (classes, grades, actions, text forms).
* ``operators`` -- table-level steps built from those rules.
* ``sources``   -- transport records: decoding, document framing, parsing,
  quarantine and schema inference.
* ``plans``     -- complete jobs that read a folder of tables.
* ``streaming`` -- the micro-batch triage job and streaming counters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
