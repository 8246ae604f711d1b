"""roadpulse: road-traffic, weather and pipeline-log analytics on Spark.

The package turns map, routing, flow and weather service replies into a road
catalogue and linked traffic and weather tables, and turns application and
scheduler logs into dashboard series, error rates and service-health figures.

Every job is a ``DataFrame -> DataFrame`` transformation built from Spark's
DataFrame API, shared by batch and Structured Streaming.

Sub-packages:

* ``sources``   - reading the raw tables, broker records, log files, exports.
* ``functions`` - column expressions (geodesy, reply parsing, log parsing).
* ``operators`` - reusable DataFrame operators (route thinning, trailing
  window counts, reset streaks, keyed appends, spatial range join).
* ``plans``     - the jobs themselves, one module per area.
* ``streaming`` - the continuous versions of the ingest and metric jobs.
"""

__version__ = "0.1.0"
