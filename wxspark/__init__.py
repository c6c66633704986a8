"""wxspark: weather-history analytics on Spark.

The package turns landed weather payloads, observation history, a location
cache and an archive manifest into DataFrame and Structured Streaming jobs.
Every public function takes and returns DataFrames (or writes and reads
Parquet folders); nothing collects data rows to the driver.

Sub-packages:

* ``functions`` - column expressions: units, times, text labels, ordering.
* ``sources``   - readers and writers: archive, landed documents, JSON history.
* ``operators`` - table operations: history reads, aggregates, series,
  location resolution, manifest reconciliation, users.
* ``streaming`` - continuous recording and throttling of landed feeds.
* ``plans``     - ready-to-run jobs over a folder of tables, one per report.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
