"""tallyline: order reconciliation between a web store and its warehouse, on Spark.

The package answers one operational question at any data size: which order
lines is the warehouse still due to ship although the store has already
cancelled or closed the order?  Around that question it offers the report
ingestion, data-quality, paging, roll-up, backfill and streaming jobs a data
team needs to run it every day.

Layout:

* ``functions`` -- column expressions (timestamp parsing, quantity
  truncation, key normalisation, CSV text handling).
* ``sources``   -- readers: landed tables, CSV payloads, CSV files, JDBC.
* ``operators`` -- reusable DataFrame -> DataFrame steps (windows, joins,
  gapless numbering, paging).
* ``sinks``     -- CSV publication and run manifests.
* ``plans``     -- the jobs themselves, each a function of
  ``(spark, data_dir, **params)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
