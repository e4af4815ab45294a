"""tillcast: retail order loading, sales reporting and revenue forecasting on Spark.

The package is organised as Spark DataFrame operators:

* ``sources``   -- readers for CSV exports, workbook objects, sheet exports and the warehouse.
* ``functions`` -- column expressions (text parsing, the brand rule, formatting).
* ``operators`` -- ``DataFrame -> DataFrame`` steps: cleaning, star-schema loading,
  reports, time-series features, model preparation, models and forecasts.
* ``plans``     -- whole jobs over a folder of tables, one function per query.
* ``streaming`` -- incremental file ingestion and live KPIs with Structured Streaming.
"""

__version__ = "0.1.0"
