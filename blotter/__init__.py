"""blotter: incident-record analytics and arrest prediction on Spark.

The package is organised by role:

* ``blotter.sources``   -- reading the incident tables, raw CSV exports and dictionaries
* ``blotter.functions`` -- column expressions (date parsing, text repair, keyed hashing, geo)
* ``blotter.operators`` -- ``DataFrame -> DataFrame`` building blocks (summaries, snapshots,
  quality checks, sampling, features, models, metrics)
* ``blotter.plans``     -- whole jobs over a folder of tables, including resumable batch jobs
* ``blotter.streaming`` -- Structured Streaming versions of the change-feed and ingest jobs

Every operator takes the caller's ``SparkSession``/``DataFrame``; nothing in the library
creates or stops a session.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
