"""Flight-delay analytics and prediction on Spark.

The package turns raw on-time flight records into typed features and summary tables,
answers lookups and paged searches, trains and serves an arrival-delay classifier with
Spark ML, and scores prediction requests in daily batches or as a stream. Every job is
a DataFrame plan: readers in ``sources``, column expressions in ``functions``,
DataFrame-to-DataFrame steps in ``operators``, end-to-end batch jobs in ``plans`` and
Structured Streaming jobs in ``streaming``. ``queries`` exposes each job as a function
of ``(spark, root)`` over a folder of Parquet tables.
"""

__version__ = "0.1.0"
