"""sparkclean: data profiling, cleaning and quality scoring as Spark DataFrame jobs.

Every operator takes and returns DataFrames and is built from Spark's own
expressions, joins, aggregates and windows, so the same code runs on a laptop
and on a cluster. The sub-packages are:

- ``functions``: column expressions (missing values, dates, phones, prices, currency, text rendering)
- ``sources``: table readers with declared schemas, defect injectors, batch ingest
- ``operators``: profiling, null handling, deduplication, normalization, casts,
  referential integrity, outliers, keyed edits, graph and similarity operators, sketches
- ``plans``: quality baselines and scores, cleanup jobs, step pipelines and reports
- ``streaming``: Structured Streaming ingest, dedup, upsert and monitoring jobs
"""

__version__ = "0.1.0"
