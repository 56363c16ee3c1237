"""minecart: competition-style predictive modelling on Spark.

The package turns raw e-commerce competition tables (a category tree, a goods
catalog, members, a client behaviour log, a trade change feed, labelled
samples and reviews) into clean tables, label-safe features, validation
splits, models, metrics and submissions, all as Spark DataFrame jobs.

Layout:
  sources/    declared-schema readers, event cleaning, trade change merging
  functions/  column expressions: UTC calendar helpers, hashing, text rules
  operators/  reusable DataFrame operators (sessions, encoders, metrics, ...)
  plans/      named jobs that read a table folder and return a DataFrame
  streaming/  Structured Streaming versions of the ingest and merge jobs
"""

__version__ = "0.1.0"
