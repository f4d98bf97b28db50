"""kestrel: text classification, regression and table preparation as Spark jobs.

The package is organised by role:

* ``sources``   - readers that turn raw tables (messages, house-price text
  lines, student rows and JSON batches) into typed DataFrames;
* ``functions`` - column expressions shared by many jobs (tokenising, number
  validation, null-safe ratios);
* ``operators`` - distributed building blocks: ordered splits, counting,
  Naive Bayes, regression fits, evaluation metrics and sketches;
* ``plans``     - end-to-end jobs over a folder of Parquet tables, one function
  of ``(spark, tables_dir)`` per report;
* ``streaming`` - Structured Streaming versions of the ingestion and scoring
  jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
