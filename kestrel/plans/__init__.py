"""End-to-end jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)`` (plus optional keyword
parameters), reads the tables it needs from ``tables_dir`` and returns the
report as a DataFrame. Jobs that store tables write them under the session's
checkpoint folder and return what they stored.
"""
