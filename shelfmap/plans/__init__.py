"""End-to-end jobs over the warehouse tables.

Every job is a function ``job(spark, tables_dir)`` that reads the tables it needs
from ``tables_dir`` (one Parquet folder per table) and returns the result DataFrame.
"""
