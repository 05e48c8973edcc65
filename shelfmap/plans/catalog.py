"""Jobs over delivered headers and alignment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.operators import records as rec
from shelfmap.operators.relational import subtract_rows as _subtract
from shelfmap.sources.catalog import write_folder
from shelfmap.sources.tables import read_table


def alignment_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the alignment records into twelve trimmed fields and write one JSON document per target."""
    records = read_table(spark, tables_dir, "alignment_records")
    parsed = records.select(*[F.trim(c).alias(c) for c in rec.ALIGNMENT_FIELDS])
    return write_folder(spark, rec.alignment_documents(parsed), "alignment_documents")


def subtract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_table(spark, tables_dir, "column_catalog")
    return _subtract(catalog, catalog.where(F.col("data_type") == "string"))


def describe_tables(spark: SparkSession, tables_dir: str, only_type: str | None = None,
                    tables=("store_rawdata", "nan_items", "gt_modules", "copy_requests")) -> DataFrame:
    """Column names and Spark type names of the tables, optionally of one type only.

    Only schemas are read; the result is a small catalog table.
    """
    rows = []
    for t in tables:
        for pos, (name, dtype) in enumerate(read_table(spark, tables_dir, t).dtypes):
            if only_type is None or dtype == only_type:
                rows.append((t, pos, name, dtype))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def describe_string_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_tables(spark, tables_dir, "string")


# Reference SQL: one document per target with its distinct source ids.
ALIGNMENT_PUBLISH_SQL = """
WITH t AS (SELECT trim(aligned_dim_id) AS a, trim(dimension_id) AS s FROM alignment_records
           WHERE trim(aligned_dim_id) <> '')
SELECT a AS aligned_dim_id,
       to_json({'aligned_dim_id': a,
                'sources': coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s <> '')), CAST([] AS VARCHAR[]))})::VARCHAR
         AS doc
FROM t GROUP BY a
"""

# Reference SQL: left rows with no null-safe equal right row.
SUBTRACT_ROWS_SQL = """
SELECT l.* FROM column_catalog l
WHERE NOT EXISTS (
  SELECT 1 FROM column_catalog r WHERE r.data_type = 'string'
    AND r.dataset_id IS NOT DISTINCT FROM l.dataset_id AND r.position IS NOT DISTINCT FROM l.position
    AND r.column_name IS NOT DISTINCT FROM l.column_name AND r.data_type IS NOT DISTINCT FROM l.data_type
    AND r.dataset_name IS NOT DISTINCT FROM l.dataset_name)
"""
