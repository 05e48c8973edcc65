"""Publishing results as catalog tables without deleting earlier data.

Each run writes its rows to a fresh folder under the shared checkpoint folder; the
named table is then created on that folder, or re-pointed to it with
``ALTER TABLE ... SET LOCATION``.  A rerun therefore replaces what readers of the
table see, atomically, and nothing is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmap.session import work_path


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and make ``table`` point at it; returns the table."""
    folder = work_path(spark, table.replace(".", "_"))
    df.write.format(fmt).save(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quoted(table)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source=fmt)
    return spark.table(table)


def write_folder(spark: SparkSession, df: DataFrame, label: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Used where a job's result is a written table; reading it back also cuts lineage.
    """
    folder = work_path(spark, label)
    df.write.format(fmt).save(folder)
    return spark.read.format(fmt).load(folder)
