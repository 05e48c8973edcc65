"""Hierarchy jobs over the wide hierarchy extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmap.operators import warehouse as wh
from shelfmap.sources.catalog import write_folder
from shelfmap.sources.tables import read_table


def hierarchy_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.hierarchy_levels(read_table(spark, tables_dir, "hierarchy_rows"))


def hierarchy_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hierarchy row with a SHA-256 key per named level column; written as a table."""
    indexed = wh.hierarchy_index(read_table(spark, tables_dir, "hierarchy_rows"))
    return write_folder(spark, indexed, "hierarchy_indexed")


_LONG = """
SELECT 'market' AS dimension, market_hier_name AS hierarchy, market_hier_lvl AS level, market_level_code AS code
FROM hierarchy_rows
UNION ALL
SELECT 'product', product_hier_name, product_hier_lvl, product_level_code FROM hierarchy_rows
"""

# Reference SQL for the ordered levels of every hierarchy.
HIERARCHY_LEVELS_SQL = f"""
WITH l AS (SELECT * FROM ({_LONG}) WHERE hierarchy IS NOT NULL AND level IS NOT NULL),
pl AS (SELECT dimension, hierarchy, level, min(TRY_CAST(code AS DECIMAL(38, 10))) AS num, min(code) AS str,
              bool_and(TRY_CAST(code AS DECIMAL(38, 10)) IS NOT NULL) AS isnum
       FROM l GROUP BY ALL),
h AS (SELECT dimension, hierarchy, bool_and(isnum) AS allnum FROM pl GROUP BY ALL)
SELECT pl.dimension, pl.hierarchy,
       list(level ORDER BY CASE WHEN h.allnum THEN num END, CASE WHEN NOT h.allnum THEN str END, level) AS levels
FROM pl JOIN h USING (dimension, hierarchy) GROUP BY pl.dimension, pl.hierarchy
"""

# Reference SQL for the hash keys of the level columns.
HIERARCHY_INDEX_SQL = """
SELECT *, coalesce(sha256(area), '') AS area_idx, coalesce(sha256(brand), '') AS brand_idx,
       coalesce(sha256(category), '') AS category_idx, coalesce(sha256(channel), '') AS channel_idx,
       coalesce(sha256(outlet), '') AS outlet_idx, coalesce(sha256(sku), '') AS sku_idx
FROM hierarchy_rows
"""
