"""Exact duplicates, combined in three steps so that no group of copies lands in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.sources.tables import read_table


def sha256_text(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 8,
                     digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Find for every document the row with the largest id among those with the same text.

    Copies are combined where they are read, then by digest and one of ``salts`` salts, and
    the winners of all salts once more by digest.  Each step groups by the text itself as
    well, so texts that only share a digest stay apart.  Rows then find their group by the
    SHA-256 of the text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.  Null
    counts as an empty text.  A row without an id is never the one that stays, unless its
    whole group has none: then all its rows have a null ``keep_id`` and are not kept.  Rows
    that repeat the id that stays are all kept.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    salted = (rows.withColumn("digest", digest(F.col("text")))
              .groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .select(sha256_text(F.col("text")).alias("text_sha256"), "keep_id", "group_size"))
    return (rows.select("doc_id", sha256_text(F.col("text")).alias("text_sha256")).join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same result, stated with one window per text.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
