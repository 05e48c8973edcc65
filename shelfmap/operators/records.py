"""Alignment records: parsing comma-joined records and publishing per-target documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The twelve fields of an alignment record, in delivery order.
ALIGNMENT_FIELDS = [
    "project_id", "dataset_id", "dataset_name", "dimension_id", "dimension_name", "prediction",
    "aligned_dataset_id", "aligned_dataset_name", "aligned_dim_id", "aligned_dim_name",
    "aligned_prediction", "confidence_level",
]


def records_to_table(lines: DataFrame, col: str = "value", names: list[str] | None = None) -> DataFrame:
    """Split comma-joined records into named, trimmed string columns; missing fields give ''."""
    names = names or ALIGNMENT_FIELDS
    parts = F.split(F.col(col), ",")
    return lines.select(*[F.trim(F.coalesce(F.get(parts, i), F.lit(""))).alias(n) for i, n in enumerate(names)])


def alignment_documents(records: DataFrame) -> DataFrame:
    """One JSON document per target dimension id listing its distinct source dimension ids.

    ``{"aligned_dim_id": id, "sources": [ids ascending]}``; fields are trimmed, rows
    without a target are skipped and an empty source adds nothing.  Sources are made
    distinct per target before they are gathered, so the list is bounded by the
    number of distinct sources, not by rows.
    """
    trimmed = records.select(
        F.trim("aligned_dim_id").alias("aligned_dim_id"), F.trim("dimension_id").alias("source")
    ).where(F.col("aligned_dim_id").isNotNull() & (F.col("aligned_dim_id") != ""))
    src = F.when(F.col("source").isNotNull() & (F.col("source") != ""), F.col("source"))
    pairs = trimmed.select("aligned_dim_id", src.alias("source")).distinct()
    grouped = pairs.groupBy("aligned_dim_id").agg(F.array_sort(F.collect_list("source")).alias("sources"))
    doc = F.to_json(F.struct(F.col("aligned_dim_id"), F.col("sources")))
    return grouped.select("aligned_dim_id", doc.alias("doc"))
