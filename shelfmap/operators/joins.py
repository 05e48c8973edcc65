"""Join helpers: size-checked broadcasts and lookups against small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on an explicit hint.  Beyond it
# the join is left to the planner (sort-merge with AQE skew handling).
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large side.
    Above the bound the DataFrame is returned unchanged and Spark plans a shuffle
    join (with AQE skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a proven upper bound of its row count is within ``max_rows``."""
    return F.broadcast(df) if row_bound <= max_rows else df


def lookup_join(df: DataFrame, mapping: DataFrame, on: str, value: str, out: str,
                default: str | None = None) -> DataFrame:
    """Map ``df[on]`` through a small ``(on, value)`` table, falling back to ``default``."""
    small = bounded_broadcast(mapping.select(F.col(on).alias("_lk_key"), F.col(value).alias("_lk_val")))
    joined = df.join(small, df[on] == small["_lk_key"], "left")
    fill: Column = F.coalesce(F.col("_lk_val"), F.lit(default)) if default is not None else F.col("_lk_val")
    return joined.withColumn(out, fill).drop("_lk_key", "_lk_val")
