"""Intermediate results that outlive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.session import ensure_checkpoint_dir

#: A table of a few numbers per row is sent to every executor up to this many rows (a few
#: dozen MB); a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def narrow_side(df: DataFrame) -> DataFrame:
    """Mark a saved table of a few numbers per row for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows that are small but costly to work on over as many tasks as a shuffle has.

    Adaptive execution would otherwise merge them into few tasks by their size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
