"""General relational building blocks: projection, filters, ordering, numbering, sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.operators.joins import bounded_broadcast

# Pages ending within this many rows are cut with a per-task top-k; deeper pages use
# the distributed row index so no task has to hold start + limit rows.
SHALLOW_PAGE_ROWS = 100_000


def select_columns(df: DataFrame, cols: list) -> DataFrame:
    """Project by column name or by 0-based position, in the given order."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.select(*names)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value; a null never matches."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()])
    return df.where(cond)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def row_index(df: DataFrame, order: list[Column], out: str = "row_index") -> DataFrame:
    """Gap-free 0-based row numbers over a total order, without a single-task window.

    The rows are range-partitioned by a global sort (a unique tiebreak lets Spark's
    sampler split a very frequent key over several partitions), the sorted data is
    checkpointed so both passes see identical partitions, and each row's number is its
    partition's offset plus its position inside the partition.  Only one count per
    partition reaches the driver.
    """
    tiebreak = "_rix_tb"
    keyed = df.withColumn(tiebreak, F.monotonically_increasing_id())
    ordered = keyed.orderBy(*order, F.col(tiebreak)).checkpoint(eager=True)
    counts = ordered.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    sizes = {r["pid"]: r["count"] for r in counts}
    n_parts = ordered.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]), pid + 1)
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ordered.withColumn(out, offset + local).drop(tiebreak)


def paginate(df: DataFrame, order: list[Column], start: int, limit: int) -> DataFrame:
    """Rows at positions ``[start, start + limit)`` of a total order.

    Shallow pages use ``orderBy().offset().limit()``, which Spark runs as a per-task
    top-k; deep pages filter the distributed row index.  The remaining columns break ties,
    so neighbouring pages never overlap or leave a gap, however they are cut.
    """
    order = [*order, *(F.col(c) for c in df.columns)]
    if start + limit <= SHALLOW_PAGE_ROWS:
        return df.orderBy(*order).offset(start).limit(limit)
    indexed = row_index(df, order, "_page_pos")
    page = indexed.where((F.col("_page_pos") >= start) & (F.col("_page_pos") < start + limit))
    return page.orderBy("_page_pos").drop("_page_pos")


def store_sorted(df: DataFrame, order: list[Column], folder: str, rows_per_block: int = 1_000_000) -> None:
    """Keep a sorted copy for reading pages at any depth: rows with their position, in blocks of equally many."""
    ordered = row_index(df, [*order, *(F.col(c) for c in df.columns)], "_position")
    blocks = ordered.withColumn("_block", F.floor(F.col("_position") / rows_per_block))
    blocks.write.partitionBy("_block").parquet(folder)  # row_index leaves the rows sorted, so blocks are written as they come


def read_page(spark: SparkSession, folder: str, start: int, limit: int, rows_per_block: int = 1_000_000) -> DataFrame:
    """Rows at positions ``[start, start + limit)`` of a copy kept by ``store_sorted``, reading only the blocks that hold them."""
    stored = spark.read.parquet(folder)
    inside = F.col("_block").between(start // rows_per_block, (start + limit - 1) // rows_per_block)
    page = stored.where(inside & (F.col("_position") >= start) & (F.col("_position") < start + limit))
    return page.orderBy("_position").drop("_position", "_block")


def zip_by_position(left: DataFrame, left_order: list[Column], right: DataFrame,
                    right_order: list[Column]) -> DataFrame:
    """Pair the i-th rows of two orderings; unequal lengths raise ``ValueError``."""
    li = row_index(left, left_order, "position")
    ri = row_index(right, right_order, "position")
    n_left, n_right = li.count(), ri.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip tables of {n_left} and {n_right} rows")
    return li.select("position", *[F.col(c).alias(f"left_{c}") for c in left.columns]).join(
        ri.select("position", *[F.col(c).alias(f"right_{c}") for c in right.columns]), "position"
    )


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Number the distinct non-null values of ``col`` 0..k-1 in ascending order and attach them."""
    cats = df.select(col).where(F.col(col).isNotNull()).distinct()
    ids = row_index(cats, [F.col(col)], out).select(col, F.col(out).cast("int").alias(out))
    return df.join(bounded_broadcast(ids), col, "left")


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal right row (nulls equal); left duplicates are all kept."""
    r = right.distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[c]) for c in left.columns])
    return left.join(r, cond, "left_anti")


def seeded_unit(seed: int, *cols) -> Column:
    """A pseudo-random number in [0, 1) that depends only on ``seed`` and the given values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 30)) / float(1 << 30)


def random_split(df: DataFrame, weights: list[float], seed: int, key: list[str], names: list[str]) -> DataFrame:
    """Label each row with a set name; the assignment depends only on the seed and the key."""
    total = float(sum(weights))
    u = seeded_unit(seed, *key)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        label = F.when(u < bound, F.lit(name)).otherwise(label)
    return df.withColumn("set", label)


def random_rekey(df: DataFrame, seed: int, buckets: int, out: str = "salt") -> DataFrame:
    """An int salt in [0, buckets) from the seed and all of the row's values."""
    return df.withColumn(out, F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(buckets)).cast("int"))


def product_reduce(df: DataFrame, col: str, by: list[str], out: str) -> DataFrame:
    """Product of the non-null values per group as a double; 1.0 when all are null."""
    return df.groupBy(*by).agg(F.coalesce(F.product(col), F.lit(1.0)).alias(out))


def summary_stats(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Max, sum, mean and population standard deviation of the non-null, non-NaN values."""
    v = F.when(~F.isnan(col), F.col(col))
    return df.groupBy(*by).agg(
        F.max(v).alias("max_value"),
        F.sum(v).alias("sum_value"),
        F.avg(v).alias("mean_value"),
        F.stddev_pop(v).alias("stddev_pop"),
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows in each input partition, as a skew report."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n"))
