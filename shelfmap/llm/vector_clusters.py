"""Clusters of vectors around centroids, with distances from bit counts.

Components become whole numbers.  Plane ``p`` of a vector holds bit ``p`` of its 64 components
as one 64-bit word, so the dot product of two vectors is the sum of the bit counts of
``plane & plane``, each weighted by the powers of two of its planes.  All distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.storage import saved
from shelfmap.sources.tables import read_table

SIZE = 64
#: Whole-number components lie below this in size, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


def planes_of(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits, in two's complement, of rows of 64 whole numbers, one 64-bit word for each."""
    bits = (numbers[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2).view(np.uint64)[:, :, 0]


def numbers_of(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``planes_of`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2)
    return np.einsum("npi,p->ni", bits, plane_weights(planes.shape[1]))


def plane_weights(planes: int) -> np.ndarray:
    """What a bit counts in each plane; the highest is the sign."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every vector to every centroid, both given as planes."""
    v, c = plane_weights(vectors.shape[1]), plane_weights(centroids.shape[1])

    def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        for i in range(a.shape[1]):
            for j in range(b.shape[1]):
                total += np.bitwise_count(a[:, i] & b[:, j]) * (v[i] * c[j])
        return total

    own = dots(vectors, vectors)
    return np.stack([own - 2 * dots(vectors, centroid[None]) + dots(centroid[None], centroid[None]) for centroid in centroids], 1)


def _packed(planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            packed = planes_of(numbers, planes).astype("<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in packed], pa.binary())], ["vec_id", "planes"])
    return run


def _unpacked(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, planes)


def _cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign vectors to their nearest centroids, and count and add them up per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), SIZE), np.int64)
        for batch in batches:
            vectors = _unpacked(batch.column(1), centroids.shape[1])
            nearest = squared_distances(vectors, centroids).argmin(1)
            counts += np.bincount(nearest, minlength=len(centroids))
            numbers = numbers_of(vectors)
            for c in np.unique(nearest):
                sums[c] += numbers[nearest == c].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_unpacked(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(distances.argmin(1).astype(np.int32)), pa.array(distances.min(1))], ["vec_id", "cluster", "distance"])
    return run


def vector_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    Works on ``floor(scale * component)``.  Vectors without exactly 64 components, or with
    null, infinite or undefined ones, are left out.  The first centroids are the vectors with
    the smallest SHA-256 of ``seed:id`` (fewer if there are fewer vectors; for a repeated id,
    by components).  Each round sends every vector to the nearest centroid, the first of equally near ones,
    and moves centroids to the rounded-down mean of their vectors; one without vectors stays.

    Returns a row per vector: ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all), and ``centroid_sha256``, a
    digest of its centroid's components.  Rows without an id take part, and rows may repeat one.
    A component of 2^27 or more after scaling is an error, since squared distances
    would no longer fit in 64 bits.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector_col) == SIZE) & F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    fits = F.forall(vector_col, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    numbers = (vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"),
                                            F.when(fits, whole).otherwise(F.raise_error(F.lit("a vector has too large a component"))).alias("numbers")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    widest = numbers.agg(F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers")))).first()[0]
    planes = int(widest or 0).bit_length() + 1
    packed = saved(numbers.mapInArrow(_packed(planes), "vec_id long, planes binary"))
    first = numbers.select(order.alias("order"), "numbers").orderBy("order", "numbers").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["numbers"] for row in first], np.int64)
    for _ in range(rounds):
        parts = packed.mapInArrow(_cluster_sums(planes_of(centroids, planes)), "cluster int, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(SIZE))).alias("sums")).where("n > 0")
        for row in totals.collect():
            centroids[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    assigned = saved(packed.mapInArrow(_assigned(planes_of(centroids, planes)), "vec_id long, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = F.broadcast(spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                              "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return assigned.join(facts, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, among 16."""
    return vector_clusters(read_table(spark, tables_dir, "embeddings"))
