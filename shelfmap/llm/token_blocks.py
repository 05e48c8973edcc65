"""Token ids on disk: fixed-width bit packing in blocks that can be read on their own.

A token store is a folder with two Parquet tables.  ``blocks`` has a row for each run of
documents: its shard and number, the offset of its first id in the shard, the bits per id,
the documents' ids and sizes, and all token ids packed with the fewest bits that hold the
vocabulary.  ``shards`` has the offset of each shard in the whole store.  A position is
found by these offsets, and a block is unpacked by numpy without a loop.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmap.llm.segments import SegmentTable, encoded_slices
from shelfmap.session import work_path
from shelfmap.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def packed(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits in a row, lowest bit first."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpacked(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of packed data; only their bytes are read."""
    first = start * bits // 8
    flat = np.unpackbits(np.frombuffer(data, np.uint8)[first: -(-stop * bits // 8)], bitorder="little")
    each = np.zeros((stop - start, 32), np.uint8)
    each[:, :bits] = flat[start * bits - 8 * first:][: (stop - start) * bits].reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


@lru_cache(maxsize=1)
def segment_table(tokenizer_json: str) -> tuple[SegmentTable, int]:
    """A tokenizer's table of segments and its largest id; a Python worker keeps them for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    encode = lambda segments: [x.ids for x in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]
    return SegmentTable(encode), tokenizer.get_vocab_size() - 1


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, add ``end_id``, and write the ids to ``path`` in ascending order of ``id_col``.

    Null and empty texts are written as the end id alone, rows without an id come first, and
    rows that repeat an id are written one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, largest = segment_table(tokenizer_json)
        bits = max(largest, end_id).bit_length()
        shard, number, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, end, ids, counts in encoded_slices(table, batch.column(1)):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": number, "first": first, "bits": bits, "ids": batch.column(0)[row:end].to_pylist(),
                    "sizes": (counts + 1).tolist(), "packed": packed(ids, bits)}], schema=schema)
                number, first = number + 1, first + len(ids)

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
                        ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("packed", pa.binary())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        run, "shard int, block int, first long, bits int, ids array<long>, sizes array<long>, packed binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    sizes = (docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("shard")
             .agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n_ids")))
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")  # over one row per shard
    sizes.select("shard", "n_ids", before.alias("shard_start")).coalesce(1).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Every document of a token store: ``doc_id, start, n_tokens`` and its ``ids``.

    ``start`` counts the ids of all documents before it.  With ``digest``, the ids' CRC-32 (as
    little-endian unsigned 32-bit integers) comes in their place as ``ids_crc32``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.cumsum(block["sizes"])
                ids = unpacked(block["packed"], block["bits"], 0, int(ends[-1]))
                each = np.split(ids, ends[:-1])
                value = pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64()) if digest else pa.array(each, pa.list_(pa.uint32())).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["ids"], pa.int64()), pa.array(block["shard_start"] + block["first"] + ends - block["sizes"]),
                    pa.array(block["sizes"], pa.int64()), value], ["doc_id", "start", "n_tokens", column])
    column, kind = ("ids_crc32", "long") if digest else ("ids", "array<int>")
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")  # a row per shard
    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {column} {kind}")


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of the whole store, from the blocks that hold them."""
    n = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    at = F.col("shard_start") + F.col("first")
    blocks = (spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")
              .select(at.alias("at"), n.alias("n"), "bits", "packed").where((F.col("at") < stop) & (F.col("at") + F.col("n") > start)))
    return np.concatenate([np.zeros(0, np.uint32), *(
        unpacked(b["packed"], b["bits"], max(0, start - b["at"]), min(b["n"], stop - b["at"])) for b in blocks.orderBy("at").toLocalIterator())])


def token_store(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store in the shared folder and read it back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "token-store")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_tokens(spark, path, digest=True)
