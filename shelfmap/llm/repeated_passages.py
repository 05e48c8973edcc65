"""Passages that occur more than once, byte by byte, by suffix order.

A passage counts if it has ``length`` bytes or more.  Sorting the suffixes of a whole corpus
isn't needed for that:

1. Every window of ``length`` bytes gets the smallest hash of the 32-byte strings in it.
   Equal windows have it at the same place, and neighbours mostly share theirs, so a text
   becomes a few runs of windows.
2. Only runs whose smallest hash occurs again can hold a repeated window.  Their bytes are
   dealt by that hash, and each task sorts their suffixes by the first ``length`` bytes.
3. In this order, a suffix has an earlier match of that length if the entry before it, which
   is its previous smaller position, starts with the same bytes (its longest previous factor
   is long enough), and a later match if the entry after it does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.byte_text import mixed, prefix_hashes, span_hashes, text_slices
from shelfmap.llm.exact_duplicates import sha256_text
from shelfmap.llm.storage import saved, spread
from shelfmap.sources.tables import read_table

GRAM = 32
LOW = np.uint64(32)
#: Bytes whose suffixes are sorted at once; one hash's runs stay together.
SORT_BYTES = 1 << 20
#: Runs with the same smallest hash from which on single windows are dealt instead.
HOT_RUNS = 20_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours: from the end of one block and the start of the next."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def _window_runs(length: int):
    """``id, least, start, stop``: windows ``start`` to ``stop`` (exclusive) share the place of their smallest hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                if len(data) < length:
                    continue
                sums, at = prefix_hashes(data), np.arange(len(data) - GRAM + 1)
                hashes = span_hashes(sums, at, at + GRAM)
                # The upper half of a hash and its position below: of equal ones the first is the smallest.
                least = _sliding_min(hashes >> LOW << LOW | at.astype(np.uint64), length - GRAM + 1) << LOW >> LOW
                text = np.searchsorted(offsets, np.arange(len(least)), "right") - 1
                inside = np.arange(len(least)) + length <= offsets[text + 1]
                begins = np.flatnonzero(inside & np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
                # A run ends where the next one begins or where its text has no more windows.
                stops = np.minimum(np.append(begins[1:], len(least)), offsets[text[begins] + 1] - length + 1)
                shift = offsets[text[begins]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + text[begins])), pa.array(hashes[least[begins]].view(np.int64)),
                     pa.array(begins - shift), pa.array(stops - shift)], ["id", "least", "start", "stop"])
    return run


def _run_bytes(length: int):
    """The bytes of each run's windows, from a text and the list of its runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = text.encode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["least"] for r in runs], pa.int64()), pa.array([id_] * len(runs), pa.int64()), pa.array([r["start"] for r in runs], pa.int64()),
                     pa.array([data[r["start"]: r["stop"] + length - 1] for r in runs], pa.binary())], ["least", "id", "start", "data"])
    return run


def _joined(found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of each run of covered bytes, from ascending window starts."""
    cuts = np.flatnonzero(np.diff(found) > length)
    return found[np.concatenate([[0], cuts + 1])], found[np.append(cuts, len(found) - 1)] + length


def repeated_starts(parts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each part, the starts of its ``length``-byte strings that also start elsewhere in the parts.

    With ``keep_first``, only those that start earlier.  Suffixes are ranked by their first
    8, 24, 72, ... bytes; the last step joins two overlapping ranks to ``length`` bytes.
    """
    data = np.frombuffer(b"".join(parts) + bytes(8), np.uint8)
    rank = np.zeros(len(data) - 8, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | data[i: len(data) - 8 + i]
    width = 8
    rank = np.unique(rank, return_inverse=True)[1]
    joined = 3 if 3 * len(rank).bit_length() < 64 else 2  # ranks that fit in 64 bits
    while width * 2 <= length:
        key, shift = rank.copy(), 0
        for _ in range(min(joined, length // width) - 1):
            shift += width
            key *= len(rank)
            key[: max(0, len(rank) - shift)] += rank[shift:]
        rank = np.unique(key, return_inverse=True)[1]
        width += shift
    ends = np.cumsum([len(p) for p in parts])
    first = ends - [len(p) for p in parts]
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(first, ends)])
    key = rank[starts] * len(rank) + rank[starts + length - width]
    order = np.argsort(key, kind="stable")  # equal strings stay in order of position
    same = key[order][1:] == key[order][:-1]
    hit = np.append(False, same) if keep_first else np.append(False, same) | np.append(same, False)
    found = np.sort(starts[order[hit]])
    cuts = np.searchsorted(found, ends)
    return [f - a for f, a in zip(np.split(found, cuts[:-1]), first)]


def _sorted_groups(length: int, keep_first: bool):
    """Rows come sorted by smallest hash, id and start; yields ``id, start, stop`` of covered bytes."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        # Equal runs repeat each other whole, so suffixes are sorted for one of each, where others share its hash.
        times = Counter((row[0], row[3]) for row in rows)
        variants = Counter(least for least, _ in times)
        mixed_runs = [key for key in times if variants[key[0]] > 1]
        found = dict(zip(mixed_runs, repeated_starts([data for _, data in mixed_runs], length, keep_first) if mixed_runs else ()))
        out: tuple[list, list, list] = ([], [], [])
        seen = set()
        for least, id_, start, data in rows:
            key = (least, data)
            if key in seen or times[key] > 1 and not keep_first:
                spans = [(0, len(data))]
            else:
                starts = found.get(key, ())
                spans = zip(*_joined(starts, length)) if len(starts) else ()
            seen.add(key)
            for a, b in spans:
                for column, value in zip(out, (id_, start + int(a), start + int(b))):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORT_BYTES and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield search(rows)
    return run


def _window_hashes(length: int):
    """``id, start, hashes``: a hash of every window of a run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for data in batch.column(3).to_pylist():
                at = np.arange(len(data) - length + 1)
                hashes.append(mixed(span_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), at, at + length)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(hashes, pa.list_(pa.int64()))], ["id", "start", "hashes"])
    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text; null spans stand for the whole text."""
    for batch in batches:
        out = []
        for id_, text, whole, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode()
            merged: list[list[int]] = [[0, len(data)]] if whole and data else []
            for span in [] if whole else sorted((s["start"], s["stop"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            kept, at = [], 0
            for start, stop in merged:
                kept.append(data[at:start])
                at = stop
            kept = b"".join([*kept, data[at:]])
            out.append({"doc_id": id_, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(merged),
                        "spans": [{"start": a, "stop": b} for a, b in merged], "kept_bytes": kept})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept_bytes", pa.binary())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = True,
                   hot_runs: int = HOT_RUNS) -> DataFrame:
    """Cut out every byte that a repeated string of ``length`` bytes (32 at least) covers.

    Texts are UTF-8; strings never cross texts, may overlap, and are judged on the input.
    With ``keep_first``, the copy with the smallest id and position stays, else none does.

    Returns ``doc_id, n_bytes, n_removed, n_spans, spans, kept_bytes`` for every input row.
    Null and empty texts have no bytes.  Ids must be unique; rows without an id are returned
    whole and not searched.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    long_ones = texts.where((F.octet_length("text") >= length) & F.col("id").isNotNull())
    digests = saved(long_ones.select("id", sha256_text(F.col("text")).alias("digest")))
    groups = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(digests.join(groups, "digest").select("id", "first"))

    # Of equal texts, only the first is searched.
    runs = saved(long_ones.mapInArrow(_window_runs(length), "id long, least long, start long, stop long")
                 .join(copies.where("id <> first").select("id"), "id", "left_anti"))
    again = runs.groupBy("least").agg(F.count("*").alias("n")).where("n > 1")
    mine = runs.join(again, "least").groupBy("id").agg(F.collect_list(F.struct("least", "start", "stop", "n")).alias("runs"))
    mine = saved(long_ones.join(mine, "id").select("id", "text", "runs"))

    def bytes_of(hot: bool) -> DataFrame:
        chosen = mine.select("id", "text", F.filter("runs", lambda r: r["n"] > hot_runs if hot else r["n"] <= hot_runs).alias("runs"))
        return chosen.where(F.size("runs") > 0).mapInArrow(_run_bytes(length), "least long, id long, start long, data binary")

    found = (spread(bytes_of(False), "least").sortWithinPartitions("least", "id", "start")
             .mapInArrow(_sorted_groups(length, keep_first), "id long, start long, stop long"))
    windows = bytes_of(True).mapInArrow(_window_hashes(length), "id long, start long, hashes array<long>")
    windows = windows.select("id", "start", F.posexplode("hashes").alias("i", "hash")).select("id", "hash", (F.col("start") + F.col("i")).alias("start"))
    twice = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("earliest")).where("n > 1")
    hot = windows.join(twice, "hash").where(F.lit(not keep_first) | (F.struct("id", "start") != F.col("earliest")))
    found = found.union(hot.select("id", "start", F.col("start") + length))

    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    if keep_first:
        marks = copies.where("id <> first").select("id", F.lit(True).alias("whole"))
    else:
        marks = copies.select("id", F.lit(True).alias("whole"))
    marks = saved(marks.join(spans, "id", "full"))
    return texts.join(marks, "id", "left").select("id", "text", F.coalesce("whole", F.lit(False)).alias("whole"), "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,stop:long>>, kept_bytes binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all copies of 400-byte repeats out of all documents, and digest what is left."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), length=400, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
