"""Byte-level BPE: texts to token ids and back, by a file of ranked byte strings.

Tasks split their texts and number the distinct words of each few megabytes.  Spark's
higher-order functions then fold the ranked merges over the bytes of each distinct word,
and every text gathers the ids of its words from the same row, so nothing is shuffled.
A fold's work grows with the square of a word's length, so it starts from bytes whose
undisputed pairs are joined (see ``PairTables``).
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.byte_text import text_slices
from shelfmap.llm.segments import SegmentTable
from shelfmap.sources.tables import read_table

#: How texts are split before merging; published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text whose distinct words are merged together; a longer text is handled alone.
GROUP_BYTES = 8 << 20
#: Words of more bytes than this are merged by tiktoken: a fold's work grows with the square of the length.
LONG_WORD = 128
#: Small maps that hold the merges: Spark looks up a map's keys one after the other.
MERGE_MAPS = 65_521
#: Ids are below this; two neighbours make the key ``left * ID_LIMIT + right``.
ID_LIMIT = 1 << 31


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each byte string: lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


class PairTables:
    """Joins two neighbouring bytes where no merge of a lower rank could ever take one of them.

    Any other merge of the left byte makes a piece that ends with the byte before it and itself,
    and any other merge of the right byte one that begins with itself and the byte after it.  If
    all such pieces rank behind the pair, the pair is merged before them, whatever the rest of
    the word is.  Two pairs that overlap can't both meet this.
    """

    EDGE = 256  #: stands for the neighbour that the first and the last byte of a word lack

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.pair, self.ending, self.beginning = (np.full((257, 257), ID_LIMIT) for _ in range(3))
        for piece, rank in ranks.items():
            if len(piece) == 2:
                self.pair[piece[0], piece[1]] = rank
            if len(piece) > 1:
                for table, (a, b) in ((self.ending, piece[-2:]), (self.beginning, piece[:2])):
                    table[a, b] = min(table[a, b], rank)

    def joined(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has; no word is empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)), sizes) + 1  # an edge before each word
        data = np.full(len(at) + len(words) + 2, self.EDGE)
        data[at] = np.frombuffer(b"".join(words), np.uint8)
        here, after = data[at], data[at + 1]
        pair = self.pair[here, after]
        first = pair < np.minimum(self.ending[data[at - 1], here], self.beginning[after, data[np.minimum(at + 2, len(data) - 1)]])
        stays = np.append(True, ~first[:-1])[: len(at)]
        return np.where(first, pair, self.single[here % 256])[stays], np.add.reduceat(stays, starts, dtype=np.int64) if len(words) else sizes


def merge_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """One row with all merges: an array of maps from the key of two neighbouring ids to the id they merge into.

    A task makes it.  As a literal it would stand in every copy of the plan, in the driver's memory.
    """
    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                halves = ((ranks.get(piece[:cut]), ranks.get(piece[cut:]), rank) for piece, rank in ranks.items() for cut in range(1, len(piece)))
                pairs = np.array([x for x in halves if None not in x], np.int64).reshape(-1, 3)
                keys = pairs[:, 0] * ID_LIMIT + pairs[:, 1]
                order = np.argsort(keys % MERGE_MAPS, kind="stable")
                ends = np.searchsorted((keys % MERGE_MAPS)[order], np.arange(MERGE_MAPS + 1))
                maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order]), pa.array(pairs[order, 2], pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, MERGE_MAPS], pa.int32()), maps)], ["merges"])

    return spark.range(0, 1, 1, 1).mapInArrow(table, "merges array<map<bigint,int>>")


def merged(word: Column, merges: Column) -> Column:
    """Merge a word's ids (longs), two neighbours at a time, lowest rank first and leftmost among equals."""
    def rank(left: Column, right: Column) -> Column:
        key = left * F.lit(ID_LIMIT) + right
        return F.get(merges, key % F.lit(MERGE_MAPS))[key]

    def joined(ids: Column, best: Column) -> Column:
        """Put the best pair's id in the place of its left part and leave out its right part."""
        at, merged_id = best % F.lit(ID_LIMIT), F.shiftright(best, 31)
        return F.filter(F.transform(ids, lambda x, i: F.when(i == at, merged_id).when(i != at + 1, x)), lambda x: x.isNotNull())

    def step(ids: Column, _: Column) -> Column:
        best = F.array_min(F.transform(ids, lambda left, i: rank(left, F.get(ids, i + 1)) * F.lit(ID_LIMIT) + i))
        return F.transform(F.array(best), lambda b: F.when(b.isNull(), ids).otherwise(joined(ids, b)))[0]  # an array of one, so that the search runs once

    return F.aggregate(F.slice(word, 2, F.size(word)), word, step)  # one merge fewer than ids at most


def _numbered_words(ranks: dict[bytes, int]):
    """Rows of texts as the numbers of their words, with the ids that each distinct word starts from."""
    tables = PairTables(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        import tiktoken

        split = regex.compile(SPLIT_PATTERN).findall
        whole = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def first_ids(words: list[bytes]) -> pa.ListArray:
            """One id for a word that has a rank, else the ids that its fold starts from."""
            done = [[ranks[w]] if w in ranks else whole.encode_ordinary(w.decode()) if len(w) > LONG_WORD else None for w in words]
            ids, counts = tables.joined([w for w, known in zip(words, done) if known is None])
            open_ = np.fromiter((known is None for known in done), bool, len(done))
            sizes = np.fromiter((len(known or ()) for known in done), np.int64, len(done))
            sizes[open_] = counts
            flat, folded = np.empty(sizes.sum(), np.int64), np.repeat(open_, sizes)
            flat[folded], flat[~folded] = ids, np.fromiter(chain.from_iterable(known for known in done if known), np.int64)
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat))

        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1), GROUP_BYTES):
                words: dict[str, int] = {}
                table = SegmentTable(lambda segments: [[words.setdefault(w, len(words)) for w in split(s)] for s in segments])
                numbers, counts = table.encoded(data, offsets)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                texts_of = pa.StructArray.from_arrays([batch.column(0)[row:end], pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32()))], ["id", "words"])
                starts = first_ids([w.encode() for w in words])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, end - row], pa.int32()), texts_of),
                                                  pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), starts)], ["texts", "words"])
    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids", id_col: str = "doc_id") -> DataFrame:
    """Encode every text: ``id_col, ids_col``, one row per input row.

    Each match of the split pattern is merged on its own, lowest rank first.  There are no
    special tokens: their strings are ordinary text.  Null and empty texts have no ids.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    groups = rows.mapInArrow(_numbered_words(ranks), "texts array<struct<id: long, words: array<int>>>, words array<array<bigint>>")
    encoded = lambda merges: F.transform("words", lambda w: F.when(F.size(w).between(2, LONG_WORD), merged(w, merges)).otherwise(w)).cast("array<array<int>>")
    gather = lambda ids: F.transform("texts", lambda t: F.struct(t["id"].alias("id"), F.flatten(F.transform(t["words"], lambda w: F.get(ids, w))).alias("ids")))
    each = groups.crossJoin(F.broadcast(merge_table(docs.sparkSession, ranks)))
    looked_up = F.array(F.col("merges").cast("array<map<bigint,bigint>>"))  # unpacked once for a group of texts
    return each.select(F.inline(F.transform(F.transform(looked_up, encoded), gather)[0])).toDF(id_col, ids_col)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for; null counts as no ids."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")  # a character for each byte
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    joined = F.array_join(F.transform(F.coalesce(ids_col, F.array().cast("array<int>")), lambda i: F.get(table, i)), "")
    return encoded.withColumn(bytes_col, F.encode(joined, "ISO-8859-1"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return coded_digests(read_table(spark, tables_dir, "documents"), ranks)


def coded_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Round trip of every text, with digests of its ids (decimal, joined by commas) and of the decoded bytes."""
    both = decode_ids(encode_texts(docs, ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
