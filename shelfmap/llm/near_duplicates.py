"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Every text becomes a MinHash signature, a list of band keys and a fingerprint of its
   shingle set.  Documents with equal sets are one class from here on.
2. Classes that share a band key are candidates.  Each is first compared with one member
   of each of its buckets.  What stays apart is then compared with whole blocks of the
   documents around it, so no step ever lists the pairs of a large group.
3. A comparison reads signatures batch by batch and stops as soon as the posterior
   probability that the similarity reaches the threshold falls below ``miss``.
4. Survivors are verified on their full shingle sets; connected components follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.byte_text import (LOWER_ASCII, mixed, prefix_hashes, shingle_hashes, span_hashes, text_slices,
                                    word_bounds)
from shelfmap.llm.components import connected_components
from shelfmap.llm.storage import narrow_side, saved, spread
from shelfmap.sources.tables import read_table

#: Signature values compared between two looks at the posterior.
BATCH = 32
MAX_HASHES = 256
#: Documents that a lone one is compared with in one go.
BLOCK = 256


def band_plan(threshold: float, miss: float) -> tuple[int, int]:
    """Bands and values per band: the most selective ones that overlook a pair at the
    threshold with probability ``miss`` at most, within ``MAX_HASHES`` values."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(miss) / math.log1p(-(threshold ** rows)))
        if bands * rows <= MAX_HASHES:
            return bands, rows
    raise ValueError(f"no band plan finds pairs of similarity {threshold} with a miss rate of {miss}")


def least_matches(threshold: float, miss: float, hashes: int) -> list[tuple[int, int]]:
    """For each number of values compared so far, the matches needed to go on.

    With a uniform prior the similarity has the posterior Beta(m + 1, n - m + 1), whose
    part above t is the chance of at most m successes in n + 1 draws with probability t.
    """
    plan = []
    for n in [*range(BATCH, hashes, BATCH), hashes]:
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        plan.append((n, m))
    return plan


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a shorter text is one shingle."""
    for _, _, data, offsets in text_slices(texts):
        data = LOWER_ASCII[data]
        starts, ends, first = word_bounds(data, offsets)
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        for begin, end in zip(first[:-1], first[1:]):
            own = hashes[begin:end]
            yield np.unique(shingle_hashes(own, min(words, len(own)))) if len(own) else own


def _signatures(words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(5).integers(0, 2**63, (bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        salts = mixed(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            out: list[tuple] = []
            for own in shingle_sets(batch.column(1), words):
                if not len(own):
                    out.append((0, 0, 0, None, None))
                    continue
                least = (factors * own[:2048]).min(1)
                for i in range(2048, len(own), 2048):
                    np.minimum(least, (factors * own[i: i + 2048]).min(1), out=least)
                least >>= np.uint64(32)
                keys = salts.copy()
                for column in least.reshape(bands, rows).T:
                    keys = mixed(keys ^ column)
                out.append((len(own), int(own.sum().view(np.int64)), int(mixed(own).sum().view(np.int64)),
                            least.astype(np.uint16).tobytes(), keys.view(np.int64)))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))))],
                ["id", "n_shingles", "set_1", "set_2", "signature", "bands"])
    return run


def _as_rows(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(len(signatures), -1)


def _promising(a: np.ndarray, b: np.ndarray, plan: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The rows that no look at the posterior rules out, and how many of their values agree."""
    left, matches, done = np.arange(len(b)), np.zeros(len(b), np.int64), 0
    for n, least in plan:
        matches += (a[left, done:n] == b[left, done:n]).sum(1)
        keep = matches >= least
        left, matches, done = left[keep], matches[keep], n
    return left, matches


def _similar(a: np.ndarray, b: np.ndarray, threshold_pct: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= threshold_pct * (len(a) + len(b) - both)


def _candidate_pairs(plan: list[tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            left, matches = _promising(_as_rows(batch.column(2)), _as_rows(batch.column(3)), plan)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(left)), batch.column(1).take(pa.array(left)), pa.array(matches)],
                                             ["a", "b", "matches"])
    return run


def _verified_pairs(words: int, threshold_pct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words))
            yield batch.select([0, 1]).filter(pa.array([_similar(a, b, threshold_pct) for a, b in pairs], pa.bool_()))
    return run


def _links_to_blocks(words: int, threshold_pct: int, plan: list[tuple[int, int]]):
    """Rows come sorted by block, each block's members before those that look for a partner in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, []
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            links = []
            for home, number, asks, id_, part, signature, own in zip(*columns, _as_rows(batch.column(5)), shingle_sets(batch.column(6), words)):
                if (home, number) != block:
                    block, members, table = (home, number), [], None
                if not asks:
                    members.append((id_, part, signature, own))
                    table = None
                elif members:
                    table = np.stack([m[2] for m in members]) if table is None else table
                    met = {part}
                    for i in _promising(np.broadcast_to(signature, table.shape), table, plan)[0]:
                        if members[i][1] not in met and _similar(own, members[i][3], threshold_pct):
                            met.add(members[i][1])
                            links.append((id_, members[i][0]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return run


def _links_between_parts(members: DataFrame, parts: DataFrame, own: DataFrame, words: int, threshold_pct: int,
                         plan: list[tuple[int, int]]) -> DataFrame:
    """Links between documents that share a bucket but are in different parts so far.

    A document's home is the largest part among all that share a bucket with it.  It is
    compared with the documents at home in each part that is home to one of its neighbours,
    unless it belongs to that part; those documents come in blocks.
    """
    placed = members.select("key", "id").join(parts, "id", "left").select("key", "id", F.coalesce("component", "id").alias("part"))
    sizes = placed.select("id", "part").distinct().groupBy("part").agg((-F.count("*")).alias("rank"))
    placed = saved(placed.join(sizes, "part").select("key", "id", "part", F.struct("rank", "part").alias("place")))
    mixed_buckets = placed.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    placed = placed.join(mixed_buckets.select("key", "first"), "key")
    homes = saved(placed.groupBy("id", "part").agg(F.min("first")["part"].alias("home")))
    near = placed.select("key", "id", "part").join(homes.select("id", "home"), "id")
    asks = (near.select("key", "id", "part").join(near.select("key", "home").distinct(), "key")
            .where("part <> home").select("id", "part", "home").distinct())
    blocks = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = homes.join(blocks, "home").select("home", F.expr("pmod(xxhash64(id), blocks)").alias("number"), F.lit(False).alias("asks"), "id", "part")
    rows = rows.union(asks.join(blocks, "home").select("home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)), F.lit(True), "id", "part"))
    return (spread(rows.join(own, "id"), "home", "number").sortWithinPartitions("home", "number", "asks")
            .select("home", "number", "asks", "id", "part", "signature", "text")
            .mapInArrow(_links_to_blocks(words, threshold_pct, plan), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    threshold_pct: int = 80, miss: float = 1e-5) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    A document's set holds its distinct runs of ``words`` lower-cased words (A-Z only); a
    shorter text is one run.  Two documents are linked if 100 * intersection >=
    ``threshold_pct`` * union.  A pair at the threshold is overlooked with a probability of
    about ``miss``; no link is reported that the full sets don't confirm.

    Returns ``doc_id, n_shingles, component_id, kept`` for every input row: the smallest id
    that the document reaches by links, and whether it is its own.  Null, empty and blank
    texts have no shingles and stay alone.  Rows that repeat an id count as one document.
    A row without an id is kept and has no component.  Other columns are ignored.
    """
    bands, rows = band_plan(threshold_pct / 100, miss)
    plan = least_matches(threshold_pct / 100, miss, bands * rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = saved(texts.mapInArrow(_signatures(words, bands, rows), "id long, n_shingles long, set_1 long, set_2 long, signature binary, bands array<long>"))

    classes = marked.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "set_1", "set_2").agg(F.min("id").alias("head"))
    equal = marked.select("id", "n_shingles", "set_1", "set_2").join(classes, ["n_shingles", "set_1", "set_2"]).select("id", "head")

    keyed = marked.join(classes.withColumnRenamed("head", "id"), ["n_shingles", "set_1", "set_2", "id"], "left_semi")
    keyed = keyed.select("id", F.explode("bands").alias("key"))
    # XOR with the key orders the members of each bucket anew, so a document meets many others.
    buckets = keyed.groupBy("key").agg(F.min(F.col("id").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key")).alias("first"),
                                       F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = saved(keyed.join(buckets.select("key", "first"), "key"))

    ids = narrow_side(saved(members.select("id").distinct()))
    own = saved(texts.join(ids, "id").join(marked.select("id", "signature"), "id").dropDuplicates(["id"]))

    def with_columns(pairs: DataFrame, column: str) -> DataFrame:
        side = lambda x: own.select(F.col("id").alias(x), F.col(column).alias(f"{column}_{x}"))
        return spread(pairs, "a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", f"{column}_a", f"{column}_b")

    firsts = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    likely = with_columns(firsts, "signature").mapInArrow(_candidate_pairs(plan), "a long, b long, matches long")
    # Each document is verified with its likeliest partner and with one that many others share.
    sure = (threshold_pct / 100 + 0.03) * bands * rows
    likely = likely.groupBy("b").agg(F.array_distinct(F.array_compact(F.array(
        F.max_by("a", "matches"), F.min(F.when(F.col("matches") >= sure, F.col("a")))))).alias("a"))
    links = saved(with_columns(likely.select("b", F.explode("a").alias("a")), "text")
                  .mapInArrow(_verified_pairs(words, threshold_pct), "a long, b long"))
    more = _links_between_parts(members, connected_components(links), own, words, threshold_pct, plan)

    every = links.select("a", "b").union(more.select("a", "b")).union(equal.select("id", "head"))
    parts = connected_components(every)
    return (marked.select("id", "n_shingles").join(parts, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles are 85% alike or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, threshold_pct=85)
