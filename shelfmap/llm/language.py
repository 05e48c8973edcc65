"""The language of web pages, from all evidence a page gives.

The posterior of a language is the product of four factors: how likely its letters make the
text, how often its pages declare the markup language seen, how often they have the
address suffix seen, and a prior of the page's host.  The last three are counted over all
pages, each page counting for every language by what its text alone says.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.byte_text import LOWER_ASCII, mixed
from shelfmap.llm.storage import saved
from shelfmap.sources.tables import read_table

BUCKETS = 1 << 15
#: Letter triples of a text that count in full; they depend on each other, so more add no certainty.
FULL_TRIPLES = 60
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|nav)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def visible_text(page: str) -> str:
    """A page's text without tags, comments, scripts, styles and menus."""
    return html.unescape(HIDDEN.sub(" ", page))


def _triples(text: str) -> np.ndarray:
    data = LOWER_ASCII[np.frombuffer(" ".join(text.lower().split()).encode(), np.uint8)].astype(np.uint64)
    return (mixed(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) % np.uint64(BUCKETS)).astype(np.int64)


def fit_letter_triples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       most_rows: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket of letter triples in each.

    Learns from ``most_rows`` labelled rows at most, the first in a fixed pseudo-random order
    of their ids.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + np.bincount(_triples(text), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.astype("<i8").tobytes() for s in sums.values()], pa.binary())], ["lang", "counts"])

    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = usable.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(most_rows).distinct()
    rows = usable.join(F.broadcast(chosen), F.col(id_col) == F.col("id")).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sums: dict[str, np.ndarray] = {}
    for row in rows.coalesce(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0.5) + np.frombuffer(row["counts"], "<i8")
    if not sums:
        raise ValueError("there are no labelled texts to learn languages from")
    return sorted(sums), np.stack([np.log(sums[lang] / sums[lang].sum()) for lang in sorted(sums)])


def _text_evidence(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(weights)))
            for i, page in enumerate(batch.column(3).to_pylist()):
                found = _triples(visible_text(page or ""))
                if len(found):
                    scores[i] = weights[:, found].mean(1) * min(len(found), FULL_TRIPLES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(list(scores), pa.list_(pa.float64()))], ["page_id", "address", "declared", "evidence"])
    return run


def page_languages(pages: DataFrame, languages: list[str], weights: np.ndarray, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", strength: float = 5.0) -> DataFrame:
    """Decide each page's language: ``page_id, language, probability, text_language, declared, host``.

    A host's prior is its own share of each language among its other pages, smoothed by the
    share in its parent domain, and that by the share overall; ``strength`` is the number of
    pages that the wider group counts for.  Null or empty pages are decided by the other
    evidence, pages without an address by the overall shares, and ties go to the first
    language by name.  Rows that repeat an id are decided one by one.
    """
    n = range(len(languages))
    numbers = lambda make: F.array(*(make(i) for i in n))

    page = F.col(html_col).cast("string")
    declared = F.lower(F.regexp_extract(F.coalesce(page, F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("address"),
                        declared.alias("declared"), page.alias("page"))
    read = rows.mapInArrow(_text_evidence(weights), "page_id long, address string, declared string, evidence array<double>")
    host = F.lower(F.regexp_extract("address", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    powers = F.transform("evidence", lambda e: F.exp(e - F.array_max("evidence")))
    read = read.select("*", host.alias("host"), powers.alias("powers"))
    total = F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)
    read = saved(read.select("page_id", "declared", "evidence", "host", F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"),
                             F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"), F.transform("powers", lambda p: p / total).alias("share")))

    def sums(by: str) -> DataFrame:
        return read.groupBy(by).agg(numbers(lambda i: F.coalesce(F.sum(F.col("share")[i]), F.lit(0.0))).alias(f"{by}_sums"))

    overall = read.agg(numbers(lambda i: F.coalesce(F.sum(F.col("share")[i]), F.lit(0.0)))).first()[0]
    pages_in_all = sum(overall)
    world = F.array(*(F.lit((x + 1) / (pages_in_all + len(languages))) for x in overall))
    everywhere = F.array(*map(F.lit, overall))
    joined = read.join(sums("declared"), "declared").join(sums("suffix"), "suffix").join(sums("domain"), "domain").join(sums("host"), "host")

    def fits(by: str, i: int) -> Column:
        """How often pages in language i have this value; no value is no evidence."""
        own = F.col("share")[i]
        return F.when(F.col(by) == "", 0.0).otherwise(F.log((F.col(f"{by}_sums")[i] - own + 0.1) / (everywhere[i] - own + 1.0)))

    def prior(i: int) -> Column:
        size = lambda by: F.aggregate(f"{by}_sums", F.lit(0.0), lambda a, b: a + b)
        own = F.col("share")[i]
        domain = (F.col("domain_sums")[i] - own + strength * world[i]) / (size("domain") - 1 + strength)
        host_share = (F.col("host_sums")[i] - own + strength * domain) / (size("host") - 1 + strength)
        return F.log(F.greatest(F.when(F.col("host") == "", world[i]).otherwise(host_share), F.lit(1e-9)))

    scores = numbers(lambda i: F.struct((F.col("evidence")[i] + fits("declared", i) + fits("suffix", i) + prior(i)).alias("score"), F.lit(-i).alias("i")))
    name = lambda i: F.element_at(F.array(*map(F.lit, languages)), i + 1)
    best = F.array_max("scores")
    return (joined.withColumn("scores", scores)
            .select("page_id", name(-best["i"]).alias("language"),
                    (1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - best["score"]))).alias("probability"),
                    name(F.array_position("share", F.array_max("share")).cast("int") - 1).alias("text_language"),
                    F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host")))


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page; letter statistics come from labelled documents."""
    languages, weights = fit_letter_triples(read_table(spark, tables_dir, "documents"))
    return page_languages(read_table(spark, tables_dir, "pages"), languages, weights)
