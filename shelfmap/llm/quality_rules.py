"""Quality rules for documents: repetition, symbols, and lines that a whole host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.storage import narrow_side, saved
from shelfmap.llm.words import SPACES, source_key, words
from shelfmap.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def repeated_window_words(hashes: Column, size: int = WINDOW) -> Column:
    """Number of words that lie in a window whose hash occurs twice or more.

    ``hashes`` has the hash of each window in order.  Sorting them with their positions puts
    equal windows side by side; a position adds the words up to the next one, ``size`` at most.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, j: F.coalesce(p["h"] == F.get(pairs, j - 1)["h"], F.lit(False))
                         | F.coalesce(p["h"] == F.get(pairs, j + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda p: p["i"]))

    covered = F.aggregate(F.transform(F.array(ordered), starts)[0], F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
                          lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(size))).alias("n"), i.alias("last")), lambda s: s["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def normalised_line(line: Column) -> Column:
    """A line in lower case, with runs of punctuation and white space as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def line_chars(text: Column) -> Column:
    """Number of characters in the lines of a text that have words."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return F.length(F.array_join(lines, "")).cast("long")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", min_words: int = 20,
                  max_repeat_pct: int = 30, min_line_docs: int = 10, min_left_pct: int = 50,
                  other_cols: tuple[str, ...] = ()) -> DataFrame:
    """Measure every document, remove its host's boilerplate and reject the short, the repetitive and the depleted ones.

    A line that ``min_line_docs`` of a host's documents contain is the host's boilerplate,
    however many documents the host has.  Lines are compared by the
    hash of their normalised form, those without letters and digits never count, and documents with equal texts count once.  A document is
    depleted if less than ``min_left_pct`` per cent of its characters are in other lines.

    Returns ``doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept`` and the ``other_cols`` for every input row.  ``text`` is without the
    boilerplate lines (empty for null); the measures are of the whole text.  ``base_failed`` if it has fewer than
    ``min_words`` words, or over ``max_repeat_pct`` per cent of them in repeated 8-word
    windows.  Null and empty texts have no words and fail.  Rows without a host form one
    host.  Rows that repeat an id are measured one by one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), source_key(F.col(host_col)).alias("host"), text.alias("text"),
                       F.struct(F.lit(0), *other_cols).alias("others"))
    hashed = saved(rows.select("host", F.xxhash64("text").alias("content"),
                               F.transform(F.split("text", "\n"), lambda line: F.xxhash64(normalised_line(line))).alias("lines")))
    rows = rows.select("*", words(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                                                            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("*", windows.alias("windows"), F.array_distinct("lines").alias("different"))
    measured = rows.select(
        "doc_id", "host", "text", "others", F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"), F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("different")).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("windows")).cast("long").alias("n_repeat_words"))

    each = hashed.select("host", "content", F.posexplode("lines").alias("at", "line")).where(F.col("line") != F.xxhash64(F.lit("")))
    common = (each.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_line_docs).select("host", "line"))
    lost = narrow_side(saved(each.join(common, ["host", "line"]).groupBy("host", "content").agg(F.collect_set("at").alias("lost"))))
    own = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lost", i))
    cleaned = measured.join(lost, ["host", "content"], "left").withColumn("own", F.when(F.col("lost").isNotNull(), F.array_join(own, "\n")))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    depleted = F.coalesce(100 * line_chars(F.col("own")) < min_left_pct * line_chars(F.col("text")), F.lit(False))
    return cleaned.select(
        "doc_id", F.coalesce("own", "text").alias("text"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"), *(F.col("others")[name].alias(name) for name in other_cols))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure all documents and say which ones to keep; their source is their host."""
    return quality_rules(read_table(spark, tables_dir, "documents"))
