"""Corpus preparation: token rows, n-grams, term frequencies, vocabularies and encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.operators.joins import bounded_broadcast
from shelfmap.operators.relational import row_index


def token_rows(df: DataFrame, key: str, tokens: Column, out: str = "token") -> DataFrame:
    """``(key, position, token)`` with the 0-based position in the token array."""
    return df.select(key, F.posexplode(tokens).alias("position", out)).select(
        key, F.col("position").cast("int"), out
    )


def drop_rare_tokens(rows: DataFrame, key: str, min_count: int) -> DataFrame:
    """Drop tokens seen fewer than ``min_count`` times in the whole corpus and renumber.

    Counting is a partial aggregation; the filter is a semi join against the
    vocabulary, broadcast after a size check so a token found in most documents does
    not skew it; positions are renumbered within each document only.
    """
    frequent = rows.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    kept = rows.join(frequent.select("token"), "token", "left_semi")
    w = Window.partitionBy(key).orderBy("position")
    return kept.withColumn("position", (F.row_number().over(w) - 1).cast("int")).select(key, "position", "token")


def token_counts(rows: DataFrame, out: str = "n") -> DataFrame:
    return rows.groupBy("token").agg(F.count(F.lit(1)).alias(out))


def word_ngrams(tokens: Column, n: int = 2) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; none when the array is shorter.

    ``tokens`` should be a column reference (not a tokenising expression), since it is
    read once per position.
    """
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(0), F.size(tokens) - n), lambda i: F.array_join(F.slice(tokens, i + 1, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def char_ngrams(text: Column, n: int = 2) -> Column:
    """Sliding n-code-point substrings; a shorter non-empty text yields itself.

    ``substring`` counts code points, so each n-gram is cut straight from the text.
    """
    length = F.length(text)
    return (
        F.when(length >= n, F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(text, i, n)))
        .when(length > 0, F.array(text))
        .otherwise(F.array().cast("array<string>"))
    )


def hashed_term_counts(rows: DataFrame, key: str, num_features: int) -> DataFrame:
    """Term counts per document in ``num_features`` hashed buckets: ``(key, bucket, count)``."""
    bucket = F.pmod(F.hash("token"), F.lit(num_features)).cast("int")
    return rows.groupBy(key, bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("double").alias("count"))


def tf_idf(rows: DataFrame, key: str, n_docs: int) -> DataFrame:
    """``tf x ln((N + 1) / (df + 1))`` per (document, distinct token) over an exact vocabulary."""
    tf = rows.groupBy(key, "token").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    joined = tf.join(df_, "token")
    return joined.select(key, "token", (F.col("tf") * F.log((n_docs + 1.0) / (F.col("df") + 1.0))).alias("weight"))


def frequency_index(df: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """Index the non-null values of ``col`` by falling frequency, ties by ascending value (0.0, 1.0, ...)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    indexed = row_index(counts, [F.col("_n").desc(), F.col(col)], "_i")
    return indexed.select(col, F.col("_i").cast("double").alias(out))


def sorted_vocabulary(values: DataFrame, col: str = "value") -> DataFrame:
    """Distinct non-null values numbered from 0 by ascending code point: ``(value, id)``."""
    distinct = values.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    return row_index(distinct, [F.col("value")], "id").select("value", "id")


def multi_hot_ids(values: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Per key, the sorted distinct vocabulary ids of its ``value`` rows (unknown values dropped)."""
    vocab = bounded_broadcast(vocabulary.select("value", "id"))
    hit = values.join(vocab, "value")
    return hit.groupBy(key).agg(F.array_sort(F.collect_set("id")).alias("ids"))
