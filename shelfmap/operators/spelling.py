"""Spelling correction against a word-frequency dictionary, as equi-joins.

An edit deletes any character, swaps two neighbours, replaces a character with a
letter a-z or inserts a letter a-z.  A known word stays; otherwise the most frequent
dictionary word one edit away wins, else the most frequent two edits away, else the
word stays (ties to the smaller word).

Candidates are never found by expanding edits: both sides are reduced to their
variants with up to two characters deleted and joined on those variants (any pair
within two edits shares one, any pair within one edit shares a one-deletion
variant).  Each candidate pair is then classified exactly by comparing the two words
in an Arrow-batched pandas UDF.  Length bounds prune words that cannot reach any
dictionary word.
"""

from __future__ import annotations

import string
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.operators.alignment import best_by
from shelfmap.operators.joins import broadcast_within


def deletion_variants_sql(w: str) -> str:
    """SQL for ``w`` with zero, one or two characters deleted (distinct)."""
    n = f"length({w})"
    one = f"if({n} > 0, transform(sequence(0, {n} - 1), i -> concat(substring({w}, 1, i), substring({w}, i + 2))), array())"
    two = (
        f"if({n} > 1, flatten(transform(sequence(0, {n} - 2), i -> transform(sequence(i + 1, {n} - 1), j -> "
        f"concat(substring({w}, 1, i), substring({w}, i + 2, j - i - 1), substring({w}, j + 2))))), array())"
    )
    return f"array_distinct(concat(array({w}), {one}, {two}))"


# Ship this module's functions to the Python workers with the UDF itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AZ = string.ascii_lowercase


def within_edits(word: str, target: str, edits: int) -> bool:
    """True when at most ``edits`` (0 to 2) edits turn ``word`` into ``target``.

    Both strings are read from the left; only a difference calls for an edit, and it can
    only be one that puts the target's next character in place.
    """
    at = 0
    while at < len(word) and at < len(target) and word[at] == target[at]:
        at += 1
    word, target = word[at:], target[at:]
    if word == target:
        return True
    if not edits or abs(len(word) - len(target)) > edits:
        return False
    if word and within_edits(word[1:], target, edits - 1):
        return True
    if target and target[0] in _AZ and (within_edits(word, target[1:], edits - 1) or word and within_edits(word[1:], target[1:], edits - 1)):
        return True
    if len(word) > 1 and within_edits(word[1] + word[0] + word[2:], target, edits - 1):
        return True
    # The third character can come first by a swap after another swap or a deletion.
    return edits == 2 and len(word) > 2 and target in (word[2] + word[:2] + word[3:], word[2] + word[0] + word[3:])


def edit_level(word: str, target: str) -> int | None:
    """The least number of edits, 1 or 2, that turn ``word`` into another word, else None."""
    return next((n for n in (1, 2) if within_edits(word, target, n)), None)


@F.pandas_udf(T.IntegerType())
def edit_levels(words: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([edit_level(w, d) for w, d in zip(words, targets)], dtype="Int32")


def spell_correct(words: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``(word, corrected)`` for each distinct ``words.word`` against ``frequencies(word, freq)``."""
    words = words.select("word").where(F.col("word").isNotNull()).distinct()
    freqs = frequencies.select(F.col("word").alias("dword"), F.col("freq"))
    n_words, max_len = freqs.agg(F.count(F.lit(1)), F.max(F.length("dword"))).first()
    max_len = max_len or 0
    dict_small = broadcast_within(freqs, n_words)

    known = words.join(dict_small, words["word"] == dict_small["dword"], "left_semi")
    unknown = words.join(dict_small, words["word"] == dict_small["dword"], "left_anti")

    # Candidates: any pair within two edits shares a variant with at most two
    # characters deleted on each side (a pair within one edit, at most one).  A word
    # more than two characters longer than every dictionary word has no candidate.
    reachable = unknown.where(F.length("word") <= max_len + 2)
    w_vars = reachable.select("word", F.explode(F.expr(deletion_variants_sql("word"))).alias("variant"))
    # A word of length L has at most 1 + L + L(L-1)/2 deletion variants.
    variant_bound = n_words * (1 + max_len + max_len * (max_len - 1) // 2)
    d_vars = broadcast_within(
        freqs.select("dword", "freq", F.explode(F.expr(deletion_variants_sql("dword"))).alias("variant")),
        variant_bound,
    )
    pairs = (
        w_vars.join(d_vars, "variant")
        .where(F.abs(F.length("word") - F.length("dword")) <= 2)
        .select("word", "dword", "freq")
        .distinct()
    )
    levelled = pairs.withColumn("edits", edit_levels(F.col("word"), F.col("dword"))).where(F.col("edits").isNotNull())
    best = best_by(levelled, "word", [F.col("edits"), -F.col("freq"), F.col("dword")], ["dword"])
    corrected_unknown = unknown.join(best, "word", "left").select(
        "word", F.coalesce("dword", "word").alias("corrected")
    )
    return known.select("word", F.col("word").alias("corrected")).unionByName(corrected_unknown)
