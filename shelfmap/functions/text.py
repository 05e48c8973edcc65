"""Tokenisers as Column expressions.

Each returns an ``array<string>`` Column, so a job can ``posexplode`` it or keep the
array in the row.  They differ on purpose: each one reproduces the splitting rule of
one kind of input (column headers, dictionary terms, value lines, descriptions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped from value and dictionary tokens (28 words).
VALUE_STOP_WORDS = (
    "a an and are as at be but by for from have if in is it my not of on or that the "
    "they this to was with"
).split()

# Stop words dropped from description corpus tokens (15 words).
CORPUS_STOP_WORDS = "a an as but by for in is not of on or the was with".split()

# Punctuation marks stripped from dictionary tokens (16 marks): , . \ " - # $ % & * ( ) [ ] { }
DICTIONARY_PUNCTUATION = [",", ".", "\\", '"', "-", "#", "$", "%", "&", "*", "(", ")", "[", "]", "{", "}"]

# Characters that separate the tokens of a column name or dictionary term for
# cosine matching: underscore, slash, space and dot.
NAME_SEPARATORS = "[_/ .]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _punctuation_class() -> str:
    return "[" + "".join("\\" + ch for ch in DICTIONARY_PUNCTUATION) + "]"


def _drop_value_noise(tokens: Column, stop_words) -> Column:
    """Drop tokens holding a digit, tokens shorter than two characters and stop words."""
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(
        tokens,
        lambda t: (F.length(t) >= 2) & ~t.rlike("[0-9]") & ~F.array_contains(stops, t),
    )


def name_tokens(c) -> Column:
    """Lower-case, split at ``_ / space .``; empty tokens dropped (cosine matching)."""
    return F.filter(F.split(F.lower(_col(c)), NAME_SEPARATORS), lambda t: t != "")


def dictionary_tokens(c) -> Column:
    """Split at comma+space, lower-case, strip the 16 marks, then the value-token filters."""
    parts = F.split(_col(c), ", ")
    cleaned = F.transform(parts, lambda t: F.regexp_replace(F.lower(t), _punctuation_class(), ""))
    return _drop_value_noise(cleaned, VALUE_STOP_WORDS)


def value_tokens(c) -> Column:
    """Split on commas without trimming, lower-case, then the value-token filters."""
    return _drop_value_noise(F.split(F.lower(_col(c)), ","), VALUE_STOP_WORDS)


def word_tokens(c) -> Column:
    """Lower-case, keep a-z, 0-9, whitespace and commas, split at whitespace or comma."""
    kept = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9\\s,]", "")
    return F.filter(F.split(kept, "[\\s,]"), lambda t: t != "")


def corpus_tokens_raw(c) -> Column:
    """Split on runs of non-word ASCII characters, lower-case, drop digit, short and stop tokens."""
    parts = F.transform(F.split(_col(c), "[^A-Za-z0-9_]+"), lambda t: F.lower(t))
    return _drop_value_noise(parts, CORPUS_STOP_WORDS)


def whitespace_tokens(c) -> Column:
    """Lower-case and split at every whitespace character.

    Leading and inner empty tokens are kept, trailing empty tokens dropped (the
    behaviour of splitting on single whitespace characters with trailing
    empties removed).  A text of whitespace only gives no tokens, an empty one a single empty token.
    """
    trimmed = F.regexp_replace(F.lower(_col(c)), "\\s+\\z", "")
    return F.when((trimmed == "") & (_col(c) != ""), F.array().cast("array<string>")).otherwise(F.split(trimmed, "\\s"))


def code_points(c) -> Column:
    """The characters (Unicode code points) of a string as an array."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)
