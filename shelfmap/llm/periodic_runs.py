"""Stretches of a text that repeat the same words over and over.

Every factor of 16, 32, 64, ... words gets a name, built from the names of its two halves, so
that equal factors of a text have equal names (a dictionary of basic factors).  Where a
factor returns within its own length, both occurrences lie within twice that length, and
all such occurrences form arithmetic progressions: the distance is a period of the words
around them.  These stretches are extended as far as the period holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words handled at once; a longer text is handled alone.
BATCH_WORDS = 1 << 19


def _renamed(keys: np.ndarray) -> np.ndarray:
    return pd.factorize(keys)[0].astype(np.int64)


def _extended(words: np.ndarray, start: int, end: int, period: int, first: int, last: int) -> tuple[int, int]:
    """The longest stretch around ``start:end`` with the period, within the text ``first:last``."""
    width = 32
    while start > first:
        low = max(first, start - width)
        differ = np.flatnonzero(words[low: start] != words[low + period: start + period])
        start = low + int(differ[-1]) + 1 if len(differ) else low
        if len(differ):
            break
        width *= 2
    width = 32
    while end < last:
        high = min(last, end + width)
        differ = np.flatnonzero(words[end: high] != words[end - period: high - period])
        end = end + int(differ[0]) if len(differ) else high
        if len(differ):
            break
        width *= 2
    return start, end


def periodic_stretches(words: np.ndarray, bounds: np.ndarray, least_words: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    """All ``(start, end, period)`` of runs in texts of numbered words, text ``i`` being ``bounds[i]:bounds[i + 1]``.

    A run has its smallest period, at least ``least_words`` words and ``least_repeats`` times its
    period, and can't be extended.
    """
    if least_repeats < 3 or least_words < 3:
        raise ValueError("runs repeat three times or more and have three words or more")
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    shortest = 1 << ((2 * least_words // 3).bit_length() - 1)
    # A factor that starts a run returns one period later, so only factors that return in their text matter.
    names, places, length, found = np.asarray(words), np.arange(len(words)), 1, set()
    while len(places):
        order = np.lexsort((places, names))
        at, same = places[order], names[order]
        returns = (same[1:] == same[:-1]) & (text_of[at[1:]] == text_of[at[:-1]])
        if length >= shortest:
            gaps = at[1:] - at[:-1]
            near = returns & (gaps <= length) & ((gaps > length // 2) | (length == shortest))
            starts, periods = at[:-1][near], gaps[near]
            by_period = np.lexsort((starts, periods))
            starts, periods = starts[by_period], periods[by_period]
            cuts = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
            for block in np.split(np.arange(len(starts)), cuts) if len(starts) else ():
                period, text = int(periods[block[0]]), text_of[starts[block[0]]]
                start, end = _extended(words, int(starts[block[0]]), int(starts[block[-1]]) + period + length, period, int(bounds[text]), int(bounds[text + 1]))
                if end - start >= max(least_words, least_repeats * period):
                    found.add((start, end, period))
        kept = np.zeros(len(order), bool)
        kept[1:] |= returns
        kept[:-1] |= returns
        places, names = np.sort(at[kept]), same[kept][np.argsort(at[kept], kind="stable")]
        # A factor of twice the length starts where both halves are still there.
        half = np.searchsorted(places, places + length)
        whole = half < len(places)
        whole[whole] = places[half[whole]] == places[whole] + length
        whole[whole] = text_of[places[half[whole]]] == text_of[places[whole]]
        names = _renamed(names[whole] * (len(words) + 1) + names[half[whole]])
        places, length = places[whole], 2 * length
    return sorted(found)


def _found(least_words: int, least_repeats: int):
    names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", "collapsed"]

    def described(texts: list[list[bytes]]) -> Iterator[tuple]:
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        flat = np.empty(bounds[-1], object)
        flat[:] = [word for text in texts for word in text]
        runs = periodic_stretches(_renamed(flat), bounds, least_words, least_repeats)
        first = np.searchsorted([start for start, _, _ in runs], bounds)
        for i, text in enumerate(texts):
            own = [(start - int(bounds[i]), end - start, period) for start, end, period in runs[first[i]: first[i + 1]]]
            own.sort(key=lambda run: (run[0], run[2]))
            steps = np.zeros(len(text) + 1, np.int64)
            for start, length, period in own:
                steps[start + period] += 1
                steps[start + length] -= 1
            kept = b" ".join(word for word, covers in zip(text, np.cumsum(steps).tolist()) if not covers) if own else b" ".join(text)
            best = None
            for run in own:  # compares lengths in periods exactly
                if best is None or run[1] * best[2] > best[1] * run[2]:
                    best = run
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in own)
            yield (len(own), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                   hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(), kept.decode() if own else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size, done = batch.column(0), [], 0, 0
            for row, text in enumerate(batch.column(1).to_pylist()):
                texts.append((text or "").encode().split())  # bytes split at the ASCII spaces only
                size += len(texts[-1])
                if size >= BATCH_WORDS or row == batch.num_rows - 1:
                    columns = zip(*described(texts))
                    types = [pa.int64()] * 5 + [pa.string()] * 3
                    yield pa.RecordBatch.from_arrays([ids[done: row + 1], *(pa.array(c, t) for c, t in zip(columns, types))], names)
                    texts, size, done = [], 0, row + 1
    return run


def periodic_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the stretches of every text that repeat with a period of some number of words.

    A run is a stretch with smallest period ``period``, of at least ``least_words`` words and
    ``least_repeats`` periods, that no neighbouring word continues.  Returns a row per text:
    ``doc_id, n_runs``; ``start`` (word number from 0), ``length``, ``period`` and
    ``exponent_milli`` (a thousand times length by period, rounded down) of the run with the
    most repeats, of equals the first, then the one with the shorter period;
    ``runs_sha256``, a digest of all runs; ``collapsed_sha256``, a digest of the words that
    stay when of each run only the first period does, joined by spaces; and ``collapsed``,
    that text itself where there is a run.

    Null counts as empty; a text without runs has no words to drop and null for the best run.
    Rows may repeat ids or have none; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_found(least_words, least_repeats),
                           "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                           "runs_sha256 string, collapsed_sha256 string, collapsed string")
