"""Periodic runs against a search over all periods, on small texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from shelfmap.llm.periodic_runs import periodic_runs, periodic_stretches


def plain_runs(words, least_words=24, least_repeats=3):
    """All runs ``(start, end, period)``, period by period."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stretch = words[start: end + period]
            has = lambda p: all(a == b for a, b in zip(stretch, stretch[p:]))
            if end > start and len(stretch) >= max(least_words, least_repeats * period) and not any(has(p) for p in range(1, period)):
                found.append((start, end + period, period))
            start = max(end, start + 1)
    return sorted(found)


def repetitive_words(rng, longest):
    words = []
    while len(words) < longest:
        unit = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 33]))]
        words += (unit * rng.randint(1, 7))[: rng.randint(1, 120)]
    return words[:longest]


def test_stretches_equal_a_search_over_all_periods():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive_words(rng, rng.randint(0, 250)) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0, *map(len, texts)])
        for least in ((24, 3), (rng.choice([6, 10, 40]), rng.choice([3, 4]))):
            expected = [(bounds[i] + s, bounds[i] + e, p) for i, text in enumerate(texts) for s, e, p in plain_runs(text, *least)]
            assert periodic_stretches(np.array(sum(texts, []), np.int64), bounds, *least) == sorted(expected)


def test_runs_of_texts_and_odd_rows(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{w}" for w in repetitive_words(rng, rng.randint(0, 300))) for _ in range(60)]
    texts += [None, "", " \n\t", "a " * 23, "a " * 24, "a b " * 12, "na\x85na " * 30, "Ab ab " * 20, "x  y\n" * 50_000, texts[0], texts[0]]
    rows = [(i if i % 20 else 0, text, 1, "x") for i, text in enumerate(texts)] + [(None, "z " * 30, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, period string").repartition(3)
    by_text = {}
    for row in periodic_runs(docs).collect():
        by_text.setdefault(row["doc_id"], []).append(row)
    assert sum(map(len, by_text.values())) == len(rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text, *_ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, len(words), 2)] if len(words) > 1000 else plain_runs(words)
        best = min(runs, key=lambda r: (-(r[1] - r[0]) / r[2], r[0], r[2]), default=None)
        dropped = {w for s, e, p in runs for w in range(s + p, e)}
        collapsed = " ".join(word for at, word in enumerate(words) if at not in dropped)
        expected = (len(runs), *((best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4),
                    sha("".join(f"{s},{e - s},{p}\n" for s, e, p in sorted(runs, key=lambda r: (r[0], r[2])))), sha(collapsed), collapsed if runs else None)
        assert expected in [tuple(row)[1:] for row in by_text[i]]


def test_empty_table_and_limits(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        periodic_stretches(np.zeros(9, np.int64), np.array([0, 9]), least_repeats=2)
