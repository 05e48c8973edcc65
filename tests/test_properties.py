"""Property tests with generated inputs."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shelfmap.operators import alignment as al
from shelfmap.operators import relational as rel

NAME_CHARS = st.sampled_from(list("abAB_/. é"))
NAMES = st.text(NAME_CHARS, min_size=0, max_size=8)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _vector(text):
    return Counter(t for t in re.split(r"[_/ .]", text.lower()) if t)


def _cosine(a, b):
    va, vb = _vector(a), _vector(b)
    dot = sum(va[t] * vb[t] for t in va)
    if not dot:
        return 0.0
    return dot / math.sqrt(sum(v * v for v in va.values()) * sum(v * v for v in vb.values()))


@SLOW
@given(st.lists(NAMES, min_size=1, max_size=6), st.lists(NAMES, min_size=1, max_size=6))
def test_token_cosine_matches_brute_force(spark, names, terms):
    got = {(r["column_name"], r["term"]): r["score"] for r in al.token_cosine_pairs(
        spark.createDataFrame([(n,) for n in names], "column_name string"),
        spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    expected = {(n, t): _cosine(n, t) for n in set(names) for t in set(terms) if _cosine(n, t) > 0}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


@SLOW
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=40), st.integers(1, 9))
def test_row_index_does_not_depend_on_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    rows = sorted(rel.row_index(df, [F.col("k")]).collect(), key=lambda r: r["row_index"])
    assert [r["row_index"] for r in rows] == list(range(len(keys)))
    assert [r["k"] for r in rows] == sorted(keys)
