"""Physical plans: no unintended all-pairs joins, no single-task windows, pushdown reaches the scan."""

import pytest
from shelfmap.llm import byte_pairs
from shelfmap.operators import alignment as al
from shelfmap.plans import facts, text
from shelfmap.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_string_alignment_makes_no_pairs(spark, data_root):
    d = f"{data_root}/sf0.001"
    catalog, dictionary = read_table(spark, d, "column_catalog"), al.clean_dictionary(read_table(spark, d, "dimension_terms"))
    plan = _plan(al.align_string_metrics(catalog, dictionary))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _formatted(spark, facts.filter_equals(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(ac_nshopid,7300014482)" in plan and "EqualTo(nc_periodid,2150)" in plan
    summary = _formatted(spark, facts.summary_stats(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<ac_dtgroup:string,nc_slot2:double>" in summary
    assert "partial_max" in summary  # combined map-side before the shuffle


def test_shallow_page_is_a_top_k(spark, data_root):
    plan = _plan(facts.paginate(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject(limit=58, offset=48" in plan


def test_broadcast_only_within_the_bound(spark, data_root):
    from shelfmap.operators import joins

    modules = read_table(spark, f"{data_root}/sf0.001", "gt_modules")
    assert joins.bounded_broadcast(modules, max_rows=10) is modules  # 400 rows: left to the planner
    hinted = joins.bounded_broadcast(modules, max_rows=10_000)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()


def test_merges_stay_out_of_the_plan(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257}
    encoded = byte_pairs.encode_texts(spark.createDataFrame([(1, "abcab")], "doc_id long, text string"), ranks)
    assert len(encoded._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert encoded.first().ids == [257, 256]
