"""Jobs without reference SQL, checked against brute force, closed forms or invariants."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfmap.functions.text import VALUE_STOP_WORDS
from shelfmap.operators import relational as rel
from shelfmap.plans import catalog, facts, feed, models, text
from shelfmap.sources import formats as fmt
from shelfmap.sources.tables import read_table


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def test_recommend_corrects_then_aligns(spark, tmp_path):
    dictionary = spark.createDataFrame([(2, "PRODUCT", "product_name"), (3, "MARKET", "store.region")],
                                       "line_no int, dimension string, term string")
    # Misspelled headers made up for the test.
    cat = spark.createDataFrame([(1, 0, "Prodcut Name", "string", "d"), (1, 1, "stor regoin", "string", "d")],
                                "dataset_id long, position int, column_name string, data_type string, dataset_name string")
    cat.write.parquet(str(tmp_path / "column_catalog.parquet"))
    dictionary.write.parquet(str(tmp_path / "dimension_terms.parquet"))
    out = {r["position"]: r for r in text.recommend_dimensions(spark, str(tmp_path)).collect()}
    assert (out[0]["corrected_name"], out[0]["dimension"], out[0]["confidence"]) == ("product name", "PRODUCT",
                                                                                     pytest.approx(100.0))
    assert (out[1]["corrected_name"], out[1]["dimension"]) == ("store region", "MARKET")


def test_token_vote_shares(spark, sf001):
    votes = models.nb_token_vote(spark, sf001).collect()
    per_line = Counter()
    for r in votes:
        assert 0 < r["share"] <= 1
        per_line[r["line_id"]] += r["share"]
    assert all(total == pytest.approx(1.0) for total in per_line.values())


def test_holdout_error_and_accuracy(spark, sf001):
    row = models.holdout_error(spark, sf001).first()
    assert 0 <= row["error"] <= 1 and row["error"] + row["accuracy"] == pytest.approx(1.0)


def test_forest_kmeans_word2vec_shapes(spark, sf001):
    test_lines = read_table(spark, sf001, "value_lines").where(F.col("split") == "test").count()
    labels = {r["label"] for r in text.split_labeled_text(spark, sf001).select(F.col("category").alias("label")).collect()}
    preds = models.rf_classify(spark, sf001).collect()
    assert len(preds) == test_lines and all(p["prediction"] in labels for p in preds)
    clusters = models.kmeans_text(spark, sf001).collect()
    assert len(clusters) == 400 and {c["cluster"] for c in clusters} <= {0, 1, 2}
    vectors = models.word2vec_fit(spark, sf001).collect()
    assert vectors and all(len(v["vector"]) == 3 for v in vectors)


def test_split_and_salt_are_seeded(spark, sf001):
    a = {r["request_id"]: r["set"] for r in facts.random_split(spark, sf001).collect()}
    b = {r["request_id"]: r["set"] for r in facts.random_split(spark, sf001).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}
    salts = facts.random_rekey(spark, sf001)
    n = salts.count()
    counts = [r["count"] for r in salts.groupBy("salt").count().collect()]
    mean, sd = n / 1000, math.sqrt(n / 1000)
    assert all(0 <= r["salt"] < 1000 for r in salts.select("salt").distinct().collect())
    assert all(abs(c - mean) <= 5 * sd + 1 for c in counts)


def test_partition_profile_covers_every_row(spark, sf001):
    total = sum(r["n"] for r in facts.partition_profile(spark, sf001).collect())
    assert total == read_table(spark, sf001, "store_rawdata").count()


def test_describe_tables(spark, sf001):
    rows = catalog.describe_tables(spark, sf001).collect()
    assert [r["column_name"] for r in rows if r["table_name"] == "gt_modules"] == ["nc_moduleid", "ac_module_name",
                                                                                   "ac_category"]
    assert all(r["data_type"] == "string" for r in catalog.describe_string_columns(spark, sf001).collect())


def test_hashing_tf_totals_per_document(spark, sf001):
    totals = {r["f_nan_key"]: r["t"] for r in text.hashing_tf(spark, sf001).groupBy("f_nan_key").agg(
        F.sum("count").alias("t")).collect()}
    tokens = text.tokenize_whitespace(spark, sf001).where(F.col("token") != "").groupBy("f_nan_key").count().collect()
    assert totals == {r["f_nan_key"]: float(r["count"]) for r in tokens}


def test_stream_preview_caps_each_batch(spark, sf001):
    rows = feed.stream_preview(spark, sf001).collect()
    per_batch = Counter(r["batch_id"] for r in rows)
    assert rows and all(n <= 10 for n in per_batch.values())


def test_labeled_points_dense_and_sparse(spark, tmp_path):
    (tmp_path / "p.txt").write_text("(1.0,[0.5,0.0,2.0])\n(0.0,(4,[1,3],[1.0,2.5]))\n(2.0,[])\n")
    rows = fmt.labeled_point_scan(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(1.0, 3, [0, 1, 2], [0.5, 0.0, 2.0]), (0.0, 4, [1, 3], [1.0, 2.5]),
                                        (2.0, 0, [], [])]


def test_value_tokens_drop_stop_words(spark):
    from shelfmap.functions.text import value_tokens

    df = spark.createDataFrame([("The,Brand,x,a1,, coffee ,with",)], "t string")
    assert df.select(value_tokens("t")).first()[0] == ["brand", " coffee "]
    assert len(VALUE_STOP_WORDS) == 28


def test_format_convert_rejects_unknown_format_and_existing_path(spark, tmp_path, sf001):
    src = f"{sf001}/gt_modules.parquet"
    with pytest.raises(ValueError):
        fmt.format_convert(spark, src, str(tmp_path / "out"), "parquet", "orc")
    assert not (tmp_path / "out").exists()
    fmt.format_convert(spark, src, str(tmp_path / "csv"), "PARQUET", "Csv")
    with pytest.raises(Exception):
        fmt.format_convert(spark, src, str(tmp_path / "csv"), "parquet", "csv")


def test_donor_copy_appends_to_the_process_table(spark, sf001):
    batch = facts.donor_copy(spark, sf001, process_table="process_facts_check")
    assert spark.table("process_facts_check").count() == batch.count()
    report = facts.copy_report(spark, sf001).collect()
    assert all((r["rows_written"] > 0) == (r["status"] == "copied") for r in report)


def _value_tokens(text):
    stops = set(VALUE_STOP_WORDS)
    return [t for t in text.lower().split(",") if len(t) >= 2 and not any(c.isdigit() for c in t) and t not in stops]


def test_token_vote_matches_closed_form(spark, sf001):
    lines = read_table(spark, sf001, "value_lines").collect()
    train, test = [], []
    for r in lines:
        if r["split"] == "train" and r["line"] is not None and ";" in r["line"]:
            label, text = r["line"].split(";", 1)
            train.append((label, _value_tokens(text)))
        elif r["split"] == "test":
            test.append((r["line_id"], _value_tokens(r["line"]) if r["line"] is not None else []))
    labels = sorted({lb for lb, _ in train})
    vocab = {t for _, toks in train for t in toks}
    docs = Counter(lb for lb, _ in train)
    counts = Counter((lb, t) for lb, toks in train for t in toks)
    totals = Counter(lb for lb, toks in train for _ in toks)
    n, k, v = len(train), len(labels), len(vocab)

    def predict(token):
        def score(lb):
            s = math.log((docs[lb] + 1) / (n + k))
            if token in vocab:
                s += math.log((counts[(lb, token)] + 1) / (totals[lb] + v))
            return s
        return max(labels, key=lambda lb: (round(score(lb), 12), [-ord(c) for c in lb]))

    expected = {}
    for line_id, toks in test:
        for lb, c in Counter(predict(t) for t in toks).items():
            expected[(line_id, lb)] = c / len(toks)
    got = {(r["line_id"], r["category"]): r["share"] for r in models.nb_token_vote(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[key] - expected[key]) < 1e-9 for key in got)


def test_fact_ingest_accounts_for_every_signature(spark, data_root):
    from shelfmap.operators import warehouse as wh

    odd = f"{data_root}/odd"
    raw = spark.read.schema(wh.FACT_SCHEMA).parquet(f"{odd}/store_rawdata.parquet")
    clean, quarantine = wh.ingest_facts(raw)
    clean_sigs = {r[0] for r in clean.select("nc_hash_signature").collect()}
    quarantined = quarantine.select("nc_hash_signature", "reason").collect()
    assert clean.count() == len(clean_sigs)
    assert all(r["reason"] for r in quarantined)
    assert not clean_sigs & {r[0] for r in quarantined}
    all_sigs = {r[0] for r in raw.select("nc_hash_signature").distinct().collect()}
    assert clean_sigs | {r[0] for r in quarantined} == all_sigs
    assert quarantine.count() == raw.count() - raw.join(clean.select("nc_hash_signature"), "nc_hash_signature",
                                                         "left_semi").count()


def test_value_synonyms_come_from_the_same_lines(spark, tmp_path):
    # Made-up lines: fruit and tools never share one.
    groups = [["apple", "pear", "plum", "fig"], ["saw", "file", "drill", "rasp"]]
    rng = random.Random(1)
    lines = [(i, "train", "KIND;" + ",".join(rng.sample(groups[i % 2], 3))) for i in range(600)] + [(600, "test", None), (601, "test", "apple,,")]
    spark.createDataFrame(lines, "line_id long, split string, line string").write.parquet(f"{tmp_path}/value_lines.parquet")
    rows = models.value_synonyms(spark, str(tmp_path), size=8, probe="pear", k=3).orderBy("rank").collect()
    assert [r["probe"] for r in rows] == ["pear"] * 3 and {r["word"] for r in rows} == {"apple", "plum", "fig"}
    assert models.value_synonyms(spark, str(tmp_path), size=4).count() == 7


def test_pages_of_a_sorted_copy_tile_the_table_and_read_their_blocks_only(spark, tmp_path):
    folder = str(tmp_path / "sorted")
    rows = [(i * 37 % 101 if i % 9 else None, "x" * (i % 3)) for i in range(230)] + [(5, "twice")] * 2
    rel.store_sorted(spark.createDataFrame(rows, "a int, b string").repartition(4), [F.col("a").desc()], folder, rows_per_block=50)
    pages = [[tuple(r) for r in rel.read_page(spark, folder, start, 33, rows_per_block=50).collect()] for start in range(0, 264, 33)]
    assert [len(p) for p in pages] == [33] * 7 + [1]
    assert sum(pages, []) == sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    files = rel.read_page(spark, folder, 110, 30, rows_per_block=50)
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_block" in plan and "(_block" in plan


def test_json_documents_with_a_schema_are_not_opened_to_infer_it(spark, tmp_path):
    from shelfmap.sources import formats

    (tmp_path / "a=1").mkdir()
    (tmp_path / "a=1" / "doc.json").write_text('{\n  "id": "7",\n  "sources": []\n}\n')
    rows = formats.json_document_scan(spark, str(tmp_path), "id string, sources array<string>")
    assert rows.dtypes == [("id", "string"), ("sources", "array<string>")]
    assert [tuple(r) for r in rows.collect()] == [("7", [])]
