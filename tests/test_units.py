"""Small hand-built cases, including nulls, ties, repeats and non-ASCII text."""

import hashlib
import itertools
import math
import random
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfmap.functions import text as tx
from shelfmap.operators import alignment as al
from shelfmap.operators import relational as rel
from shelfmap.operators import text as tops
from shelfmap.operators.spelling import spell_correct, within_edits
from shelfmap.sources import formats as fmt
from shelfmap.streaming import feed as fs

DICTIONARY = [(2, "PRODUCT", "product_name"), (3, "PRODUCT", "brand"), (4, "MARKET", "store.region")]


def _dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "line_no int, dimension string, term string")


def _catalog(spark, names):
    rows = [(1, i, n, "string", "ds") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "dataset_id long, position int, column_name string, data_type string, "
                                       "dataset_name string")


def test_cosine_counts_repeated_tokens(spark):
    names = spark.createDataFrame([("a_a_b",)], "column_name string")
    terms = spark.createDataFrame([("a/b",)], "term string")
    (row,) = al.token_cosine_pairs(names, terms).collect()
    assert row["score"] == pytest.approx(3 / math.sqrt(10), abs=1e-6)  # 0.948683


def test_align_cosine_cases(spark):
    names = ["Product Name", "region", "store_name", "zzz", "__", None]
    out = {r["position"]: r for r in al.align_cosine(_catalog(spark, names), _dictionary(spark)).collect()}
    assert (out[0]["dimension"], out[0]["score"]) == ("PRODUCT", pytest.approx(1.0))
    assert (out[1]["dimension"], out[1]["score"]) == ("MARKET", pytest.approx(0.707107, abs=1e-6))
    assert (out[2]["dimension"], out[2]["matched_term"]) == ("PRODUCT", "product_name")  # tie to smaller term
    for p in (3, 4, 5):
        assert (out[p]["dimension"], out[p]["matched_term"], out[p]["score"]) == ("MISC", None, 0.0)


def test_align_exact_is_case_sensitive(spark):
    out = {r["column_name"]: r["dimension"] for r in al.align_exact(_catalog(spark, ["brand", "Brand"]),
                                                                     _dictionary(spark)).collect()}
    assert out == {"brand": "PRODUCT", "Brand": "MISC"}


def test_repeated_catalog_rows_give_one_row(spark):
    cat = _catalog(spark, ["brand"]).unionAll(_catalog(spark, ["brand"]))
    assert al.align_exact(cat, _dictionary(spark)).count() == 1


def test_blocked_alignment_agrees_where_a_trigram_is_shared(spark):
    names = ["product nme", "brnd", "store.regoin", "xy"]  # misspellings made up for the test
    exact = {r["position"]: r for r in al.align_string_metrics(_catalog(spark, names), _dictionary(spark)).collect()}
    blocked = {r["position"]: r for r in al.align_string_metrics_blocked(_catalog(spark, names),
                                                                          _dictionary(spark)).collect()}
    assert blocked[0]["matched_term"] == exact[0]["matched_term"] == "product_name"
    assert blocked[2]["matched_term"] == exact[2]["matched_term"] == "store.region"
    assert exact[3]["dimension"] is not None  # every column gets a dimension without blocking


def test_spelling_fixture(spark):
    freqs = spark.createDataFrame([("brand", 5), ("grand", 2)], "word string, freq long")
    # Misspelled words made up for the test.
    words = spark.createDataFrame([(w,) for w in ["grand", "rand", "barnd", "brd", "grnd", "zzzzz"]], "word string")
    out = {r["word"]: r["corrected"] for r in spell_correct(words, freqs).collect()}
    assert out == {"grand": "grand", "rand": "brand", "barnd": "brand", "brd": "brand", "grnd": "grand",
                   "zzzzz": "zzzzz"}


def _edits(word):
    az = string.ascii_lowercase
    out = set()
    for i in range(len(word) + 1):
        a, b = word[:i], word[i:]
        if b:
            out.add(a + b[1:])
            out.update(a + c + b[1:] for c in az)
        if len(b) > 1:
            out.add(a + b[1] + b[0] + b[2:])
        out.update(a + c + b for c in az)
    return out


def test_spelling_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcé_ "
    dictionary = {"".join(rng.choice(alphabet) for _ in range(rng.randint(2, 6))): rng.randint(1, 9) for _ in range(25)}
    words = {"".join(rng.choice(alphabet + "xyz") for _ in range(rng.randint(1, 7))) for _ in range(60)}
    expected = {}
    for w in words:
        if w in dictionary:
            expected[w] = w
            continue
        one = _edits(w)
        two = set(itertools.chain.from_iterable(_edits(x) for x in one))
        for reach in (one, two):
            hits = [d for d in dictionary if d in reach]
            if hits:
                expected[w] = min(hits, key=lambda d: (-dictionary[d], d))
                break
        else:
            expected[w] = w
    freqs = spark.createDataFrame(list(dictionary.items()), "word string, freq long")
    got = {r["word"]: r["corrected"] for r in spell_correct(
        spark.createDataFrame([(w,) for w in words], "word string"), freqs).collect()}
    assert got == expected


def test_two_edit_check():
    assert within_edits("barnd", "brand", 2) and within_edits("brd", "brand", 2)
    assert not within_edits("zzzzz", "brand", 2)


def test_row_index_is_gap_free_and_partition_independent(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 101).alias("k")).repartition(13)
    got = rel.row_index(df, [F.col("k")]).collect()
    assert sorted(r["row_index"] for r in got) == list(range(500))
    assert [r["k"] for r in sorted(got, key=lambda r: r["row_index"])] == sorted(r["k"] for r in got)


def test_paginate_shallow_and_deep(spark, monkeypatch):
    df = spark.range(0, 100).repartition(7)
    assert [r["id"] for r in rel.paginate(df, [F.col("id")], 48, 10).collect()] == list(range(48, 58))
    monkeypatch.setattr(rel, "SHALLOW_PAGE_ROWS", 0)
    assert [r["id"] for r in rel.paginate(df, [F.col("id")], 48, 10).collect()] == list(range(48, 58))


def test_subtract_keeps_left_duplicates(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "v string")
    right = spark.createDataFrame([("b",), (None,)], "v string")
    assert sorted(r["v"] for r in rel.subtract_rows(left, right).collect()) == ["a", "a"]


def test_dedupe_names_by_position(spark):
    df = spark.createDataFrame([(1, 0, "id"), (1, 1, "name"), (1, 2, "age"), (1, 3, "Name"), (1, 4, None)],
                               "g long, p int, n string")
    out = [r["u"] for r in al.dedupe_names(df, "g", "p", "n", "u").orderBy("p").collect()]
    assert out == ["id", "name", "age", "Name_3", None]


def test_normalized_names(spark):
    df = spark.createDataFrame([("unit price ($)",), ("a/b",), ("código",), ("Größe 1",)], "n string")
    assert [r[0] for r in df.select(al.normalized_name("n")).collect()] == ["UNIT_PRICE____", "A/B", "C_DIGO", "GR__E_1"]


def test_key_value_pairs(spark):
    # A made-up message record for the test.
    df = spark.createDataFrame([("x=1, y=a=b,x=2,z=9,broken",)], "v string")
    row = fs.key_value_columns(df, ["x", "y", "w"], F.col("v")).first()
    assert (row["x"], row["y"], row["w"]) == ("2", "a=b", None)


def test_period_labels_utc(spark):
    df = spark.createDataFrame([(1435689100078,)], "ms long").select(F.timestamp_millis("ms").alias("msg_ts"))
    row = fs.period_labels(df).first()
    assert (row["year_label"], row["month_label"]) == ("2015", "2015/06")


def test_lenient_csv(spark, tmp_path):
    path = tmp_path / "lenient"
    path.mkdir()
    # Deliberately malformed lines, made up for the test.
    (path / "part.txt").write_text("a,b,c,1.5,x,,7,1.5\n,, \nshort\n")
    rows = fmt.csv_scan_lenient(spark, str(path)).collect()
    assert tuple(rows[0]) == ("a", "b", "c", 1.5, 0.0, 0.0, 7, 0)
    assert tuple(rows[2]) == ("short", "", "", 0.0, 0.0, 0.0, 0, 0)


def test_declared_schema_rejects_other_types():
    assert [f.name for f in fmt.parse_declared_schema("id:int,name:string").fields] == ["id", "name"]
    with pytest.raises(ValueError):
        fmt.parse_declared_schema("id:long")


def test_frequency_index_ties_alphabetical(spark):
    values = ["a b"] * 3 + ["c b", "b a", "a c", "b c"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["idx"] for r in tops.frequency_index(df, "v").collect()}
    assert got == {"a b": 0.0, "a c": 1.0, "b a": 2.0, "b c": 3.0, "c b": 4.0}


def test_aggregate_fixtures(spark):
    df = spark.createDataFrame([(1, "g", float(v)) for v in range(1, 6)], "k int, g string, v double")
    assert rel.product_reduce(df, "v", ["g"], "p").first()["p"] == 120.0
    names = spark.createDataFrame([("John",), ("Fred",), ("Anna",), ("James",)], "n string")
    counts = {r["c"]: r["count"] for r in names.groupBy(F.substring("n", 1, 1).alias("c")).count().collect()}
    assert counts == {"J": 2, "F": 1, "A": 1}


def test_whitespace_tokens_keep_inner_empties(spark):
    df = spark.createDataFrame([(" a  B\t",), ("",), ("   ",)], "t string")
    got = [r[0] for r in df.select(tx.whitespace_tokens("t")).collect()]
    assert got == [["", "a", "", "b"], [""], []]


def test_char_ngrams_short_names(spark):
    df = spark.createDataFrame([("ab́c",), ("x",), ("",)], "t string")
    got = [r[0] for r in df.select(tops.char_ngrams(F.col("t"), 2)).collect()]
    assert got[1:] == [["x"], []] and len(got[0]) == 3


def test_edit_checks_match_edit_sets():
    rng = random.Random(3)
    for _ in range(60):
        w = "".join(rng.choice("abé_") for _ in range(rng.randint(0, 5)))
        one = _edits(w)
        two = set(itertools.chain.from_iterable(_edits(x) for x in one))
        others = {"".join(rng.choice("abé_") for _ in range(rng.randint(0, 6))) for _ in range(50)}
        for d in {w} | one | set(rng.sample(sorted(two), 50)) | others:
            assert within_edits(w, d, 1) == (d == w or d in one), (w, d)
            assert within_edits(w, d, 2) == (d == w or d in one or d in two), (w, d)


def test_period_labels_ignore_session_zone(spark):
    df = spark.createDataFrame([(1435708799000,)], "ms long").select(F.timestamp_millis("ms").alias("msg_ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = fs.period_labels(df).first()  # 2015-06-30T23:59:59Z is still June 30 in New York
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row_tokyo = fs.period_labels(df).first()  # and already July 1 in Tokyo
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["month_label"], row_tokyo["month_label"]) == ("2015/06", "2015/06")


def test_broker_columns_map_to_feed_names(spark):
    # A made-up broker row for the test.
    df = spark.createDataFrame([("t", 0, 5, bytearray(b"k"), bytearray(b"v"), 0)],
                               "topic string, partition int, offset long, key binary, value binary, ts long")
    df = df.withColumn("timestamp", F.timestamp_seconds("ts")).drop("ts")
    assert fs.from_broker_columns(df).columns == ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value",
                                                  "msg_ts"]


def test_text_sink_line_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    fmt.text_sink(df, str(tmp_path / "b"), mode="brackets")
    fmt.text_sink(df, str(tmp_path / "p"), mode="plain")
    fmt.text_sink(df, str(tmp_path / "kv"), mode="key_value")

    def read(name):
        return sorted(r[0] for r in fmt.text_scan(spark, str(tmp_path / name)).collect())

    assert read("b") == ["[1,a]", "[2,null]"]
    assert read("p") == ["1a", "2"]
    assert read("kv") == ["1,a", "2,null"]
    with pytest.raises(ValueError):
        fmt.text_sink(df, str(tmp_path / "x"), mode="other")


def test_hierarchy_level_columns_ignore_case_and_reject_unknown_levels(spark):
    from shelfmap.operators.warehouse import hierarchy_index, hierarchy_level_columns

    cols = "geo_hier_name string, geo_hier_lvl string, geo_level_code string, Country string, City string"
    rows = [("h1", "country", "1", "FR", "Paris"), ("h1", "CITY", "2", "FR", "Lyon"),
            ("h1", "City", "2", "DE", None), (None, None, None, "IT", "Rome")]
    df = spark.createDataFrame(rows, cols)
    assert hierarchy_level_columns(df) == ["City", "Country"]
    out = {r["City"]: r["City_idx"] for r in hierarchy_index(df).collect()}
    assert out[None] == ""
    assert out["Paris"] == hashlib.sha256(b"Paris").hexdigest()

    # Many distinct level values that name no column: one more than the number of
    # columns is enough to fail, the rest never reach the driver.
    bad = spark.range(1000).select(
        F.lit("h").alias("geo_hier_name"), F.concat(F.lit("lvl"), F.col("id").cast("string")).alias("geo_hier_lvl"),
        F.lit("1").alias("geo_level_code"),
    )
    with pytest.raises(ValueError, match="name no column"):
        hierarchy_level_columns(bad)


def test_csv_keeps_every_string(spark, tmp_path):
    from shelfmap.sources import formats as fmt

    # Made-up strings that a careless CSV round trip would change.
    odd = ["", None, " padded ", 'say "hi"', "two\nlines", "a,b;c", '""', "\\"]
    df = spark.createDataFrame(list(enumerate(odd)), "id int, value string")
    for sep in (",", ";"):
        path = str(tmp_path / f"csv-{ord(sep)}")
        fmt.csv_sink(df, path, sep=sep)
        assert dict(map(tuple, fmt.csv_read_back(spark, path, df.schema, sep=sep).collect())) == dict(enumerate(odd))
        back = fmt.format_convert(spark, path, f"{path}-parquet", "csv", "parquet", schema=df.schema, sep=sep)
        assert dict(map(tuple, back.collect())) == dict(enumerate(odd))


def test_csv_scan_infers_types(spark, tmp_path):
    from shelfmap.sources import formats as fmt

    spark.createDataFrame([(1, "a", 1.5)], "n int, s string, x double").write.csv(str(tmp_path / "in"), header=True)
    got = fmt.csv_scan(spark, str(tmp_path / "in"))
    assert got.dtypes == [("n", "int"), ("s", "string"), ("x", "double")] and got.first() == (1, "a", 1.5)


def test_lenient_numbers_are_plain_decimals(spark, tmp_path):
    from shelfmap.sources import formats as fmt

    (tmp_path / "in.csv").write_text("a,b,c,NaN,1f,0x1p3,1,x\na,b,c,-1.5,2e3,.5,7,8\n")
    got = sorted(tuple(r)[3:] for r in fmt.csv_scan_lenient(spark, str(tmp_path / "in.csv")).collect())
    assert got == [(-1.5, 2000.0, 0.5, 7, 8), (0.0, 0.0, 0.0, 1, 0)]


def test_whole_text_group_is_the_folder_name(spark, tmp_path):
    from shelfmap.sources import formats as fmt

    folder = tmp_path / "A+B é 50%"
    folder.mkdir()
    (folder / "x.txt").write_text("text")
    assert [r["group"] for r in fmt.whole_text_scan(spark, str(tmp_path)).collect()] == ["A+B é 50%"]


def test_cells_by_dimension_keeps_every_cell(spark):
    aligned = spark.createDataFrame([(1, 0, "STORE"), (1, 1, "MISC"), (1, 2, "FACT"), (1, 3, "STORE"), (2, 0, "FACT"), (3, 0, "MISC")], "dataset_id long, position int, dimension string")
    rows = spark.createDataFrame([
        (10, 1, ["a", "b", "c", "d"]), (11, 1, ["a", None]), (12, 1, []), (13, 1, ["a", "b", "c", "d", " e", ""]),
        (20, 2, ["x", "y"]), (21, 2, ["x"]), (40, 4, ["no", "header"]), (41, 4, [])], "row_id long, dataset_id long, cells array<string>")
    found = {(r["row_id"], r["dimension"]): r["cells"] for r in al.cells_by_dimension(rows, aligned).collect()}
    assert found == {
        (10, "STORE"): ["a", "d"], (10, "MISC"): ["b"], (10, "FACT"): ["c"], (11, "STORE"): ["a", None], (11, "MISC"): [None], (11, "FACT"): [None],
        (12, "STORE"): [None, None], (12, "MISC"): [None], (12, "FACT"): [None], (13, "STORE"): ["a", "d"], (13, "MISC"): ["b", " e", ""], (13, "FACT"): ["c"],
        (20, "FACT"): ["x"], (20, "MISC"): ["y"], (21, "FACT"): ["x"], (40, "MISC"): ["no", "header"]}


def test_datasets_are_written_with_their_own_headers(spark, tmp_path):
    headers = spark.createDataFrame([(1, 1, "b"), (1, 0, "a, c"), (2, 0, "x"), (2, 1, "y"), (2, 2, "z"), (3, 0, "alone")], "dataset_id long, position int, name string")
    odd = [("plain", 'quo"te'), (" padded ", "comma, line\nbreak"), (None, ""), ("é", "tab\t"), ("r\r", None)]
    rows = [(i, 1, list(cells)) for i, cells in enumerate(odd)] + [(100 + i, 2, [str(i), "v"]) for i in range(50)]
    path = str(tmp_path / "datasets")
    fmt.csv_datasets_sink(spark.createDataFrame(rows, "row_id long, dataset_id long, cells array<string>"), headers, path, rows_per_file=20)
    read = lambda i, names: [tuple(r)[:len(names)] for r in fmt.csv_read_back(spark, f"{path}/dataset_id={i}/part=*", StructType([StructField(n, StringType()) for n in names])).collect()]
    assert read(1, ["a, c", "b"]) == odd
    assert sorted(read(2, ["x", "y", "z"])) == sorted((str(i), "v", None) for i in range(50))
    assert len(list((tmp_path / "datasets" / "dataset_id=2").iterdir())) == 3 and read(3, ["alone"]) == []
