"""Jobs over store facts, the item master, the module list and copy requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmap.operators import relational as rel
from shelfmap.operators import warehouse as wh
from shelfmap.operators.joins import bounded_broadcast
from shelfmap.operators.joins import lookup_join as _lookup
from shelfmap.session import work_path
from shelfmap.sources import formats as fmt
from shelfmap.sources.catalog import write_folder
from shelfmap.sources.tables import read_table, table_path

# The large store, period and data group used by the store-level jobs.
STORE = "7300014482"
PERIOD = 2150
GROUP = "VOLUMETRIC"


def _facts(spark, d):
    return read_table(spark, d, "store_rawdata")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.select_columns(_facts(spark, tables_dir), ["nc_periodid", 1, 4])


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.filter_equals(_facts(spark, tables_dir), ac_nshopid=STORE, nc_periodid=PERIOD, ac_crefstatus="A")


def filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.filter_contains(read_table(spark, tables_dir, "nan_items"), "ac_description", "biscuits")


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir).select("nc_hash_signature", "f_nan_key", "ac_nshopid", "nc_slot2")
    items = read_table(spark, tables_dir, "nan_items").select("f_nan_key", "nc_moduleid", "ac_brand")
    return facts.join(items, "f_nan_key").select(
        "nc_hash_signature", "f_nan_key", "ac_nshopid", "nc_slot2", "nc_moduleid", "ac_brand"
    )


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fact rows and the returns among them (negative units; null and NaN never match)."""
    return _facts(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("nc_slot1") < 0).alias("matching_rows"),
    )


def product_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.product_reduce(_facts(spark, tables_dir), "nc_conv", ["ac_nshopid", "nc_periodid"], "conv_product")


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.summary_stats(_facts(spark, tables_dir), "nc_slot2", ["ac_dtgroup"])


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir).select("ac_nshopid", "ac_dtgroup").distinct()


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.partition_profile(_facts(spark, tables_dir).select("nc_hash_signature"))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir).select("nc_hash_signature")
    return rel.row_index(facts, [F.col("nc_hash_signature")]).select("row_index", "nc_hash_signature")


def paginate(spark: SparkSession, tables_dir: str, start: int = 48, limit: int = 10) -> DataFrame:
    facts = _facts(spark, tables_dir).select("nc_hash_signature", "ac_nshopid", "nc_periodid", "ac_dtgroup", "nc_slot1")
    return rel.paginate(facts, [F.col("nc_hash_signature").desc()], start, limit)


def stored_page(spark: SparkSession, tables_dir: str, start: int = 1000, limit: int = 25, rows_per_block: int = 100_000) -> DataFrame:
    """A deep page of the facts by store, period and signature, read from a sorted copy that serves all pages."""
    facts = _facts(spark, tables_dir).select("ac_nshopid", "nc_periodid", "nc_hash_signature", "ac_dtgroup", "nc_slot1")
    folder = work_path(spark, "sorted_facts")
    rel.store_sorted(facts, [F.col("ac_nshopid"), F.col("nc_periodid"), F.col("nc_hash_signature")], folder, rows_per_block)
    return rel.read_page(spark, folder, start, limit, rows_per_block)


def dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir).select("nc_hash_signature", "ac_dtgroup")
    return rel.dense_ids(facts, "ac_dtgroup", "group_id").select("nc_hash_signature", "ac_dtgroup", "group_id")


def random_rekey(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return rel.random_rekey(_facts(spark, tables_dir), seed, 1000).select("nc_hash_signature", "salt")


def prefixed_int_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item references without their first character, read as a 32-bit int when well formed."""
    refs = _facts(spark, tables_dir).select("ac_cref").distinct()
    rest = F.expr("substr(ac_cref, 2)")
    number = F.when(rest.rlike("^[+-]?[0-9]+$"), rest.try_cast("int"))
    return refs.select("ac_cref", number.alias("cref_number"))


def store_data_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = rel.filter_equals(_facts(spark, tables_dir), ac_nshopid=STORE, nc_periodid=PERIOD)
    return facts.select("ac_dtgroup").distinct()


def chain_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.chain_join(
        _facts(spark, tables_dir), read_table(spark, tables_dir, "nan_items"),
        read_table(spark, tables_dir, "gt_modules"),
        ac_nshopid=STORE, nc_periodid=PERIOD, ac_dtgroup=GROUP,
    )


def insert_select(spark: SparkSession, tables_dir: str, table: str = "process_facts") -> DataFrame:
    """Append chain_join's rows to a fact table created empty beforehand; report rows written."""
    target = work_path(spark, table)
    spark.createDataFrame([], wh.FACT_SCHEMA).write.parquet(target)
    rows = chain_join(spark, tables_dir).select(*wh.FACT_COLUMNS)
    written = Observation("insert_select")
    rows.observe(written, F.count(F.lit(1)).alias("rows_written")).write.mode("append").parquet(target)
    n = written.get["rows_written"]
    return spark.createDataFrame([(n,)], "rows_written bigint")


def fact_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fact table (written) plus a quarantine table of invalid rows with a reason."""
    raw = spark.read.schema(wh.FACT_SCHEMA).parquet(table_path(tables_dir, "store_rawdata"))
    clean, quarantine = wh.ingest_facts(raw)
    write_folder(spark, quarantine, "fact_quarantine")
    return write_folder(spark, clean, "clean_facts")


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of the cleaned facts: number, units and value per period, data group and module category.

    Facts of unknown items, modules or categories stay, with a null category.  They are added
    up per item before the items are joined, so a much-sold item is one row per period.
    """
    raw = spark.read.schema(wh.FACT_SCHEMA).parquet(table_path(tables_dir, "store_rawdata"))
    measures = ["facts", "units", "sales_value"]
    clean = wh.ingest_facts(raw)[0].select("nc_periodid", "ac_dtgroup", "f_nan_key", F.lit(1).alias("facts"), F.col("nc_slot1").alias("units"), F.col("nc_slot2").alias("sales_value"))
    per_item = clean.groupBy("nc_periodid", "ac_dtgroup", "f_nan_key").agg(*(F.sum(m).alias(m) for m in measures))
    modules = read_table(spark, tables_dir, "gt_modules").select("nc_moduleid", F.nullif(F.upper(F.trim("ac_category")), F.lit("")).alias("category"))
    items = read_table(spark, tables_dir, "nan_items").select("f_nan_key", "nc_moduleid").join(bounded_broadcast(modules), "nc_moduleid")
    report = per_item.join(items.select("f_nan_key", "category"), "f_nan_key", "left")
    return report.groupBy("nc_periodid", "ac_dtgroup", "category").agg(*(F.sum(m).alias(m) for m in measures))


def donor_copy(spark: SparkSession, tables_dir: str, process_table: str = "process_facts") -> DataFrame:
    """Copy donor facts per request, append them to the process fact table, write the report.

    The copied rows are written once as this run's batch; the batch is appended to the
    process fact table (created on first use) and the per-request report counts the
    rows of the written batch, so it reports what was really written.
    """
    requests = read_table(spark, tables_dir, "copy_requests")
    copied = wh.donor_copy(
        _facts(spark, tables_dir), read_table(spark, tables_dir, "nan_items"),
        read_table(spark, tables_dir, "gt_modules"), requests,
    )
    batch = write_folder(spark, copied, "donor_copy_batch")
    fmt.union_append(spark, process_table, batch.select(*wh.FACT_COLUMNS), work_path(spark, process_table))
    write_folder(spark, wh.copy_report(batch, requests), "donor_copy_report")
    return batch


def copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows copied per request and whether the request failed for lack of donor data."""
    requests = read_table(spark, tables_dir, "copy_requests")
    copied = wh.donor_copy(
        _facts(spark, tables_dir), read_table(spark, tables_dir, "nan_items"),
        read_table(spark, tables_dir, "gt_modules"), requests,
    )
    return wh.copy_report(copied, requests)


# ---------------------------------------------------------------------------
# Items and modules


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = read_table(spark, tables_dir, "nan_items").select("f_nan_key", "nc_moduleid")
    modules = read_table(spark, tables_dir, "gt_modules")
    return _lookup(items, modules, "nc_moduleid", "ac_module_name", "module_name", "UNKNOWN MODULE")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    brand = F.col("ac_brand")
    initial = F.when(F.length(brand) > 0, F.substring(brand, 1, 1))
    return read_table(spark, tables_dir, "nan_items").groupBy(initial.alias("initial")).agg(
        F.count(F.lit(1)).alias("n")
    )


def sha256_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = read_table(spark, tables_dir, "nan_items")
    return items.select(
        "f_nan_key",
        F.coalesce(F.sha2("ac_ean", 256), F.lit("")).alias("ean_key"),
        F.coalesce(F.sha2("ac_description", 256), F.lit("")).alias("desc_key"),
    )


# ---------------------------------------------------------------------------
# Copy requests


def _requests(spark, d):
    return read_table(spark, d, "copy_requests")


def collect_and_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, the sorted donor list with repeats, and the number of requests.

    Requests are first counted per (period, donor), a partial aggregation, so the
    shuffle carries one row per distinct donor of a period rather than every request;
    the repeats are restored from the counts when the list is built.
    """
    per_donor = _requests(spark, tables_dir).groupBy("nc_periodid", "ac_ostore").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_donor.groupBy("nc_periodid").agg(
        F.sort_array(F.collect_list(F.struct("ac_ostore", "_n"))).alias("_d"),
        F.sum("_n").alias("n_requests"),
    )
    donors = F.flatten(F.transform("_d", lambda s: F.array_repeat(s["ac_ostore"], s["_n"].cast("int"))))
    return grouped.select("nc_periodid", donors.alias("donors"), "n_requests")


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _requests(spark, tables_dir).select("request_id", "requested_at", "ac_ostore").orderBy(
        F.col("requested_at").desc(), F.col("request_id").desc()
    )


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return _requests(spark, tables_dir).select("request_id", "ac_ostore", "ac_dstore").orderBy("request_id").limit(n)


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    req = _requests(spark, tables_dir).select("request_id")
    return rel.random_split(req, [0.7, 0.3], seed, ["request_id"], ["train", "test"])


def zip_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = _requests(spark, tables_dir).select("request_id", "requested_at")
    zipped = rel.zip_by_position(
        req.select("request_id"), [F.col("request_id")],
        req, [F.col("requested_at").desc(), F.col("request_id").desc()],
    )
    return zipped.select("position", F.col("left_request_id").alias("left_id"), F.col("right_request_id").alias("right_id"))


def sql_over_table(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Register the requests as a view and count them per donor for a bound period."""
    _requests(spark, tables_dir).createOrReplaceTempView("copy_requests")
    return spark.sql(
        "SELECT ac_ostore, count(*) AS n FROM copy_requests WHERE nc_periodid = :p GROUP BY ac_ostore",
        args={"p": period},
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables as views, one per job above.

_FACT_COLS = ", ".join(wh.FACT_COLUMNS)

SELECT_COLUMNS_SQL = "SELECT nc_periodid, ac_nshopid, ac_dtgroup FROM store_rawdata"

FILTER_EQUALS_SQL = (
    f"SELECT {_FACT_COLS} FROM store_rawdata "
    "WHERE ac_nshopid = '7300014482' AND nc_periodid = 2150 AND ac_crefstatus = 'A'"
)

FILTER_CONTAINS_SQL = "SELECT * FROM nan_items WHERE contains(ac_description, 'biscuits')"

INNER_JOIN_SQL = """
SELECT f.nc_hash_signature, f.f_nan_key, f.ac_nshopid, f.nc_slot2, i.nc_moduleid, i.ac_brand
FROM store_rawdata f JOIN nan_items i ON f.f_nan_key = i.f_nan_key
"""

ROW_COUNT_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE nc_slot1 < 0 AND NOT isnan(nc_slot1)) AS matching_rows
FROM store_rawdata
"""

PRODUCT_REDUCE_SQL = """
SELECT ac_nshopid, nc_periodid, coalesce(product(nc_conv), 1.0) AS conv_product
FROM store_rawdata GROUP BY ac_nshopid, nc_periodid
"""

SUMMARY_STATS_SQL = """
SELECT ac_dtgroup, max(v) AS max_value, sum(v) AS sum_value, avg(v) AS mean_value, stddev_pop(v) AS stddev_pop
FROM (SELECT ac_dtgroup, CASE WHEN isnan(nc_slot2) THEN NULL ELSE nc_slot2 END AS v FROM store_rawdata)
GROUP BY ac_dtgroup
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT ac_nshopid, ac_dtgroup FROM store_rawdata"

ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY nc_hash_signature) - 1 AS row_index, nc_hash_signature FROM store_rawdata
"""

PAGINATE_SQL = """
SELECT nc_hash_signature, ac_nshopid, nc_periodid, ac_dtgroup, nc_slot1 FROM store_rawdata
ORDER BY nc_hash_signature DESC LIMIT 10 OFFSET 48
"""

STORED_PAGE_SQL = """
SELECT ac_nshopid, nc_periodid, nc_hash_signature, ac_dtgroup, nc_slot1 FROM store_rawdata
ORDER BY ac_nshopid NULLS FIRST, nc_periodid, nc_hash_signature LIMIT 25 OFFSET 1000
"""

DENSE_IDS_SQL = """
SELECT nc_hash_signature, ac_dtgroup,
       CAST(CASE WHEN ac_dtgroup IS NULL THEN NULL ELSE dense_rank() OVER (ORDER BY ac_dtgroup) - 1 END AS INTEGER) AS group_id
FROM store_rawdata
"""

PREFIXED_INT_COLUMN_SQL = """
SELECT DISTINCT ac_cref,
       CASE WHEN regexp_full_match(substr(ac_cref, 2), '[+-]?[0-9]+') THEN TRY_CAST(substr(ac_cref, 2) AS INTEGER) END
         AS cref_number
FROM store_rawdata
"""

STORE_DATA_GROUPS_SQL = """
SELECT DISTINCT ac_dtgroup FROM store_rawdata WHERE ac_nshopid = '7300014482' AND nc_periodid = 2150
"""

CHAIN_JOIN_SQL = f"""
SELECT {", ".join("f." + c for c in wh.FACT_COLUMNS)}
FROM store_rawdata f JOIN nan_items i ON f.f_nan_key = i.f_nan_key JOIN gt_modules m ON i.nc_moduleid = m.nc_moduleid
WHERE f.ac_nshopid = '7300014482' AND f.nc_periodid = 2150 AND f.ac_dtgroup = 'VOLUMETRIC'
"""

INSERT_SELECT_SQL = f"SELECT count(*) AS rows_written FROM ({CHAIN_JOIN_SQL})"

FACT_INGEST_SQL = f"""
SELECT DISTINCT ON (nc_hash_signature)
  {", ".join("trim(ac_nshopid) AS ac_nshopid" if c == "ac_nshopid" else
             "upper(trim(ac_dtgroup)) AS ac_dtgroup" if c == "ac_dtgroup" else c for c in wh.FACT_COLUMNS)}
FROM store_rawdata
WHERE trim(ac_nshopid) <> '' AND upper(trim(ac_dtgroup)) IN ('VOLUMETRIC', 'VOL_RCC', 'PRICE', 'PROMO', 'DISTRIB', 'STOCK')
  AND f_nan_key IS NOT NULL
"""

CATEGORY_SALES_SQL = """
SELECT nc_periodid, ac_dtgroup, nullif(upper(trim(ac_category)), '') AS category,
       count(*) AS facts, sum(nc_slot1) AS units, sum(nc_slot2) AS sales_value
FROM (""" + FACT_INGEST_SQL + """) LEFT JOIN nan_items USING (f_nan_key) LEFT JOIN gt_modules USING (nc_moduleid)
GROUP BY ALL
"""

DONOR_COPY_SQL = f"""
SELECT r.request_id,
  {", ".join("r.ac_dstore AS ac_nshopid" if c == "ac_nshopid" else "f." + c for c in wh.FACT_COLUMNS)}
FROM copy_requests r
JOIN store_rawdata f ON trim(f.ac_nshopid) = r.ac_ostore AND f.nc_periodid = r.nc_periodid
                    AND upper(trim(f.ac_dtgroup)) = r.ac_dtgroup
JOIN nan_items i ON f.f_nan_key = i.f_nan_key
JOIN (SELECT DISTINCT nc_moduleid FROM gt_modules) m ON i.nc_moduleid = m.nc_moduleid
"""

LOOKUP_JOIN_SQL = """
SELECT i.f_nan_key, i.nc_moduleid, coalesce(m.ac_module_name, 'UNKNOWN MODULE') AS module_name
FROM nan_items i LEFT JOIN gt_modules m ON i.nc_moduleid = m.nc_moduleid
"""

COUNT_BY_KEY_SQL = """
SELECT CASE WHEN length(ac_brand) > 0 THEN substr(ac_brand, 1, 1) END AS initial, count(*) AS n
FROM nan_items GROUP BY 1
"""

SHA256_KEYS_SQL = """
SELECT f_nan_key, coalesce(sha256(ac_ean), '') AS ean_key, coalesce(sha256(ac_description), '') AS desc_key
FROM nan_items
"""

COLLECT_AND_SUM_SQL = """
SELECT nc_periodid, list_sort(list(ac_ostore)) AS donors, count(*) AS n_requests
FROM copy_requests GROUP BY nc_periodid
"""

SORT_ROWS_SQL = "SELECT request_id, requested_at, ac_ostore FROM copy_requests"

HEAD_ROWS_SQL = "SELECT request_id, ac_ostore, ac_dstore FROM copy_requests ORDER BY request_id LIMIT 5"

ZIP_BY_POSITION_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY request_id) - 1 AS position, request_id FROM copy_requests),
r AS (SELECT row_number() OVER (ORDER BY requested_at DESC, request_id DESC) - 1 AS position, request_id
      FROM copy_requests)
SELECT l.position, l.request_id AS left_id, r.request_id AS right_id FROM l JOIN r ON l.position = r.position
"""

SQL_OVER_TABLE_SQL = """
SELECT ac_ostore, count(*) AS n FROM copy_requests WHERE nc_periodid = 2150 GROUP BY ac_ostore
"""
