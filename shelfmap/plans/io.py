"""Sink and conversion jobs that write warehouse tables to folders and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.plans.models import label_index
from shelfmap.plans.text import labelled_text
from shelfmap.operators import text as tops
from shelfmap.operators.joins import bounded_broadcast
from shelfmap.session import work_path
from shelfmap.sources import formats as fmt
from shelfmap.sources.tables import read_table, table_path


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store facts with the columns and types they were written with."""
    return fmt.parquet_scan(spark, table_path(tables_dir, "store_rawdata"))


def parquet_sink(spark: SparkSession, tables_dir: str, codec: str = "zstd") -> DataFrame:
    """Write copy requests as Parquet and read them back; a second write to the path must fail."""
    path = work_path(spark, "copy_requests_parquet")
    df = read_table(spark, tables_dir, "copy_requests")
    fmt.parquet_sink(df, path, codec)
    try:
        fmt.parquet_sink(df, path, codec)
    except Exception:  # the path exists: the write is refused and nothing changes
        pass
    else:
        raise RuntimeError(f"second write to {path} was not refused")
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the item master as gzip CSV with a header and read it back with its schema."""
    items = read_table(spark, tables_dir, "nan_items")
    path = work_path(spark, "nan_items_csv")
    fmt.csv_sink(items, path, header=True, codec="gzip")
    return fmt.csv_read_back(spark, path, items.schema)


def format_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet -> CSV (header, uncompressed) -> Parquet, then read the final folder."""
    src = table_path(tables_dir, "nan_items")
    schema = spark.read.parquet(src).schema
    csv_dir, parquet_dir = work_path(spark, "convert_csv"), work_path(spark, "convert_parquet")
    fmt.format_convert(spark, src, csv_dir, "Parquet", "CSV", schema=schema, codec="false")
    return fmt.format_convert(spark, csv_dir, parquet_dir, "csv", "parquet", schema=schema)


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the module list as ``[id,name,category]`` lines and read the lines back."""
    modules = read_table(spark, tables_dir, "gt_modules").select("nc_moduleid", "ac_module_name", "ac_category")
    path = work_path(spark, "modules_text")
    fmt.text_sink(modules, path, mode="brackets")
    return fmt.text_scan(spark, path)


def _labelled_multi_hot(spark: SparkSession, tables_dir: str):
    lines = labelled_text(read_table(spark, tables_dir, "value_lines"))
    train = lines.where(F.col("label").isNotNull())
    values = train.select("line_id", "label", F.explode(F.split("text", ",")).alias("value")).where(F.col("value") != "")
    vocabulary = tops.sorted_vocabulary(values)
    ids = tops.multi_hot_ids(values, "line_id", vocabulary)
    index = label_index(train.select(F.col("line_id").alias("doc"), "label"))
    rows = (
        train.select("line_id", "label").join(ids, "line_id", "left")
        .join(bounded_broadcast(index.select(F.col("name").alias("label"), F.col("idx").alias("label_id"))), "label")
        .select(F.col("label_id").alias("label"), F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids"))
    )
    return rows, vocabulary


def libsvm_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write labelled multi-hot value lines as LibSVM and read them back as (label, indices)."""
    rows, vocabulary = _labelled_multi_hot(spark, tables_dir)
    path = work_path(spark, "value_lines_libsvm")
    fmt.libsvm_sink(rows, path)
    return _libsvm_indices(spark, path, vocabulary.count())


def _libsvm_indices(spark: SparkSession, path: str, width: int) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    points = fmt.libsvm_scan(spark, path, max(width, 1))
    dense = vector_to_array("features")
    idx = F.filter(F.transform(dense, lambda v, i: F.when(v != 0, i)), lambda i: i.isNotNull())
    return points.select("label", idx.cast("array<int>").alias("indices"))


def libsvm_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the LibSVM folder written from the value lines with width = vocabulary size."""
    rows, vocabulary = _labelled_multi_hot(spark, tables_dir)
    path = work_path(spark, "value_lines_libsvm")
    fmt.libsvm_sink(rows, path)
    return _libsvm_indices(spark, path, vocabulary.count())


# Reference SQL (DuckDB dialect): each written folder must read back as its source table.
PARQUET_SCAN_SQL = "SELECT * FROM store_rawdata"
PARQUET_SINK_SQL = "SELECT * FROM copy_requests"
CSV_SINK_SQL = "SELECT * FROM nan_items"
FORMAT_CONVERT_SQL = "SELECT * FROM nan_items"
TEXT_SINK_SQL = """
SELECT '[' || coalesce(CAST(nc_moduleid AS VARCHAR), 'null') || ',' || coalesce(ac_module_name, 'null') || ','
       || coalesce(ac_category, 'null') || ']' AS value
FROM gt_modules
"""
LIBSVM_SINK_SQL = """
WITH l AS (SELECT line_id, split_part(line, ';', 1) AS label, substr(line, strpos(line, ';') + 1) AS text
           FROM value_lines WHERE split = 'train' AND strpos(line, ';') > 0),
v AS (SELECT line_id, label, unnest(string_split(text, ',')) AS value FROM l WHERE text IS NOT NULL),
vocab AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS id FROM (SELECT DISTINCT value FROM v WHERE value <> '')),
ids AS (SELECT line_id, list_sort(list(DISTINCT CAST(id AS INTEGER))) AS ids FROM v JOIN vocab USING (value) GROUP BY line_id),
idx AS (SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS idx FROM l GROUP BY label)
SELECT idx.idx AS label, coalesce(ids.ids, CAST([] AS INTEGER[])) AS indices
FROM l JOIN idx USING (label) LEFT JOIN ids USING (line_id)
"""
