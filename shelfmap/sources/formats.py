"""Readers and writers for delivered files: CSV, Parquet, JSON, Avro, JDBC, text, LibSVM.

Every reader returns a DataFrame and leaves partitioning to Spark's file sources;
every writer refuses to replace an existing path unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The class name under which the bundled Avro data source is registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Formats accepted by the converter, by lower-case name.
CONVERTIBLE_FORMATS = {"csv": "csv", "parquet": "parquet"}

# Type names allowed in a declared ``name:type`` CSV schema.
DECLARED_TYPES = {"int": T.IntegerType(), "integer": T.IntegerType(), "string": T.StringType()}

# CSV options that make a write/read round trip lossless: spaces kept, empty strings
# distinct from nulls, quotes doubled, embedded newlines allowed, microsecond times.
LOSSLESS_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _codec(codec: str | None) -> str:
    """Compression name; ``None``, ``"false"`` and ``"none"`` mean uncompressed."""
    if codec is None or str(codec).lower() in ("false", "none", "uncompressed", ""):
        return "none"
    return str(codec).lower()


def _csv_read_options(spark_reader, extra: dict):
    # Nothing between delimiters is null, and quotes around nothing are an empty string.  The
    # reader can only tell them apart if nulls get a name that no value has.
    opts = {k: v for k, v in LOSSLESS_CSV.items() if v is not None} | {"emptyValue": "", "nullValue": "\x00null\x00"}
    opts.update({k: v for k, v in extra.items() if v is not None})
    return spark_reader.options(**opts)


# ---------------------------------------------------------------------------
# Text


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``(value)``."""
    return spark.read.text(path)


def whole_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (recursively): ``(path, group, text)``.

    ``group`` is the name of the file's parent folder.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    located = files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    folder = F.regexp_extract("path", r"([^/]+)/[^/]+$", 1)  # percent-encoded, but with a plain +
    return located.select("path", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("group"), "text")


def text_sink(df: DataFrame, path: str, mode: str = "brackets", sep: str = ",") -> None:
    """Write rows as lines: ``[a,b]`` (nulls as ``null``), plain concatenation, or ``key,value``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    if mode == "brackets":
        line = F.concat(F.lit("["), F.concat_ws(sep, *fields), F.lit("]"))
    elif mode == "plain":
        line = F.concat_ws("", *[F.col(c).cast("string") for c in df.columns])
    elif mode == "key_value":
        if len(df.columns) != 2:
            raise ValueError("key_value lines need exactly two columns")
        line = F.concat_ws(sep, *fields)
    else:
        raise ValueError(f"unknown line mode: {mode}")
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


# ---------------------------------------------------------------------------
# CSV


def csv_scan(spark: SparkSession, path: str, header: bool = True, sep: str = ",", infer: bool = True) -> DataFrame:
    """CSV with an optional header and optional type inference."""
    return spark.read.csv(path, header=header, sep=sep, inferSchema=infer)


def parse_declared_schema(spec: str) -> T.StructType:
    """``name:type,...`` with types int, integer or string; all fields nullable."""
    fields = []
    for item in spec.split(","):
        name, _, type_name = item.strip().partition(":")
        dtype = DECLARED_TYPES.get(type_name.strip().lower())
        if not name or dtype is None:
            raise ValueError(f"unsupported column spec: {item!r}")
        fields.append(T.StructField(name.strip(), dtype, True))
    return T.StructType(fields)


def csv_scan_schema(spark: SparkSession, path: str, spec: str, header: bool = True) -> DataFrame:
    """CSV typed by a declared ``name:type`` list."""
    return spark.read.schema(parse_declared_schema(spec)).csv(path, header=header)


def csv_scan_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Comma lines to three text, three float and two int fields.

    Fields are split at every comma (quotes are not special, empty fields kept); a
    missing field is empty; a float is 0.0 when empty or not a number; an int is the
    value only for an optional sign and digits in range, else 0.
    """
    parts = F.split(F.col("value"), ",")

    def field(i):
        return F.coalesce(F.get(parts, i), F.lit(""))

    decimal = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"
    floats = [F.coalesce(F.when(field(i).rlike(decimal), field(i).try_cast("float")), F.lit(0.0).cast("float")) for i in (3, 4, 5)]
    ints = [
        F.coalesce(F.when(field(i).rlike(r"^[+-]?[0-9]+$"), field(i).try_cast("int")), F.lit(0))
        for i in (6, 7)
    ]
    cols = [field(0), field(1), field(2), *floats, *ints]
    return spark.read.text(path).select(*[c.alias(f"col{i + 1}") for i, c in enumerate(cols)])


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of the first file (by name) under ``path``."""
    return spark.read.text(min(spark.read.text(path).inputFiles())).first()["value"]


def csv_scan_header_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header-named all-string columns; every line equal to the header (ignoring case) is dropped."""
    header = first_line(spark, path)
    names = header.split(",")
    lines = spark.read.text(path).where(F.lower("value") != F.lit(header.lower()))
    parts = F.split("value", ",")
    return lines.select(*[F.coalesce(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(names)])


def csv_positional_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """All-string columns ``col-0 .. col-(n-1)``; line 1 stays data; written as Parquet."""
    raw = spark.read.csv(src, header=False)
    named = raw.toDF(*[f"col-{i}" for i in range(len(raw.columns))])
    named.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def csv_sink(df: DataFrame, path: str, header: bool = True, codec: str | None = None, sep: str = ",") -> None:
    """CSV with a header and optional compression, written losslessly (see ``LOSSLESS_CSV``)."""
    opts = {k: v for k, v in LOSSLESS_CSV.items() if v is not None and k != "multiLine"}
    df.write.mode("errorifexists").options(**opts).option("header", header).option("sep", sep).option(
        "compression", _codec(codec)
    ).csv(path)


def _csv_line(cells: Column) -> Column:
    """One CSV line of an array of strings, as ``csv_read_back`` expects it: nothing for null, quotes around an empty string."""
    special = lambda c: (c == "") | c.rlike('[",\\r\\n]') | c.rlike("\\A\\s|\\s\\z")
    quoted = F.transform(cells, lambda c: F.when(c.isNull(), "").when(special(c), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c))
    return F.array_join(quoted, ",")


def csv_datasets_sink(rows: DataFrame, headers: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write many datasets in one job, each as CSV files with its own header in ``path/dataset_id=<id>``.

    ``rows`` are ``(row_id, dataset_id, cells)`` and ``headers`` ``(dataset_id, position, name)``.  A dataset with
    more than about ``rows_per_file`` rows is split into several parts, each with the header, so a large one
    doesn't land in one task.  Missing cells are null, and a dataset without rows has its header alone.
    """
    lines = headers.groupBy("dataset_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "name"))), lambda h: h["name"]).alias("names"))
    sizes = rows.groupBy("dataset_id").agg(F.count("*").alias("n"))
    parts = lines.join(sizes, "dataset_id", "left").select(
        "dataset_id", "names", F.ceil(F.greatest(F.coalesce("n", F.lit(0)), F.lit(1)) / rows_per_file).cast("int").alias("parts"))
    heads = parts.select("dataset_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("bigint").alias("row_id"), _csv_line(F.col("names")).alias("value"))
    padded = F.concat("cells", F.array_repeat(F.lit(None).cast("string"), F.greatest(F.size("names") - F.size("cells"), F.lit(0))))
    data = rows.join(parts, "dataset_id").select("dataset_id", F.pmod(F.xxhash64("row_id"), "parts").cast("int").alias("part"), "row_id", _csv_line(padded).alias("value"))
    spread = heads.unionByName(data).repartition("dataset_id", "part").sortWithinPartitions("dataset_id", "part", F.col("row_id").asc_nulls_first()).drop("row_id")
    spread.write.mode("errorifexists").partitionBy("dataset_id", "part").text(path)


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, sep: str = ",") -> DataFrame:
    """Read a folder written by :func:`csv_sink` with its schema."""
    return _csv_read_options(spark.read.schema(schema), {"header": str(header).lower(), "sep": sep}).csv(path)


# ---------------------------------------------------------------------------
# Parquet and conversion


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, codec: str | None = "zstd") -> None:
    """Write Parquet with a codec; fails if ``path`` exists, leaving it unchanged."""
    df.write.mode("errorifexists").option("compression", _codec(codec)).parquet(path)


def format_convert(spark: SparkSession, src: str, dst: str, in_fmt: str, out_fmt: str,
                   schema: T.StructType | None = None, header: bool = True, codec: str | None = None,
                   sep: str = ",", infer: bool = True) -> DataFrame:
    """Convert between CSV and Parquet folders (format names ignore case) and read the result.

    An unknown format name raises before anything is written; an existing target
    path makes the write fail and stays unchanged.  CSV is read and written with the
    delimiter ``sep``; without a schema its types are inferred, or all strings.
    """
    fin = CONVERTIBLE_FORMATS.get(str(in_fmt).lower())
    fout = CONVERTIBLE_FORMATS.get(str(out_fmt).lower())
    if fin is None or fout is None:
        raise ValueError(f"unknown format: {in_fmt if fin is None else out_fmt}")
    if fin == "csv":
        reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", str(infer).lower())
        df = _csv_read_options(reader, {"header": str(header).lower(), "sep": sep}).csv(src)
    else:
        df = spark.read.parquet(src)
    if fout == "csv":
        csv_sink(df, dst, header=header, codec=codec, sep=sep)
        return csv_read_back(spark, dst, schema or df.schema, header, sep)
    parquet_sink(df, dst, codec=codec)
    return spark.read.parquet(dst)


# ---------------------------------------------------------------------------
# JSON and Avro


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines with an inferred (or given) schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def json_document_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One multi-line JSON document per file, anywhere under ``path`` (no partition columns).

    Without a schema, every file is opened once more to infer it.
    """
    return spark.read.json(path, schema=schema, multiLine=True, recursiveFileLookup=True)


def avro_sink(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").format(AVRO_FORMAT).save(path)


def avro_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


# ---------------------------------------------------------------------------
# JDBC


def jdbc_table_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of a numeric column.

    Bounds only split the work: rows outside them go to the first or last range.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Run a SELECT inside the database and return its rows."""
    return spark.read.format("jdbc").options(url=url, query=sql, **(properties or {})).load()


def jdbc_sink(df: DataFrame, url: str, table: str, column_types: str | None = None) -> None:
    writer = df.write.mode("errorifexists").format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


# ---------------------------------------------------------------------------
# LibSVM and labelled points


def libsvm_sink(df: DataFrame, path: str, label: str = "label", ids: str = "ids") -> None:
    """``label id+1:1 ...`` lines with 1-based ascending indices from 0-based ``ids``."""
    feats = F.array_join(F.transform(F.array_sort(F.array_distinct(ids)), lambda i: F.concat((i + 1).cast("string"), F.lit(":1"))), " ")
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.when(F.size(ids) > 0, feats))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def libsvm_scan(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LibSVM lines to ``(label, features)`` sparse vectors of the given width."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def labeled_point_scan(spark: SparkSession, path: str) -> DataFrame:
    """MLlib text labelled points, dense ``(l,[v,..])`` or sparse ``(l,(n,[i,..],[v,..]))``.

    Returns ``(label, size, indices, values)``; dense points list every index.
    """
    lines = spark.read.text(path).select(F.regexp_replace("value", r"\s+", "").alias("v"))
    sparse = r"^\(([^,]+),\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)\)$"
    dense = r"^\(([^,]+),\[([^\]]*)\]\)$"
    is_sparse = F.col("v").rlike(sparse)

    def nums(s, t):
        return F.when(s == "", F.array().cast(f"array<{t}>")).otherwise(F.split(s, ",").cast(f"array<{t}>"))

    dense_vals = nums(F.regexp_extract("v", dense, 2), "double")
    out = lines.select(
        F.when(is_sparse, F.regexp_extract("v", sparse, 1)).otherwise(F.regexp_extract("v", dense, 1))
        .cast("double").alias("label"),
        F.when(is_sparse, F.regexp_extract("v", sparse, 2).cast("int")).otherwise(F.size(dense_vals)).alias("size"),
        F.when(is_sparse, nums(F.regexp_extract("v", sparse, 3), "int"))
        .when(F.size(dense_vals) > 0, F.sequence(F.lit(0), F.size(dense_vals) - 1))
        .otherwise(F.array().cast("array<int>")).alias("indices"),
        F.when(is_sparse, nums(F.regexp_extract("v", sparse, 4), "double")).otherwise(dense_vals).alias("values"),
    )
    return out


def labeled_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Skip the header; ``x,y,class`` lines to ``features [x, y]`` and an int ``label``."""
    schema = "x double, y double, class int"
    rows = spark.read.schema(schema).csv(path, header=True)
    return rows.select(F.array("x", "y").alias("features"), F.col("class").alias("label"))


# ---------------------------------------------------------------------------
# Catalog tables


def union_append(spark: SparkSession, table: str, df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to ``table`` by column name, creating the table at ``path`` if absent.

    Nothing is deduplicated: rows already present are appended again.
    """
    writer = df.write.mode("append").format("parquet")
    if not spark.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)
