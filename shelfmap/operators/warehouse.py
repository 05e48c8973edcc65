"""Warehouse steps on store facts: ingest, chained item joins, donor copies, hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.operators.joins import bounded_broadcast

# The declared schema of delivered weekly store facts (27 columns).
FACT_SCHEMA = T.StructType(
    [
        T.StructField("nc_periodid", T.IntegerType()),
        T.StructField("ac_nshopid", T.StringType()),
        T.StructField("ac_cref", T.StringType()),
        T.StructField("ac_crefsuffix", T.StringType()),
        T.StructField("ac_dtgroup", T.StringType()),
        T.StructField("nc_hash_signature", T.LongType()),
        T.StructField("ac_creftype", T.StringType()),
        T.StructField("ac_xcodegr", T.StringType()),
        T.StructField("ac_xcodegrmatch", T.StringType()),
        T.StructField("f_nan_key", T.LongType()),
        T.StructField("nc_conv", T.DoubleType()),
        T.StructField("ac_crefstatus", T.StringType()),
        T.StructField("ac_subtag", T.StringType()),
        *[T.StructField(f"nc_slot{i}", T.DoubleType()) for i in range(1, 11)],
        T.StructField("ac_cslot1", T.StringType()),
        T.StructField("ac_cslot2", T.StringType()),
        T.StructField("dt_loaded", T.TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The data groups a fact may carry after normalisation.
DATA_GROUPS = ["VOLUMETRIC", "VOL_RCC", "PRICE", "PROMO", "DISTRIB", "STOCK"]


def normalise_facts(facts: DataFrame) -> DataFrame:
    """Trim the store id; trim and upper-case the data group."""
    return facts.withColumn("ac_nshopid", F.trim("ac_nshopid")).withColumn(
        "ac_dtgroup", F.upper(F.trim("ac_dtgroup"))
    )


def fact_rejection_reason(store="ac_nshopid", group="ac_dtgroup", item="f_nan_key"):
    """Why a normalised fact is invalid, or null when it is valid."""
    return (
        F.when(F.col(store).isNull() | (F.col(store) == ""), F.lit("missing store id"))
        .when(F.col(group).isNull(), F.lit("missing data group"))
        .when(~F.col(group).isin(DATA_GROUPS), F.lit("unknown data group"))
        .when(F.col(item).isNull(), F.lit("missing item key"))
    )


def ingest_facts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered facts into a clean table and a quarantine.

    Clean: valid rows, normalised, one row per ``nc_hash_signature`` (rows sharing a
    signature are identical copies, so ``any_value`` keeps any one; the aggregation
    combines map-side, so a heavily repeated signature does not skew).
    Quarantine: every invalid row as delivered plus a ``reason``.
    """
    checked = normalise_facts(raw).withColumn("_reason", fact_rejection_reason())
    rest = [c for c in FACT_COLUMNS if c != "nc_hash_signature"]
    clean = (
        checked.where(F.col("_reason").isNull())
        .groupBy("nc_hash_signature")
        .agg(F.any_value(F.struct(*rest)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) if c in rest else F.col(c) for c in FACT_COLUMNS])
    )
    quarantine = (
        raw.withColumn("_n_store", F.trim("ac_nshopid"))
        .withColumn("_n_group", F.upper(F.trim("ac_dtgroup")))
        .withColumn("reason", fact_rejection_reason("_n_store", "_n_group", "f_nan_key"))
        .where(F.col("reason").isNotNull())
        .select(*FACT_COLUMNS, "reason")
    )
    return clean, quarantine


def chain_join(facts: DataFrame, items: DataFrame, modules: DataFrame, **filters) -> DataFrame:
    """Filtered facts joined to their items and the items' modules, fact columns only.

    Inner joins, so repeated keys on the right multiply rows as in SQL.  The module
    list is bounded and broadcast after a size check.
    """
    cond = None
    for k, v in filters.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    f = facts.where(cond) if cond is not None else facts
    it = items.select(F.col("f_nan_key").alias("_it_key"), F.col("nc_moduleid").alias("_it_mod"))
    mods = bounded_broadcast(modules.select(F.col("nc_moduleid").alias("_md_mod")))
    joined = f.join(it, f["f_nan_key"] == it["_it_key"]).join(mods, F.col("_it_mod") == F.col("_md_mod"))
    return joined.select(*facts.columns)


def donor_copy(facts: DataFrame, items: DataFrame, modules: DataFrame, requests: DataFrame) -> DataFrame:
    """Copy each request's donor facts (period, data group) under the receiving store.

    A fact matches when ``trim(store) = donor``, the period is equal and
    ``upper(trim(group))`` equals the request's group (a null group matches nothing),
    and its item belongs to a known module.  Requests are few per period and are
    broadcast after a size check, so the large fact table is filtered map-side and a
    dominant donor store never concentrates in one task; items are first reduced to
    those with a known module.
    """
    req = bounded_broadcast(
        requests.where(F.col("ac_dtgroup").isNotNull()).select(
            "request_id",
            F.col("nc_periodid").alias("_rq_period"),
            F.col("ac_ostore").alias("_rq_donor"),
            F.col("ac_dstore").alias("_rq_receiver"),
            F.col("ac_dtgroup").alias("_rq_group"),
        )
    )
    mods = bounded_broadcast(modules.select(F.col("nc_moduleid").alias("_md_mod")).distinct())
    known_items = items.join(mods, items["nc_moduleid"] == mods["_md_mod"]).select(
        F.col("f_nan_key").alias("_it_key")
    )
    keyed = facts.withColumn("_f_store", F.trim("ac_nshopid")).withColumn("_f_group", F.upper(F.trim("ac_dtgroup")))
    matched = keyed.join(
        req,
        (keyed["_f_store"] == req["_rq_donor"])
        & (keyed["nc_periodid"] == req["_rq_period"])
        & (keyed["_f_group"] == req["_rq_group"]),
    )
    copied = matched.join(known_items, matched["f_nan_key"] == known_items["_it_key"])
    out_cols = [F.col("_rq_receiver").alias("ac_nshopid") if c == "ac_nshopid" else F.col(c) for c in FACT_COLUMNS]
    return copied.select("request_id", *out_cols)


def copy_report(copied: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows written per request; a request that copied nothing is marked failed."""
    counts = copied.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_written"))
    report = requests.select("request_id").join(counts, "request_id", "left").fillna(0, ["rows_written"])
    return report.withColumn(
        "status",
        F.when(F.col("rows_written") > 0, F.lit("copied")).otherwise(F.lit("failed: no data in donor store")),
    )


# ---------------------------------------------------------------------------
# Hierarchies


def hierarchy_dimensions(df: DataFrame) -> list[str]:
    """Dimensions D of a wide extract with ``D_hier_name``, ``D_hier_lvl``, ``D_level_code``."""
    suffix = "_hier_name"
    return sorted(c[: -len(suffix)] for c in df.columns if c.lower().endswith(suffix))


def hierarchy_long(df: DataFrame) -> DataFrame:
    """``(dimension, hierarchy, level, code)`` rows from every dimension of the extract."""
    dims = hierarchy_dimensions(df)
    parts = F.array(
        *[
            F.struct(
                F.lit(d).alias("dimension"),
                F.col(f"{d}_hier_name").alias("hierarchy"),
                F.col(f"{d}_hier_lvl").alias("level"),
                F.col(f"{d}_level_code").alias("code"),
            )
            for d in dims
        ]
    )
    return df.select(F.inline(parts))


def hierarchy_levels(df: DataFrame) -> DataFrame:
    """Per (dimension, hierarchy name): its distinct levels ordered by level code.

    Codes sort as numbers when every code of the hierarchy is numeric (``9`` before
    ``10``, ``01`` equal to ``1``), else as strings; ties by level.  Only the distinct
    (hierarchy, level) pairs are gathered per hierarchy, a list bounded by the
    number of levels, never by the number of rows.
    """
    long = hierarchy_long(df).where(F.col("hierarchy").isNotNull() & F.col("level").isNotNull())
    num = F.expr("try_cast(code AS DECIMAL(38, 10))")
    per_level = long.groupBy("dimension", "hierarchy", "level").agg(
        F.min(num).alias("_num"),
        F.min("code").alias("_str"),
        F.bool_and(num.isNotNull()).alias("_numeric"),
    )
    grouped = per_level.groupBy("dimension", "hierarchy").agg(
        F.bool_and("_numeric").alias("_all_numeric"),
        F.collect_list(F.struct("_num", "_str", "level")).alias("_lv"),
    )
    by_number = F.transform(F.array_sort(F.transform("_lv", lambda s: F.struct(s["_num"], s["level"]))),
                            lambda s: s["level"])
    by_string = F.transform(F.array_sort(F.transform("_lv", lambda s: F.struct(s["_str"], s["level"]))),
                            lambda s: s["level"])
    return grouped.select(
        "dimension", "hierarchy",
        F.when(F.col("_all_numeric"), by_number).otherwise(by_string).alias("levels"),
    )


def hierarchy_level_columns(df: DataFrame) -> list[str]:
    """The columns named by the level values (ignoring case), sorted by name.

    Only distinct lower-cased level values reach the driver, at most one more than
    the number of columns: valid levels name columns, so one more value already
    proves that some level names no column.  Such a level raises ``ValueError``.
    """
    long = hierarchy_long(df).where(F.col("level").isNotNull())
    by_lower = {c.lower(): c for c in df.columns}
    distinct_levels = long.select(F.lower("level").alias("level")).distinct()
    levels = [r["level"] for r in distinct_levels.limit(len(by_lower) + 1).collect()]
    missing = sorted(lv for lv in levels if lv.lower() not in by_lower)
    if missing:
        raise ValueError(f"hierarchy levels name no column: {missing}")
    return sorted({by_lower[lv.lower()] for lv in levels})


def hierarchy_index(df: DataFrame) -> DataFrame:
    """Append ``<level>_idx``: lower-case hex SHA-256 of each level column, '' for null."""
    cols = hierarchy_level_columns(df)
    return df.withColumns({f"{c}_idx": F.coalesce(F.sha2(F.col(c), 256), F.lit("")) for c in cols})
