"""Feed jobs: the message table read as a stream (or as a batch for row-wise parsing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.session import work_path
from shelfmap.sources.tables import read_table, table_path
from shelfmap.streaming import feed as fs

FEED = "feed_messages"
# Key columns that identify one delivered message; redelivered copies share them.
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]
# Files per micro-batch, so that a long backlog comes in steps and watermarks advance.
FILES_PER_BATCH = 16


def _stream(spark, tables_dir, max_files_per_trigger=FILES_PER_BATCH, **kw):
    return fs.feed_stream(spark, table_path(tables_dir, FEED), max_files_per_trigger=max_files_per_trigger, **kw)


def stream_source(spark: SparkSession, tables_dir: str, topics=("store-feed", "price-feed")) -> DataFrame:
    """Payloads of the chosen topics as text, processed in 2-second micro-batches."""
    sink, ckpt = work_path(spark, "feed_source"), fs.checkpoint_folder(spark, "feed_source")
    fs.run_to_files(fs.stream_source(_stream(spark, tables_dir, topics=list(topics))), sink, ckpt,
                    processing_time="2 seconds")
    return spark.read.parquet(sink)


def stream_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    sink, ckpt = work_path(spark, "feed_preview"), fs.checkpoint_folder(spark, "feed_preview")
    fs.preview_batches(_stream(spark, tables_dir), sink, ckpt, n)
    return spark.read.parquet(sink)


def stream_union(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """One stream per topic, merged and repartitioned apart from the read parallelism."""
    topics = [r["topic"] for r in read_table(spark, tables_dir, FEED).select("topic").distinct().collect()]
    streams = [_stream(spark, tables_dir, topics=[t]).select("topic", "msg_offset", "msg_value") for t in topics]
    sink, ckpt = work_path(spark, "feed_union"), fs.checkpoint_folder(spark, "feed_union")
    fs.run_to_files(fs.union_streams(streams, parallelism), sink, ckpt)
    return spark.read.parquet(sink)


def _relayed(spark, tables_dir):
    """The folder of a relay that was stopped after its first batch and started again."""
    sink, ckpt = work_path(spark, "feed_relay"), fs.checkpoint_folder(spark, "feed_relay")
    for max_batches in (1, None):
        fs.relay_batches(_stream(spark, tables_dir, max_files_per_trigger=1), sink, ckpt, max_batches=max_batches)
    return sink


def message_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_relayed(spark, tables_dir)}/messages").drop("batch_id")


def stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{_relayed(spark, tables_dir)}/counts")
    return counts.agg(F.sum("consumed").alias("consumed"), F.sum("produced").alias("produced"))


def stream_checkpoint_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed into a file table, stop after the first batch, restart from the checkpoint; read the table."""
    sink, ckpt = work_path(spark, "feed_ingest"), fs.checkpoint_folder(spark, "feed_ingest")
    for max_batches in (1, None):
        fs.run_to_files(_stream(spark, tables_dir, max_files_per_trigger=1), sink, ckpt, max_batches=max_batches)
    return spark.read.parquet(sink)


def stream_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit-log word counts over 10-minute windows sliding every 2 seconds (2-hour watermark).

    The stream keeps 2-second pane counts in watermark-bounded state; once the stream
    is complete, the final pane counts are expanded into the sliding windows.
    """
    audit = _stream(spark, tables_dir, topics=["audit-log"])
    panes = fs.pane_word_counts(audit, slide_seconds=2, watermark_seconds=7200)
    sink, ckpt = work_path(spark, "feed_word_panes"), fs.checkpoint_folder(spark, "feed_word_panes")
    fs.run_updates(panes, sink, ckpt)
    final_panes = fs.final_from_updates(spark, sink, ["pane_start", "word"], "n")
    return fs.windows_from_panes(final_panes, window_seconds=600, slide_seconds=2)


def late_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and hour of message time, late rows included (3-hour watermark)."""
    counts = fs.topic_hour_counts(_stream(spark, tables_dir), "3 hours")
    sink, ckpt = work_path(spark, "feed_hours"), fs.checkpoint_folder(spark, "feed_hours")
    fs.run_updates(counts, sink, ckpt)
    return fs.final_from_updates(spark, sink, ["topic", "window_start"], "n").select("topic", "window_start", "n")


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = work_path(spark, "feed_dedupe"), fs.checkpoint_folder(spark, "feed_dedupe")
    fs.dedupe_redeliveries(_stream(spark, tables_dir), sink, ckpt, MESSAGE_KEY)
    return spark.read.parquet(sink).drop("batch_id", "msg_month", "seen_at")


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest price per store, period and data group, from a run that was stopped after its first batch and started again."""
    folder, ckpt = work_path(spark, "latest_prices"), fs.checkpoint_folder(spark, "latest_prices")
    # The restarted run takes the whole backlog at once: each batch writes all periods that it has prices for.
    for max_batches, files in ((1, 1), (None, None)):
        stream = _stream(spark, tables_dir, max_files_per_trigger=files, topics=["price-feed"])
        fs.keep_latest_prices(stream, folder, ckpt, max_batches)
    return fs.read_by_key(spark, f"{folder}/prices", fs.PRICE_SCHEMA, "period").drop("msg_offset", "msg_partition")


def key_value_columns(spark: SparkSession, tables_dir: str, keys=("store", "period", "group", "price")) -> DataFrame:
    # Redelivered copies are identical, so a hash distinct over the needed columns keeps one.
    msgs = read_table(spark, tables_dir, FEED).where(F.col("topic") != "audit-log").select(
        *MESSAGE_KEY, "msg_value").distinct()
    return fs.key_value_columns(msgs, list(keys)).select(*MESSAGE_KEY, *keys)


def last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.last_per_key(read_table(spark, tables_dir, FEED))


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_table(spark, tables_dir, FEED).select(*MESSAGE_KEY, "msg_ts").distinct()
    return fs.period_labels(msgs).select(*MESSAGE_KEY, "year_label", "month_label")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

STREAM_SOURCE_SQL = """
SELECT topic, decode(msg_value) AS value FROM feed_messages WHERE topic IN ('store-feed', 'price-feed')
"""
STREAM_UNION_SQL = "SELECT topic, msg_offset, msg_value FROM feed_messages"
MESSAGE_RELAY_SQL = "SELECT topic || 'out' AS topic, msg_value AS key, msg_value AS value FROM feed_messages"
STREAM_COUNTERS_SQL = "SELECT count(*) AS consumed, count(*) AS produced FROM feed_messages"
STREAM_CHECKPOINT_RESUME_SQL = "SELECT * FROM feed_messages"
DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM feed_messages"
LATE_MESSAGE_COUNTS_SQL = """
SELECT topic, date_trunc('hour', msg_ts) AS window_start, count(*) AS n FROM feed_messages GROUP BY ALL
"""
PERIOD_LABELS_SQL = """
SELECT DISTINCT topic, msg_partition, msg_offset, strftime(msg_ts, '%Y') AS year_label,
       strftime(msg_ts, '%Y/%m') AS month_label
FROM feed_messages
"""
LAST_PER_KEY_SQL = """
SELECT decode(msg_key) AS store, arg_max(msg_offset, (msg_ts, msg_offset)) AS msg_offset,
       arg_max(msg_value, (msg_ts, msg_offset)) AS msg_value
FROM feed_messages WHERE msg_key IS NOT NULL GROUP BY 1
"""
KEY_VALUE_COLUMNS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) topic, msg_partition, msg_offset,
                  decode(msg_value) AS v FROM feed_messages WHERE topic <> 'audit-log'),
p AS (SELECT topic, msg_partition, msg_offset,
             list_transform(list_filter(string_split(v, ','), lambda x: strpos(x, '=') > 0),
                            lambda x: {'k': trim(split_part(x, '=', 1)), 'v': substr(x, strpos(x, '=') + 1)}) AS kv
      FROM m)
SELECT topic, msg_partition, msg_offset,
       list_filter(kv, lambda e: e.k = 'store')[-1].v AS store,
       list_filter(kv, lambda e: e.k = 'period')[-1].v AS period,
       list_filter(kv, lambda e: e.k = 'group')[-1].v AS "group",
       list_filter(kv, lambda e: e.k = 'price')[-1].v AS price
FROM p
"""
STREAM_WINDOW_WORD_COUNT_SQL = """
WITH w AS (SELECT msg_ts, unnest(string_split(decode(msg_value), ' ')) AS word
           FROM feed_messages WHERE topic = 'audit-log' AND msg_value IS NOT NULL),
e AS (SELECT msg_ts, word, epoch_us(msg_ts) AS us FROM w WHERE word <> ''),
s AS (SELECT word, (us // 2000000) * 2000000 - k * 2000000 AS start_us
      FROM e, range(0, 300) t(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 600000000) AS window_end, word,
       count(*) AS n
FROM s GROUP BY ALL
"""
LATEST_PRICES_SQL = r"""
WITH read AS (SELECT trim(store) AS store, trim(period) AS period, trim("group") AS "group", trim(price) AS price, msg_ts, msg_offset, msg_partition
              FROM (""" + KEY_VALUE_COLUMNS_SQL + r""") JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts FROM feed_messages)
              USING (topic, msg_partition, msg_offset) WHERE topic = 'price-feed')
SELECT store, CAST(period AS INTEGER) AS period, "group", CAST(arg_max(price, (msg_ts, msg_offset, msg_partition)) AS DOUBLE) AS price, max(msg_ts) AS msg_ts
FROM read WHERE store <> '' AND "group" <> '' AND regexp_full_match(period, '[0-9]{1,9}') AND regexp_full_match(price, '[0-9]+(\.[0-9]+)?')
GROUP BY ALL
"""
