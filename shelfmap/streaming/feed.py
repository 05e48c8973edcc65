"""Streaming jobs over broker messages ``(topic, msg_partition, msg_offset, msg_key, msg_value, msg_ts)``.

The source and sink formats are parameters: a broker source (``kafka``) in
production, a file source over the same columns in tests.  Every query keeps a
checkpoint, so a restart resumes where it stopped; stateful steps carry a
watermark so their state stays bounded.  Final results of windowed counts are
taken from update-mode output: each micro-batch writes the rows it changed and the
final table keeps, per key, the row of the latest batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from shelfmap.session import work_path


def feed_stream(spark: SparkSession, path: str, source_format: str = "parquet", topics: list[str] | None = None,
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """The feed as a streaming DataFrame, optionally restricted to a list of topics
    (``None`` in the list stands for messages without a topic).

    With ``source_format="kafka"`` pass the broker options (``kafka.bootstrap.servers``,
    ``subscribe``) in ``options``; ``path`` is then unused.
    """
    schema = spark.read.format(source_format).load(path).schema if source_format != "kafka" else None
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format != "kafka" and not _is_directory(spark, path):
        # A file source watches a folder: watch the file's folder for that file name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(path) if source_format != "kafka" else reader.load()
    if source_format == "kafka":
        stream = from_broker_columns(stream)
    if topics:
        # ``None`` in the list selects the messages that carry no topic.
        named = [t for t in topics if t is not None]
        keep = F.col("topic").isin(named) if named else F.lit(False)
        if len(named) < len(topics):
            keep = keep | F.col("topic").isNull()
        stream = stream.where(keep)
    return stream


def from_broker_columns(df: DataFrame) -> DataFrame:
    """Map a broker source's ``topic, partition, offset, key, value, timestamp`` to the feed's names."""
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                 processing_time: str | None = None, output_mode: str = "append",
                 options: dict | None = None, max_batches: int | None = None) -> StreamingQuery:
    """Start a checkpointed sink and wait until all available input is processed, or stop
    it once ``max_batches`` micro-batches are done; a later run goes on from there.

    File formats write under ``sink``; for a broker sink (``fmt="kafka"``) pass its
    options (``kafka.bootstrap.servers``, an optional default ``topic``) in ``options``.
    """
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**(options or {}))
    if fmt != "kafka":
        writer = writer.option("path", sink)
    writer = writer.outputMode(output_mode)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if max_batches:
        stop_after(query, max_batches)
    elif processing_time:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    return query


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop a query once it has finished a number of micro-batches, or when it ends before."""
    while not query.awaitTermination(0.05):
        if sum(p.numInputRows > 0 for p in query.recentProgress) >= batches:
            return query.stop()


def payload_text(col: str = "msg_value") -> Column:
    return F.decode(F.col(col), "UTF-8")


# ---------------------------------------------------------------------------
# Source, preview, union


def stream_source(stream: DataFrame, as_text: bool = True) -> DataFrame:
    """Message payloads with their topic; keys are dropped."""
    value = payload_text() if as_text else F.col("msg_value")
    return stream.select("topic", value.alias("value"))


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to ``sink/batch_id=<id>``.

    A retried batch replaces its own folder, so the sink stays exactly-once even
    though ``foreachBatch`` may run a batch again after a failure.
    """
    batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def preview_batches(stream: DataFrame, sink: str, checkpoint: str, n: int = 10) -> StreamingQuery:
    """Write the first ``n`` rows of each micro-batch, tagged with the batch id."""

    def first_rows(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.limit(n), sink, batch_id)

    query = (stream.writeStream.foreachBatch(first_rows).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def union_streams(streams: list[DataFrame], parallelism: int) -> DataFrame:
    """Merge streams by column name and set the processing parallelism."""
    merged = reduce(lambda a, b: a.unionByName(b), streams)
    return merged.repartition(parallelism)


# ---------------------------------------------------------------------------
# Relay and counters


def relay_messages(stream: DataFrame, suffix: str = "out") -> DataFrame:
    """Republish to ``<topic><suffix>`` with key = value = payload; a row without topic is an error."""
    topic = F.when(F.col("topic").isNull(), F.raise_error(F.lit("message without a topic"))).otherwise(
        F.concat(F.col("topic"), F.lit(suffix))
    )
    return stream.select(topic.alias("topic"), F.col("msg_value").alias("key"), F.col("msg_value").alias("value"))


def relay_batches(stream: DataFrame, sink: str, checkpoint: str, suffix: str = "out", max_batches: int | None = None) -> StreamingQuery:
    """Relay every message to ``sink/messages`` and keep each batch's counts in ``sink/counts``.

    Both are stored under the batch's id, so a batch that is repeated after a failure or a
    restart counts once.
    """
    def relay(batch: DataFrame, batch_id: int) -> None:
        write_batch(relay_messages(batch, suffix), f"{sink}/messages", batch_id)
        written = batch.sparkSession.read.parquet(f"{sink}/messages/batch_id={batch_id}")
        counts = batch.agg(F.count("*").alias("consumed")).crossJoin(written.agg(F.count("*").alias("produced")))  # one row each
        write_batch(counts, f"{sink}/counts", batch_id)

    query = stream.writeStream.foreachBatch(relay).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if max_batches:
        stop_after(query, max_batches)
    else:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Stateful jobs


def pane_word_counts(stream: DataFrame, slide_seconds: int, watermark_seconds: int) -> DataFrame:
    """Counts of space-separated words per tumbling pane of one slide, by message time.

    This is the streaming, stateful half of a sliding-window count: the state holds
    one row per (pane, word), evicted once the watermark passes the pane, instead of
    one row per (window, word) for every window a word falls into.
    """
    words = stream.select(
        F.col("msg_ts"), F.explode(F.split(payload_text(), " ")).alias("word")
    ).where(F.col("word") != "")
    return (
        words.withWatermark("msg_ts", f"{watermark_seconds} seconds")
        .groupBy(F.window("msg_ts", f"{slide_seconds} seconds").alias("p"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("p.start").alias("pane_start"), "word", "n")
    )


def windows_from_panes(panes: DataFrame, window_seconds: int, slide_seconds: int) -> DataFrame:
    """Sliding-window counts from final pane counts: each pane adds to every window holding it.

    Windows are ``[start, start + window)`` with ``start`` a multiple of the slide since
    the epoch.  The expansion uses ``sequence`` and the sum is a partial aggregation,
    so a very frequent word is combined map-side.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    per_pane = window_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    start = F.unix_micros("pane_start")
    expanded = panes.select(
        "word", "n",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(per_pane - 1)),
                              lambda k: F.timestamp_micros(start - k * slide_us))).alias("window_start"),
    )
    counts = expanded.groupBy("window_start", "word").agg(F.sum("n").alias("n"))
    return counts.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS"))
                         .alias("window_end"), "word", "n")


def topic_hour_counts(stream: DataFrame, watermark: str) -> DataFrame:
    """Messages per topic and 1-hour tumbling window of message time."""
    return (
        stream.withWatermark("msg_ts", watermark)
        .groupBy("topic", F.window("msg_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("topic", F.col("w.start").alias("window_start"), "n")
    )


def run_updates(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write each micro-batch's updated aggregate rows, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    query = (stream.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def final_from_updates(spark: SparkSession, sink: str, key: list[str], value: str) -> DataFrame:
    """Per key, the value written by the latest micro-batch."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy(*key).agg(F.max_by(value, "batch_id").alias(value))
    return latest


def dedupe_redeliveries(stream: DataFrame, sink: str, checkpoint: str, key: list[str], ts: str = "msg_ts",
                        remember: str = "6 hours", max_batches: int | None = None) -> StreamingQuery:
    """Write each message once, however late it or its copies arrive.

    Copies share ``key`` and the message time.  Copies that come within ``remember`` of the
    first are dropped by the stream's own state, which a watermark on the time of arrival
    bounds; by that time no message is late, so none is lost.  A copy that comes later has an
    old message time: only such messages are compared with the written table, and there only
    with the keys of their own months.  Message times may run ahead of the clock by ``remember``.
    """
    span = F.expr(f"INTERVAL {remember}")
    seen = stream.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", remember).dropDuplicatesWithinWatermark(key)

    def write_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("msg_month", F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none")))
        old = F.coalesce(F.col(ts) < F.col("seen_at") - span, F.lit(True))
        months = [r[0] for r in rows.where(old).select("msg_month").distinct().collect()] if batch_id else []
        if months:
            written = batch.sparkSession.read.schema(_with_batch_id(rows.schema)).parquet(sink)
            forgotten = written.where((F.col("batch_id") < batch_id) & F.col("msg_month").isin(months) & (F.col("seen_at") < F.current_timestamp() - span))
            forgotten = forgotten.select(*(F.col(k).alias(f"_{k}") for k in key))
            rows = rows.join(forgotten, reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key)), "left_anti")
        rows.hint("rebalance", "msg_month").write.mode("overwrite").partitionBy("msg_month").parquet(f"{sink}/batch_id={batch_id}")

    query = seen.writeStream.foreachBatch(write_new).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if max_batches:
        stop_after(query, max_batches)
    else:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Tables that a stream keeps up to date by key


def latest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key the row with the largest ``order``; the columns stay as they are."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    best = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*(F.col(c) if c in key else F.col("_best")[c].alias(c) for c in rows.columns))


def update_by_key(rows: DataFrame, table: str, batch_id: int, key: list[str], order: list[str], part: str) -> None:
    """Bring one micro-batch into the table in folder ``table``, keeping the latest row of each key.

    ``part`` is one of the key columns, or else the same in all rows of a key.  The batch
    writes those parts that it has rows for, whole, into a folder of its own; a part's newest folder
    is the valid one.  Which rows are latest doesn't depend on the order of arrival, and a
    repeated batch replaces its own folder, so neither late rows nor restarts change the table.
    """
    spark = rows.sparkSession
    new = latest_rows(rows, key, order)
    if batch_id:
        parts = [r[0] for r in new.select(part).distinct().collect()]
        before = read_by_key(spark, table, new.schema, part, batch_id).where(F.col(part).isin(parts))
        new = latest_rows(new.unionByName(before), key, order)
    new.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(f"{table}/batch_id={batch_id}")


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


def read_by_key(spark: SparkSession, table: str, schema: StructType, part: str, before: int | None = None) -> DataFrame:
    """The table that ``update_by_key`` keeps, or its state before a batch."""
    rows = spark.read.schema(_with_batch_id(schema)).parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy(part).agg(F.max("batch_id").alias("batch_id"))  # reads folder names, not rows
    return rows.join(F.broadcast(newest), [part, "batch_id"]).select(*schema.names)


# ---------------------------------------------------------------------------
# Row-wise message parsing (batch or stream)


def key_value_columns(df: DataFrame, keys: list[str], col: Column | None = None) -> DataFrame:
    """Widen ``k=v,k=v`` records into one column per key.

    Pairs split at commas and at their first ``=``; the key is trimmed, the value
    kept; pairs without ``=`` are ignored; for a repeated key the last pair wins.
    """
    text = col if col is not None else payload_text()
    pairs = F.filter(F.split(text, ","), lambda p: F.instr(p, "=") > 0)
    kv = F.transform(
        pairs,
        lambda p: F.struct(F.trim(F.substring_index(p, "=", 1)).alias("k"),
                           F.substr(p, F.instr(p, "=") + 1).alias("v")),
    )
    out = df.withColumn("_kv", kv)
    for k in keys:
        out = out.withColumn(k, F.try_element_at(F.filter("_kv", lambda e: e["k"] == F.lit(k)), F.lit(-1))["v"])
    return out.drop("_kv")


#: Columns of the price table and of the quarantine, as they are stored.
PRICE_SCHEMA = StructType([
    StructField("store", StringType()), StructField("period", IntegerType()), StructField("group", StringType()), StructField("price", DoubleType()),
    StructField("msg_ts", TimestampType()), StructField("msg_offset", LongType()), StructField("msg_partition", IntegerType())])
QUARANTINE_SCHEMA = StructType([
    StructField("msg_partition", IntegerType()), StructField("msg_offset", LongType()), StructField("msg_ts", TimestampType()),
    StructField("msg_value", BinaryType()), StructField("reason", StringType()), StructField("msg_month", StringType())])


def price_records(messages: DataFrame) -> DataFrame:
    """Store, period, group and price of each message, trimmed, and a ``reason`` if they can't be used."""
    fields = ["store", "period", "group", "price"]
    read = key_value_columns(messages, fields).withColumns({f: F.trim(f) for f in fields})
    empty = lambda field: F.coalesce(F.col(field), F.lit("")) == ""
    unlike = lambda field, pattern: ~F.coalesce(F.col(field).rlike(pattern), F.lit(False))
    reason = (F.when(F.col("msg_value").isNull(), "no value").when(empty("store"), "no store").when(empty("group"), "no group")
              .when(unlike("period", r"\A[0-9]{1,9}\z"), "no valid period").when(unlike("price", r"\A[0-9]+(\.[0-9]+)?\z"), "no valid price"))
    return read.withColumn("reason", reason)


def keep_latest_prices(stream: DataFrame, folder: str, checkpoint: str, max_batches: int | None = None) -> StreamingQuery:
    """Keep the latest price per store, period and group in ``folder/prices``, by message time, then offset, then partition.

    Messages without a usable record go to ``folder/quarantine``, once for each partition and offset.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        records = price_records(batch).persist()  # both tables read it, more than once
        usable = records.where(F.col("reason").isNull()).select(*(F.col(f.name).cast(f.dataType) for f in PRICE_SCHEMA))
        update_by_key(usable, f"{folder}/prices", batch_id, ["store", "period", "group"], ["msg_ts", "msg_offset", "msg_partition"], "period")
        unusable = records.where(F.col("reason").isNotNull()).withColumn("msg_month", F.coalesce(F.date_format("msg_ts", "yyyy-MM"), F.lit("none")))
        update_by_key(unusable.select(*QUARANTINE_SCHEMA.names), f"{folder}/quarantine", batch_id, ["msg_partition", "msg_offset"], ["msg_ts"], "msg_month")
        records.unpersist()

    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if max_batches:
        stop_after(query, max_batches)
    else:
        query.awaitTermination()
    return query


def period_labels(df: DataFrame, ts: str = "msg_ts") -> DataFrame:
    """Year and year/month labels of the message time in UTC, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(F.col(ts), F.current_timezone())
    return df.withColumn("year_label", F.date_format(utc_wall, "yyyy")).withColumn(
        "month_label", F.date_format(utc_wall, "yyyy/MM"))


def last_per_key(df: DataFrame) -> DataFrame:
    """Per store key, the message with the largest time, ties by largest offset."""
    keyed = df.where(F.col("msg_key").isNotNull()).withColumn("store", F.decode("msg_key", "UTF-8"))
    best = keyed.groupBy("store").agg(F.max(F.struct("msg_ts", "msg_offset", "msg_value")).alias("_b"))
    return best.select("store", F.col("_b.msg_offset").alias("msg_offset"), F.col("_b.msg_value").alias("msg_value"))


def checkpoint_folder(spark: SparkSession, label: str) -> str:
    return work_path(spark, f"{label}-checkpoint")
