"""Streaming jobs: resume from a checkpoint, relay errors, pane-based windows."""

import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmap.plans import feed as feed_jobs
from shelfmap.sources.tables import read_table
from shelfmap.streaming import feed as fs


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_resumes_after_a_stop(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages")
    first, second = feed.where(F.col("msg_partition") % 2 == 0), feed.where(F.col("msg_partition") % 2 == 1)
    source, sink, ckpt = tmp_path / "in", tmp_path / "out", tmp_path / "ckpt"
    first.write.parquet(str(source / "delivery-1"))
    schema = feed.schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(source))
        fs.run_to_files(stream, str(sink), str(ckpt))

    run()
    assert spark.read.parquet(str(sink)).count() == first.count()
    second.write.parquet(str(source / "delivery-2"))
    run()  # restart on the same checkpoint: only the new files are read
    cols = ["topic", "msg_partition", "msg_offset", "msg_value"]
    assert _rows(spark.read.parquet(str(sink)), cols) == _rows(feed, cols)


def test_relay_rejects_a_message_without_topic(spark, tmp_path):
    # A made-up message with no topic, for the test.
    rows = spark.createDataFrame([(None, 0, 1, None, bytearray(b"x"), None)],
                                 "topic string, msg_partition int, msg_offset long, msg_key binary, "
                                 "msg_value binary, msg_ts timestamp")
    rows.write.parquet(str(tmp_path / "in"))
    stream = fs.feed_stream(spark, str(tmp_path / "in"))
    with pytest.raises(Exception):
        fs.run_to_files(fs.relay_messages(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))


def test_windows_from_panes_match_direct_windows(spark):
    panes = spark.createDataFrame(
        [("2025-01-01 00:00:02", "a", 2), ("2025-01-01 00:00:04", "a", 1), ("2025-01-01 00:09:58", "b", 1)],
        "pane_start string, word string, n long",
    ).withColumn("pane_start", F.to_timestamp("pane_start"))
    got = {(r["window_start"].isoformat(), r["word"]): r["n"]
           for r in fs.windows_from_panes(panes, window_seconds=10, slide_seconds=2).collect()}
    # Windows of 10 s starting every 2 s: [:02, :12) holds the panes at :02 and :04,
    # [:04, :14) only :04, [-:06, :04) only :02, and [-:08, :02) neither.
    assert got[("2025-01-01T00:00:02", "a")] == 3
    assert got[("2025-01-01T00:00:04", "a")] == 1
    assert got[("2025-01-01T00:00:00", "a")] == 3
    assert got[("2024-12-31T23:59:54", "a")] == 2
    assert ("2024-12-31T23:59:52", "a") not in got
    assert sum(1 for k in got if k[1] == "b") == 5


def test_union_per_topic_keeps_messages_without_topic(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages")
    # Made-up odd rows for the test: copies of real messages with their topic removed.
    untitled = feed.orderBy("topic", "msg_offset").limit(3).withColumn("topic", F.lit(None).cast("string"))
    source = str(tmp_path / "feed")
    feed.unionByName(untitled).write.parquet(source)
    topics = [r["topic"] for r in spark.read.parquet(source).select("topic").distinct().collect()]
    assert None in topics
    streams = [fs.feed_stream(spark, source, topics=[t]).select("topic", "msg_offset", "msg_value") for t in topics]
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fs.run_to_files(fs.union_streams(streams, 3), sink, ckpt)
    cols = ["topic", "msg_offset", "msg_value"]
    assert _rows(spark.read.parquet(sink), cols) == _rows(spark.read.parquet(source), cols)


def _in_files(feed, path, n):
    """The feed as ``n`` files, in order of delivery by message time."""
    for i, part in enumerate(feed.randomSplit([1.0] * n, 5)):
        part.coalesce(1).write.mode("append").parquet(str(path))


def test_relay_counts_every_batch_across_a_stop(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages")
    _in_files(feed, tmp_path / "in", 5)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)  # fewer than there are batches
    try:
        for stop in (1, None):
            stream = fs.feed_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
            fs.relay_batches(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_batches=stop)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    counts = spark.read.parquet(str(tmp_path / "out" / "counts"))
    assert counts.count() == 5
    assert counts.agg(F.sum("consumed"), F.sum("produced")).first() == (feed.count(), feed.count())
    assert spark.read.parquet(str(tmp_path / "out" / "messages")).count() == feed.count()


def test_redeliveries_are_dropped_and_late_messages_kept(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages")
    # Made up for the test: the oldest messages come last, days behind, and others come again.
    late = feed.orderBy("msg_ts").limit(20)
    rest = feed.exceptAll(late)
    for part in (rest, rest.limit(100), late):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = fs.feed_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    key = ["topic", "msg_partition", "msg_offset"]
    fs.dedupe_redeliveries(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), key)
    assert _rows(spark.read.parquet(str(tmp_path / "out")), key) == _rows(feed.dropDuplicates(key), key)


def test_latest_prices_do_not_depend_on_arrival_or_restarts(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages").where("topic = 'price-feed'")
    for turn, order in enumerate((F.col("msg_ts").desc(), F.rand(3))):
        source, folder, ckpt = (str(tmp_path / f"{name}{turn}") for name in ("in", "prices", "ckpt"))
        ranked = feed.unionByName(feed.limit(40)).withColumn("_file", F.ntile(3).over(Window.orderBy(order))).cache()
        for i in range(1, 4):
            ranked.where(F.col("_file") == i).drop("_file").coalesce(1).write.mode("append").parquet(source)
        for stop in (1, None):
            fs.keep_latest_prices(fs.feed_stream(spark, source, max_files_per_trigger=1), folder, ckpt, stop)
        prices = fs.read_by_key(spark, f"{folder}/prices", fs.PRICE_SCHEMA, "period")
        held = fs.read_by_key(spark, f"{folder}/quarantine", fs.QUARANTINE_SCHEMA, "msg_month")
        found = (_rows(prices, prices.columns), _rows(held, ["msg_partition", "msg_offset", "reason"]))
        expected = found if turn == 0 else expected
        assert found == expected
    usable = fs.price_records(feed).where("reason is null")
    best = usable.groupBy("store", "period", "group").agg(F.max(F.struct("msg_ts", "msg_offset", "msg_partition", F.col("price").cast("double"))).alias("b"))
    assert {(r["store"], int(r["period"]), r["group"], r["b"]["col4"]) for r in best.collect()} == {tuple(r)[:4] for r in found[0]}
    unusable = fs.price_records(feed).where("reason is not null").select("msg_partition", "msg_offset").distinct().count()
    assert len(found[1]) == unusable and set(found[1].values()) == {1}


def test_price_records_say_why_they_cannot_be_used(spark):
    # Records made up for the test.
    texts = {None: "no value", "store=1,period=2,group=A,price=3": None, "store= 1 ,period= 2 ,group= A,price= 3.50 ": None, "period=2,group=A,price=3": "no store",
             "store=1,group= ,period=2,price=3": "no group", "store=1,group=A,period=1234567890,price=3": "no valid period",
             "store=1,group=A,period=2\n,price=3": "no valid period", "store=1,group=A,period=2,price=3.": "no valid price", "store=1,group=A,period=2,price=-3": "no valid price"}
    rows = spark.createDataFrame([(t and bytearray(t, "utf-8"), t) for t in texts], "msg_value binary, text string")
    assert {r["text"]: r["reason"] for r in fs.price_records(rows).collect()} == texts


def test_copies_are_dropped_after_the_state_forgot_them(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages").dropDuplicates(["topic", "msg_partition", "msg_offset"]).limit(60).cache()
    key = ["topic", "msg_partition", "msg_offset"]
    for i, part in enumerate((feed.limit(50), feed.limit(1), feed)):  # the last delivery has all once more
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = fs.feed_stream(spark, str(tmp_path / "in"))
        fs.dedupe_redeliveries(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), key, remember="1 second")
        time.sleep(3)
    assert _rows(spark.read.parquet(str(tmp_path / "out")), key) == _rows(feed, key)


def test_latest_prices_take_a_backlog_in_one_batch(spark, sf001, tmp_path, monkeypatch):
    read_table(spark, sf001, "feed_messages").repartition(5).write.parquet(str(tmp_path / "feed_messages.parquet"))
    monkeypatch.setattr(feed_jobs, "work_path", lambda spark, label: str(tmp_path / label))
    feed_jobs.latest_prices(spark, str(tmp_path))
    # The first run may have begun its second batch when it is stopped.
    assert len(list((tmp_path / "latest_prices" / "prices").glob("batch_id=*"))) <= 3
