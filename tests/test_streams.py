"""The streaming queries, fed from files written in several steps with a restart."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import bag
from conftest import data_dir
from feedwatch.operators import completeness as C
from feedwatch.plans import alerts as AL
from feedwatch.plans import exceptions as EX
from feedwatch.sources.tables import load_tables, read_table
from feedwatch.streaming import monitor as S

ROOT_SCALE = "sf0.001"


def land(df, folder, parts):
    """Write ``df`` into ``folder`` as one file per part, in order; the stream picks
    them up as new arrivals."""
    for part in parts:
        df.filter(part).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT_SCALE)


def test_monitor_stream_matches_each_tick_with_restart(spark, root):
    ticks = read_table(spark, root, "monitor_ticks")
    landing, outbox, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("ticks-", "outbox-", "ckpt-"))
    tables = load_tables(spark, root)
    def start():
        return S.start_monitor_stream(spark, landing, lambda: load_tables(spark, root), outbox, ckpt,
                                      max_files_per_trigger=1)

    land(ticks, landing, [F.col("tick_sk") <= 40])
    run(start())
    land(ticks, landing, [F.col("tick_sk") > 40])
    run(start())
    # A third start with nothing new must not add or replace anything.
    run(start())
    got = S.monitor_stream_results(spark, outbox).collect()
    want = []
    for t in sorted({r["tick_ts"] for r in ticks.collect()}):
        for r in AL.union_alerts(tables, t).collect():
            want.append((t, r["alert_kind"], r["batch_config_sk"], r["message"]))
    assert bag(got) == bag(want)


def test_exception_stream_emits_each_event_once(spark, root):
    events = read_table(spark, root, "exception_events")
    feeds = read_table(spark, root, "batch_config")
    landing, outbox, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("events-", "outbox-", "ckpt-"))
    cut = events.agg(F.percentile_approx("received_ts", 0.5)).first()[0]
    def start():
        return S.start_exception_stream(spark, landing, feeds, outbox, ckpt, "2026-07-01 00:00:00",
                                        max_files_per_trigger=1)

    land(events, landing, [F.col("received_ts") <= cut])
    run(start())
    # Copies of every earlier event arrive again later, with the newer events.
    land(events, landing, [F.col("received_ts") > cut, F.col("received_ts") <= cut])
    run(start())
    got = S.exception_stream_results(spark, outbox).collect()
    want = EX.exception_alerts(events, feeds, "2026-07-01 00:00:00").collect()

    def strip(rows):
        return bag((r["event_sk"], r["batch_config_sk"], json.dumps({**json.loads(r["body"]), "uuid": None}))
                   for r in rows)

    assert strip(got) == strip(want)
    assert len(got) == len({r["event_sk"] for r in got})


def test_open_status_stream_with_restart(spark, root):
    tables = load_tables(spark, root)
    receipts = read_table(spark, root, "batch_txn_dtl")
    landing, received, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("receipts-", "received-", "ckpt-"))
    cut = receipts.agg(F.percentile_approx("crt_dttm", 0.5)).first()[0]
    def start():
        return S.start_open_status_stream(spark, landing, tables, received, ckpt, max_files_per_trigger=1)

    land(receipts, landing, [F.col("crt_dttm") <= cut])
    run(start())
    land(receipts, landing, [F.col("crt_dttm") > cut])
    run(start())
    got = S.open_status_results(spark, tables, received).collect()
    open_rows = C.open_batches(tables.batch_txn)
    want = C.missing_files(tables.batch_config_dtl, tables.batch_txn_dtl, open_rows).collect()
    assert bag(got) == bag(want)


def test_monitor_stream_sends_each_tick_once(spark, root):
    import functools

    from senders import FolderSender, sent_messages

    ticks = read_table(spark, root, "monitor_ticks").filter(F.col("tick_sk") >= 100)
    landing, outbox, ckpt, deliveries, sent = (tempfile.mkdtemp(prefix=p) for p in (
        "ticks-", "outbox-", "ckpt-", "deliveries-", "sent-"))
    land(ticks, landing, [F.lit(True)])

    def start(checkpoint):
        return S.start_monitor_stream(spark, landing, lambda: load_tables(spark, root), outbox, checkpoint,
                                      sender_factory=functools.partial(FolderSender, sent),
                                      deliveries_path=deliveries)

    run(start(ckpt))
    first = len(sent_messages(sent))
    # A fresh checkpoint replays every tick: the outbox is rewritten, nothing is resent.
    run(start(tempfile.mkdtemp(prefix="ckpt-")))
    stored = S.monitor_stream_results(spark, outbox).count()
    assert first == stored > 0
    assert len(sent_messages(sent)) == first
    recorded = spark.read.parquet(deliveries)
    assert recorded.count() == first
    ticks_with_alerts = S.monitor_stream_results(spark, outbox).select("tick_ts").distinct().count()
    assert recorded.select("run").distinct().count() == ticks_with_alerts


def test_forward_exceptions(spark, root):
    import functools

    from feedwatch.plans.monitor import forward_exceptions
    from senders import FolderSender, sent_messages

    events = read_table(spark, root, "exception_events")
    feeds = read_table(spark, root, "batch_config")
    sent, outbox = tempfile.mkdtemp(prefix="sent-"), tempfile.mkdtemp(prefix="outbox-")
    result = forward_exceptions(spark, events, feeds, outbox, functools.partial(FolderSender, sent),
                                "2026-07-01 00:00:00")
    want = EX.exception_alerts(events, feeds, "2026-07-01 00:00:00").count()
    assert result.alert_count == want == len(sent_messages(sent))
    again = forward_exceptions(spark, events, feeds, outbox, functools.partial(FolderSender, sent),
                               "2026-07-01 00:00:00")
    assert again.alerts.count() == want
