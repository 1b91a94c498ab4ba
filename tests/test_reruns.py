"""Reruns, late arrivals and odd inputs of the outbox, the streams and the JSON check."""

import functools
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwatch import schemas
from feedwatch.functions.jsonschema import count_field, parse_document
from feedwatch.operators import completeness as C
from feedwatch.session import as_of_text
from feedwatch.sinks.outbox import read_outbox, write_outbox, write_runs
from feedwatch.sources.tables import load_tables, read_table
from feedwatch.streaming import monitor as S

OUTBOX = "run_ts timestamp_ntz, alert_kind string, batch_config_sk long, message string, alert_id string, body string"


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def scratch(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_equal_run_times_have_one_text():
    assert as_of_text("2026-07-01") == as_of_text("2026-07-01T00:00:00") == as_of_text(datetime(2026, 7, 1)) == "2026-07-01 00:00:00"
    assert as_of_text("2026-07-01 00:00:00.500000") == "2026-07-01 00:00:00.5"


def test_a_rerun_without_alerts_leaves_none(spark):
    path, first, second = scratch("outbox"), datetime(2026, 7, 1), datetime(2026, 7, 2)
    rows = spark.createDataFrame([(t, "open", 1, "m", "a", "b") for t in (first, second)], OUTBOX)
    write_runs(rows, path, [as_of_text(first), as_of_text(second)])
    write_runs(rows.filter(F.col("run_ts") == F.lit(second)), path, [as_of_text(first), as_of_text(second)])
    assert [r["run_ts"] for r in read_outbox(spark, path, None, rows.schema).collect()] == [second]
    write_outbox(rows.limit(0), path, as_of_text(second))
    assert read_outbox(spark, path, None, rows.schema).count() == 0


def test_a_tick_with_a_fraction_is_sent_and_no_tick_gives_no_rows(spark, root):
    from senders import FolderSender, sent_messages

    landing, outbox, sent = scratch("ticks"), scratch("outbox"), scratch("sent")
    start = functools.partial(S.start_monitor_stream, spark, landing, lambda: load_tables(spark, root), outbox, scratch("ckpt"),
                              sender_factory=functools.partial(FolderSender, sent), deliveries_path=f"{scratch('deliveries')}/d")
    spark.createDataFrame([], schemas.MONITOR_TICKS).write.mode("append").parquet(landing)
    run(start())
    assert S.monitor_stream_results(spark, outbox).count() == 0
    tick = read_table(spark, root, "monitor_ticks").limit(1).withColumn("tick_ts", F.lit(datetime(2026, 7, 1, 0, 0, 0, 500000)).cast("timestamp_ntz"))
    tick.write.mode("append").parquet(landing)
    run(start())
    assert len(sent_messages(sent)) == S.monitor_stream_results(spark, outbox).count() > 0


def test_each_event_is_forwarded_once_however_late(spark, root):
    landing, outbox, ckpt = scratch("events"), scratch("outbox"), scratch("ckpt")
    event = read_table(spark, root, "exception_events").filter("target = 'CTRL'").limit(1).collect()[0].asDict()
    feeds = read_table(spark, root, "batch_config")
    for key, days in ((1, 0), (2, 80), (1, 76), (3, -30)):
        row = {**event, "event_sk": key, "received_ts": datetime(2026, 1, 31) + timedelta(days=days)}
        spark.createDataFrame([row], schemas.EXCEPTION_EVENTS).write.mode("append").parquet(landing)
        run(S.start_exception_stream(spark, landing, feeds, outbox, ckpt, "2026-07-01"))
    assert sorted(r["event_sk"] for r in S.exception_stream_results(spark, outbox).collect()) == [1, 2, 3]


def test_open_status_follows_batches_that_close_and_open(spark, root):
    tables = load_tables(spark, root)
    landing, received = scratch("receipts"), scratch("received")
    tables.batch_txn_dtl.write.mode("append").parquet(landing)
    run(S.start_open_status_stream(spark, landing, tables, received, scratch("ckpt")))
    status = F.when(F.col("batch_txn_sts_sk") == 100011, 100012).when(F.col("batch_txn_sk") % 7 == 0, 100011).otherwise(F.col("batch_txn_sts_sk"))
    changed = tables.batch_txn.withColumn("batch_txn_sts_sk", status.cast("int"))
    later = type(tables)(**{**vars(tables), "batch_txn": changed})
    want = C.missing_files(tables.batch_config_dtl, tables.batch_txn_dtl, C.open_batches(changed))
    got = S.open_status_results(spark, later, received)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()


def test_json_text_is_one_value_and_integers_may_be_long(spark):
    good = '{"n": 1}'
    texts = [good, good + "]", good + "] x", good + "] [{}", good + " {}", '{"n": ' + "9" * 41 + "}", good + "}", good + ', "w": 1']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("d", parse_document(F.col("t")))
    assert [r[0] for r in rows.filter("d IS NOT NULL").orderBy("i").select("i").collect()] == [0, 5]
    assert rows.filter("i = 0").select(count_field(F.col("d"), "n")).first()[0] == 1
