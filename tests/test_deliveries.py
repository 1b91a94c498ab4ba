"""Sending until delivered: failures, repeated attempts, stops and restarts."""

import functools
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwatch.plans import jobs
from feedwatch.plans import monitor as MON
from feedwatch.sinks import delivery as D
from feedwatch.sinks.retries import send_until_delivered
from feedwatch.sources.tables import load_tables, read_table
from feedwatch.streaming import monitor as S
from fixtures import AS_OF, edge_tables
from senders import FlakySender, FolderSender, RaisingSender, sent_messages

STORED = "run string, alert_kind string, batch_config_sk long, message string, alert_id string, body string"


def attempts_of(folder):
    return [json.loads(m["body"]) for m in sent_messages(folder)]


def test_failed_runs_say_which_alerts_failed(spark, tmp_path):
    tables = edge_tables(spark)
    with pytest.raises(D.DeliveryFailed, match="2 of 12") as failed:
        MON.run_monitor(spark, tables, str(tmp_path / "outbox"), functools.partial(FolderSender, str(tmp_path / "sent"), "Feed 2 "), AS_OF, stage=False)
    rows = failed.value.failures.collect()
    assert {(r["batch_config_sk"], r["status"]) for r in rows} == {(2, 500)} and all("Feed 2 " in r["message"] for r in rows)
    for job in (jobs.open_batch_alerts, jobs.delayed_batch_alerts, jobs.exception_alerts):
        with pytest.raises(D.DeliveryFailed) as failed:
            job(spark, data_dir("odd"), as_of="2026-07-01 00:00:00", sender_factory=RaisingSender)
        rows = failed.value.failures.collect()
        assert rows and all("unreachable" in r["error"] and "batch_config_sk" in r for r in rows)


def test_an_undeliverable_alert_stops_neither_later_ticks_nor_other_alerts(spark, tmp_path):
    root, paths = data_dir("sf0.001"), {n: str(tmp_path / n) for n in ("ticks", "outbox", "ckpt", "deliveries", "sent")}
    feeds = [r[0] for r in jobs.union_alerts(spark, root, as_of="2026-07-01 00:00:00").select("batch_config_sk").distinct().collect()]
    marker = f"Feed {feeds[0]} "
    ticks = read_table(spark, root, "monitor_ticks")
    for part in (F.col("tick_sk") <= 40, F.col("tick_sk") > 40, F.lit(False)):
        ticks.filter(part).coalesce(1).write.mode("append").parquet(paths["ticks"])
        query = S.start_monitor_stream(
            spark, paths["ticks"], lambda: load_tables(spark, root), paths["outbox"], paths["ckpt"], max_files_per_trigger=1,
            sender_factory=functools.partial(FolderSender, paths["sent"], marker), deliveries_path=paths["deliveries"])
        query.awaitTermination()
        assert query.exception() is None
    results = S.delivery_results(spark, paths["outbox"], paths["deliveries"]).collect()
    assert len({r["tick_ts"] for r in results}) == ticks.select("tick_ts").distinct().count()
    assert all((r["attempts"], r["status"], r["delivered"]) == ((3, 500, False) if marker in r["message"] else (1, 200, True)) for r in results)
    bodies = [r["body"] for r in spark.read.parquet(paths["outbox"]).collect() if marker not in r["message"]]
    assert Counter(m["body"] for m in sent_messages(paths["sent"])) == Counter(bodies)
    undelivered = S.undelivered_alerts(spark, paths["deliveries"]).collect()
    assert len(undelivered) == sum(not r["delivered"] for r in results) > 0 and all(marker in r["message"] for r in undelivered)


def test_attempts_go_on_after_a_stop_between_them(spark, tmp_path):
    # Feeds 10, 21 and 35; the last has two identical alerts.
    rows = [("r1", "open", feed, "m", f"id{feed}", "{}") for feed in (10, 21, 35, 35)] + [("r2", "open", 35, "m", "id35", "{}")]
    stored, path, sent = spark.createDataFrame(rows, STORED), str(tmp_path / "attempts"), str(tmp_path / "sent")
    sender = functools.partial(FlakySender, sent)
    state = lambda df: sorted((r["run"], r["batch_config_sk"], r["attempts"], r["status"], r["delivered"]) for r in df.collect())
    first = send_until_delivered(spark, stored, sender, path, max_attempts=1)
    assert state(first) == [("r1", 10, 1, None, False), ("r1", 21, 1, 500, False), ("r1", 35, 1, 200, True), ("r1", 35, 1, 200, True), ("r2", 35, 1, 200, True)]
    for _ in range(2):
        last = send_until_delivered(spark, stored, sender, path)
        assert state(last) == [("r1", 10, 3, None, False), ("r1", 21, 2, 200, True), ("r1", 35, 1, 200, True), ("r1", 35, 1, 200, True), ("r2", 35, 1, 200, True)]
    assert Counter((a["batch_config_sk"], a["attempt"]) for a in attempts_of(sent)) == {(10, 1): 1, (10, 2): 1, (10, 3): 1, (21, 1): 1, (21, 2): 1, (35, 1): 3}


def test_identical_alerts_have_their_own_deduplication_ids(spark, tmp_path):
    stored, sent = spark.createDataFrame([("r", "open", 5, "m", "id", "{}")] * 3, STORED), str(tmp_path / "sent")
    send_until_delivered(spark, stored, functools.partial(FolderSender, sent), str(tmp_path / "attempts"), queue="fifo", fifo_queues={"fifo"})
    assert len({m["dedup_id"] for m in sent_messages(sent)}) == 3


def test_no_ticks_give_no_deliveries(spark, tmp_path):
    assert S.delivery_results(spark, str(tmp_path / "outbox"), str(tmp_path / "deliveries")).count() == 0
    assert S.undelivered_alerts(spark, str(tmp_path / "deliveries")).count() == 0
