"""Outbox, routing, sending and the full monitor run."""

import functools
import json
import re
import tempfile

import pytest

from conftest import data_dir
from feedwatch.plans import alerts as AL
from feedwatch.plans import jobs
from feedwatch.plans import monitor as MON
from feedwatch.sinks import delivery as D
from feedwatch.sinks.outbox import read_outbox
from feedwatch.sources.tables import load_tables
from fixtures import AS_OF, edge_tables
from senders import FolderSender, RaisingSender, sent_messages

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_random_ids_are_v4_and_distinct(spark, tables):
    rows = AL.run_alerts(tables, AS_OF).collect()
    ids = [json.loads(r["body"])["uuid"] for r in rows]
    assert all(UUID.match(i) for i in ids) and len(set(ids)) == len(ids)


def test_stable_ids(spark, tables):
    a = AL.with_alert_id(AL.union_alerts(tables, AS_OF), AS_OF).collect()
    b = AL.with_alert_id(AL.union_alerts(tables, AS_OF), AS_OF).collect()
    ids = {(r["alert_kind"], r["message"]): r["alert_id"] for r in a}
    assert ids == {(r["alert_kind"], r["message"]): r["alert_id"] for r in b}
    # Feed 15's two tied latest rows give identical alerts sharing one id.
    feed15 = [r["alert_id"] for r in a if r["batch_config_sk"] == 15]
    assert len(feed15) == 2 and feed15[0] == feed15[1]
    assert len(set(ids.values())) == len(ids)
    other = AL.with_alert_id(AL.union_alerts(tables, "2024-06-02 00:00:00"), "2024-06-02 00:00:00").collect()
    assert not ({r["alert_id"] for r in other} & set(ids.values()))


def test_route_messages(spark, tables):
    bodies = AL.run_alerts(tables, AS_OF).select("body")
    plain = D.route_messages(bodies, queue="control").collect()
    assert all(r["group_id"] is None and r["dedup_id"] is None and r["queue"] == "control" for r in plain)
    fifo = D.route_messages(bodies, queue="batching").collect()
    ids = [r["group_id"] for r in fifo] + [r["dedup_id"] for r in fifo]
    assert all(i is not None for i in ids) and len(set(ids)) == len(ids)
    assert D.route_messages(bodies, queue="Batching").first()["group_id"] is None


def test_outbox_rerun_replaces_its_run_only(spark, tables):
    path = tempfile.mkdtemp(prefix="outbox-")
    first = sorted(map(tuple, MON.store_run(spark, tables, path, AS_OF).collect()))
    other = MON.store_run(spark, tables, path, "2024-07-01 00:00:00").count()
    again = sorted(map(tuple, MON.store_run(spark, tables, path, AS_OF).collect()))
    assert first == again and len(first) == 12
    assert read_outbox(spark, path).count() == 12 + other
    assert all(json.loads(r[5])["uuid"] == r[4] for r in first)


def test_run_sends_every_alert(spark, tables):
    sent = tempfile.mkdtemp(prefix="sent-")
    result = MON.run_monitor(spark, tables, tempfile.mkdtemp(prefix="outbox-"),
                             functools.partial(FolderSender, sent), AS_OF, stage=False)
    assert result.alert_count == 12 and result.failure_count == 0
    assert sorted(json.loads(m["body"])["eventMessage"] for m in sent_messages(sent)) == sorted(
        r["message"] for r in result.alerts.collect()
    )


def test_failed_sends_are_reported_and_fail_the_run(spark, tables):
    sent = tempfile.mkdtemp(prefix="sent-")
    factory = functools.partial(FolderSender, sent, fail_marker="Feed 2 ")
    with pytest.raises(D.DeliveryFailed):
        MON.run_monitor(spark, tables, tempfile.mkdtemp(prefix="outbox-"), factory, AS_OF, stage=False)
    result = MON.run_monitor(spark, tables, tempfile.mkdtemp(prefix="outbox-"), factory, AS_OF, stage=False,
                             raise_on_failure=False)
    assert result.failure_count == 2
    assert len(sent_messages(sent)) == 2 * (12 - 2)


def test_sender_errors_become_failures(spark, tables):
    result = MON.run_monitor(spark, tables, tempfile.mkdtemp(prefix="outbox-"), RaisingSender, AS_OF,
                             stage=False, raise_on_failure=False)
    rows = result.failures.collect()
    assert len(rows) == 12 and all(r["status"] is None and "unreachable" in r["error"] for r in rows)


def test_no_alerts_no_sends(spark):
    empty = edge_tables(spark, feeds=[], manifest=[], batches=[], receipts=[])
    result = MON.run_monitor(spark, empty, tempfile.mkdtemp(prefix="outbox-"), RaisingSender, AS_OF, stage=False)
    assert result.alert_count == 0 and result.deliveries is None


def test_staged_run_on_tables(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    sent = tempfile.mkdtemp(prefix="sent-")
    result = MON.run_monitor(spark, tables, tempfile.mkdtemp(prefix="outbox-"),
                             functools.partial(FolderSender, sent), "2026-07-01 00:00:00")
    assert result.alert_count == AL.union_alerts(tables, "2026-07-01 00:00:00").count() > 0
    assert len(sent_messages(sent)) == result.alert_count


@pytest.mark.parametrize("job, body", [("run_monitor", "body"), ("open_batch_alerts", "alert_json"), ("delayed_batch_alerts", "alert_json"), ("exception_alerts", "body")])
def test_jobs_send_what_they_return_and_report_failures(spark, tmp_path, job, body):
    folder, run = str(tmp_path / "queue"), getattr(jobs, job)
    rows = run(spark, data_dir("odd"), as_of="2026-07-01 00:00:00", sender_factory=lambda: FolderSender(folder)).collect()
    assert rows and sorted(r[body] for r in rows) == sorted(m["body"] for m in sent_messages(folder))
    with pytest.raises(D.DeliveryFailed):
        run(spark, data_dir("odd"), as_of="2026-07-01 00:00:00", sender_factory=RaisingSender)
