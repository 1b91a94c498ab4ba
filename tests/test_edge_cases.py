"""The two checks on a hand-built table set with one edge case per feed."""

import json

import pytest

from feedwatch.operators import completeness as C
from feedwatch.operators import lateness as L
from feedwatch.plans import alerts as AL
from fixtures import AS_OF, edge_tables


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_status_rows(tables):
    status = C.open_batch_status(tables.batch_config_dtl, tables.batch_txn_dtl, tables.batch_txn, tables.batch_config)
    per_feed = {r[0]: r[1] for r in status.groupBy("batch_config_sk").count().collect()}
    assert per_feed == {1: 4, 2: 1, 3: 1, 4: 2, 5: 1, 6: 1, 8: 1}
    assert status.filter("file_rcvd IS NULL").count() == 0


def test_open_alerts(tables):
    rows = {r["batch_config_sk"]: r for r in AL.open_alert_rows(tables).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 8]
    assert rows[1]["missing_files"] == ["b", "c"]
    assert rows[2]["missing_files"] == ["a"] and rows[2]["extract_text"] == "None"
    assert rows[3]["missing_files"] == [] and rows[3]["missing_count"] == 0
    assert rows[4]["missing_files"] == []
    assert rows[5]["missing_files"] == ["a"]
    assert rows[6]["missing_files"] == ["a"] and rows[6]["feed_name"] is None
    # A manifest key of 999999 is an ordinary key: nothing carried it, so it is missing.
    assert rows[8]["missing_files"] == ["a"]
    assert rows[1]["extract_text"] == "2024-05-31 00:00:00"


def test_open_message_text(tables):
    msg = {r["batch_config_sk"]: r["message"] for r in AL.open_alert_rows(tables).collect()}
    assert msg[1] == ("Feed 1 has an open batch waiting for 2 file(s) ['b', 'c'] (extract time 2024-05-31 00:00:00); "
                      "workflow wf_1 on GOLD has not started.")
    assert msg[6] == ("Feed 6 has an open batch waiting for 1 file(s) ['a'] (extract time None); "
                      "workflow None on None has not started.")


def test_delayed(tables):
    rows = L.delayed_batches(tables.batch_config, tables.batch_txn, AS_OF).collect()
    feeds = sorted(r["batch_config_sk"] for r in rows)
    assert feeds == [2, 10, 11, 15, 15]


def test_rank_matches_window_rank(tables):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy("batch_config_sk").orderBy(F.col("batch_txn_sk").desc_nulls_first())
    want = sorted(tables.batch_txn.select("batch_config_sk", "batch_txn_sk", F.rank().over(w)).collect(),
                  key=str)
    got = sorted(L.rank_batches(tables.batch_txn, block=2).select("batch_config_sk", "batch_txn_sk", "batch_rank")
                 .collect(), key=str)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_run_alert_bodies(tables):
    rows = AL.run_alerts(tables, AS_OF).collect()
    assert len(rows) == 12
    assert sorted(r["alert_kind"] for r in rows).count("open") == 7
    for r in rows:
        body = json.loads(r["body"])
        assert list(body) == [
            "uuid", "eventMessage", "eventMajor", "eventMinor", "exceptionFlag", "exceptionType", "exceptionName",
            "exceptionArgument", "entity", "version", "subEntity", "retryCount", "extractStartTimeStamp",
            "eventTimeStamp", "extractEndTimeStamp", "btch_dtl",
        ]
        assert body["eventMessage"] == body["exceptionName"] == r["message"]
        assert body["subEntity"] == {} and body["eventTimeStamp"] == "2024-06-01 00:00:00"
        assert body["exceptionType"] == "Business Exception" and body["eventMajor"] == "BATCHING"
    feed6 = next(json.loads(r["body"]) for r in rows if r["batch_config_sk"] == 6)
    assert feed6["eventMinor"] is None and feed6["entity"] is None


def test_empty_tables_give_no_alerts(spark):
    empty = edge_tables(spark, feeds=[], manifest=[], batches=[], receipts=[])
    assert AL.run_alerts(empty, AS_OF).count() == 0


def test_per_batch_reconciliation(tables):
    rows = C.open_batch_status_per_batch(tables.batch_config_dtl, tables.batch_txn_dtl, tables.batch_txn).collect()
    feed4 = {(r["batch_txn_sk"], r["batch_config_dtl_sk"]): r["file_rcvd"] for r in rows if r["batch_config_sk"] == 4}
    # Pooled, feed 4 misses nothing; batch by batch, each batch misses the other's file.
    assert feed4 == {(401, 41): True, (401, 42): False, (402, 41): False, (402, 42): True}


def test_past_window_only(tables):
    from feedwatch.operators.completeness import missing_summary, open_batches

    o = open_batches(tables.batch_txn, as_of="2024-05-01 00:00:00")
    feeds = sorted(r[0] for r in missing_summary(tables.batch_config_dtl, tables.batch_txn_dtl, o)
                   .select("batch_config_sk").collect())
    assert feeds == [2, 5, 6]
