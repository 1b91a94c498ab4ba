"""Table reading, snapshots, validation split and the approximate percentiles."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwatch import schemas
from feedwatch.operators import audit as A
from feedwatch.plans import jobs
from feedwatch.sources.tables import SchemaMismatch, load_tables, read_table, stage_snapshot, table_row_counts


def test_schema_mismatch_fails(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    good = read_table(spark, data_dir("sf0.001"), "batch_txn")
    good.withColumn("batch_txn_sk", F.col("batch_txn_sk").cast("int")).write.parquet(os.path.join(root, "batch_txn.parquet"))
    good.drop("upd_dttm").write.parquet(os.path.join(root, "batch_config.parquet"))
    with pytest.raises(SchemaMismatch, match="batch_txn_sk is int"):
        read_table(spark, root, "batch_txn")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "batch_config")


def test_snapshot_counts_every_row(spark):
    root = data_dir("odd")
    tables = load_tables(spark, root)
    snap = stage_snapshot(spark, tables)
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(snap).collect()}
    for name in schemas.CONTROL_TABLES:
        want = duckdb.sql(f"SELECT count(*) FROM read_parquet('{root}/{name}.parquet')").fetchall()[0][0]
        assert counts[name] == want
    assert snap.batch_txn_dtl.columns == list(schemas.MONITOR_COLUMNS["batch_txn_dtl"])


def test_validation_split_keeps_every_row(spark):
    root = data_dir("sf0.01")
    rows = jobs.validate_receipt_payloads(spark, root).collect()
    total = read_table(spark, root, "batch_txn_dtl").count()
    assert len(rows) == total
    assert all((r["error"] is None) == r["is_valid"] for r in rows)
    assert any(not r["is_valid"] for r in rows) and any(r["is_valid"] for r in rows)
    same = {r["batch_txn_dtl_sk"]: r["is_valid"] for r in jobs.validate_json(spark, root).collect()}
    assert all(same[r["batch_txn_dtl_sk"]] == r["is_valid"] for r in rows)


def test_wait_percentiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r["batch_config_sk"]: r for r in jobs.wait_hours_percentiles(spark, root).collect()}
    con = duckdb.connect()
    waits = con.execute(f"""
        WITH e AS (SELECT batch_txn_sk, max(batch_txn_wndw_end_dt) AS w FROM read_parquet('{root}/batch_txn.parquet')
                   WHERE batch_txn_sk IS NOT NULL GROUP BY batch_txn_sk)
        SELECT r.batch_config_sk, (epoch_us(r.crt_dttm) - epoch_us(e.w)) / 3600000000.0
        FROM read_parquet('{root}/batch_txn_dtl.parquet') r JOIN e USING (batch_txn_sk)""").fetchall()
    per_feed = {}
    for feed, hours in waits:
        per_feed.setdefault(feed, []).append(hours)
    assert set(per_feed) == set(got)
    for feed, values in per_feed.items():
        values.sort()
        n = len(values)
        assert got[feed]["receipts"] == n
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            v = got[feed][col]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (feed, q, v)


def test_report_columns(spark):
    root = data_dir("sf0.001")
    assert jobs.file_count_mismatch(spark, root).columns == ["batch_txn_sk", "batch_config_sk", "stored_count",
                                                            "received_count"]
    assert A.CODE_COLUMNS[0] == ("batch_config", "batch_config_sts_sk")


def test_hours_ignore_session_zone(spark):
    from feedwatch.operators.audit import hours_between

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:00:00' AS a, TIMESTAMP_NTZ'2024-03-10 05:30:00' AS b")
        assert df.select(hours_between("a", "b")).first()[0] == 4.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_of_open_receipts_gives_same_alerts(spark):
    from feedwatch.plans import alerts as AL

    tables = load_tables(spark, data_dir("sf0.01"))
    snap = stage_snapshot(spark, tables, open_receipts_only=True)
    a = AL.union_alerts(tables, "2026-07-01 00:00:00").collect()
    b = AL.union_alerts(snap, "2026-07-01 00:00:00").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert snap.batch_txn_dtl.count() < tables.batch_txn_dtl.count()


def test_run_batch_rows_keep_what_the_checks_read(spark):
    from collections import Counter

    from feedwatch.sources.tables import run_batch_rows

    root = data_dir("odd")
    cols = "batch_txn_sk, batch_config_sk, batch_txn_sts_sk, batch_txn_data_extract_dt, batch_txn_wndw_end_dt"
    got = run_batch_rows(read_table(spark, root, "batch_txn")).selectExpr(*cols.split(", ")).collect()
    want = duckdb.sql(f"""
        WITH b AS (SELECT * FROM read_parquet('{root}/batch_txn.parquet')),
        l AS (SELECT batch_config_sk, CASE WHEN bool_or(batch_txn_sk IS NULL) THEN NULL ELSE max(batch_txn_sk) END AS k
              FROM b GROUP BY batch_config_sk)
        SELECT {cols} FROM b
        WHERE batch_txn_sts_sk = 100011
           OR batch_txn_sk IN (SELECT batch_txn_sk FROM b WHERE batch_txn_sts_sk = 100011)
           OR EXISTS (SELECT 1 FROM l WHERE l.batch_config_sk = b.batch_config_sk
                      AND l.k IS NOT DISTINCT FROM b.batch_txn_sk)""").fetchall()
    assert Counter(tuple(r) for r in got) == Counter(want)
    full = read_table(spark, root, "batch_txn").count()
    assert 0 < len(got) < full


def test_command_line_run_sends_every_alert(spark):
    import glob
    import json

    from feedwatch.__main__ import main

    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="cli-")
    as_of = "2026-07-01 00:00:00"
    status = main(["run", "--tables", root, "--outbox", os.path.join(work, "outbox"),
                   "--spool", os.path.join(work, "spool"), "--as-of", as_of])
    assert status == 0
    lines = [json.loads(line) for f in glob.glob(os.path.join(work, "spool", "*.jsonl")) for line in open(f)]
    want = jobs.run_monitor(spark, root, as_of=as_of).count()
    assert want > 0 and len(lines) == want
    assert all(json.loads(m["body"]) for m in lines)


def test_latest_tick_follows_new_tick_files(spark):
    from datetime import datetime

    from feedwatch.session import latest_tick

    folder = os.path.join(tempfile.mkdtemp(prefix="ticks-"), "monitor_ticks.parquet")
    schema = schemas.TABLES["monitor_ticks"]

    def add(ts):
        spark.createDataFrame([(1, ts)], schema).write.mode("append").parquet(folder)

    def read():
        return spark.read.schema(schema).parquet(folder)

    add(datetime(2026, 6, 1))
    assert latest_tick(spark, folder, read) == "2026-06-01 00:00:00"
    add(datetime(2026, 6, 2, 12, 30))
    assert latest_tick(spark, folder, read) == "2026-06-02 12:30:00"
    assert latest_tick(spark, folder, read) == "2026-06-02 12:30:00"
