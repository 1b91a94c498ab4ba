"""Receipt payload checks against a plain-Python version of the same rules.

All payloads are made up for the test, including the malformed ones.
"""

import json
import math

from pyspark.sql import types as T

from conftest import data_dir
from feedwatch.operators import audit as A
from feedwatch.plans import jobs

SCHEMA = T.StructType([
    T.StructField("batch_txn_dtl_sk", T.LongType()),
    T.StructField("batch_txn_sk", T.LongType()),
    T.StructField("batch_config_sk", T.LongType()),
    T.StructField("batch_config_dtl_sk", T.LongType()),
    T.StructField("batch_txn_json_dtl", T.StringType()),
])


def payload(records, size, **extra):
    return json.dumps({"file_name": "f.csv", "record_count": records, "file_size_bytes": size, **extra})


ROWS = [
    # One file with five good loads and one short load.
    (1, 10, 1, 11, payload(1000, 50000)),
    (2, 11, 1, 11, payload(1010, 50500)),
    (3, 12, 1, 11, payload(990, 49500)),
    (4, 13, 1, 11, payload(1005, 50200)),
    (5, 14, 1, 11, payload(1000, 50000)),
    (6, 15, 1, 11, payload(12, 600)),
    # The same receipt twice, as an exact repeat.
    (6, 15, 1, 11, payload(12, 600)),
    # Unusable values: string count, fraction, negative, missing key, 1.0 as an integer.
    (7, 16, 1, 11, payload("1000", 50000)),
    (8, 17, 1, 11, payload(999.5, 1.0)),
    (9, 18, 1, 11, payload(-3, 50000)),
    (10, 19, 1, 11, json.dumps({"file_name": "f.csv", "file_size_bytes": 10})),
    # Broken documents: NULL, truncated text, two documents, an array.
    (11, 20, 1, 11, None),
    (12, 21, 1, 11, '{"file_name": "f.csv", "record_count": 10'),
    (13, 22, 1, 11, payload(5, 5) + " " + payload(6, 6)),
    (14, 23, 1, 11, "[1, 2]"),
    # A file with too few loads to judge, and a receipt without a manifest key.
    (15, 30, 2, 21, payload(100, 1000)),
    (16, 31, 2, 21, payload(1, 10)),
    (17, 32, 2, None, payload(1, 10)),
    # Same manifest key under another feed: a different file.
    (18, 40, 3, 11, payload(7, 70)),
    (19, 41, 3, 11, payload(7, 70)),
    (20, 42, 3, 11, payload(3, 30)),
]


def usable(text, key):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    v = doc.get(key)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float) and not v.is_integer():
        return None
    return int(v) if v >= 0 else None


def lower_median(values):
    values = sorted(values)
    return values[math.ceil(len(values) / 2) - 1]


def expected(ratio=0.5):
    per_file = {}
    for _, _, feed, entry, text in ROWS:
        if entry is not None:
            per_file.setdefault((feed, entry), []).append(text)
    out = []
    for receipt, batch, feed, entry, text in ROWS:
        row = {"batch_txn_dtl_sk": receipt, "truncated": False}
        for key, typical_col, peers_col, flag_col in (
            ("record_count", "typical_record_count", "record_peers", "short_records"),
            ("file_size_bytes", "typical_file_size_bytes", "size_peers", "short_size"),
        ):
            value = usable(text, key)
            peers = [v for v in (usable(t, key) for t in per_file.get((feed, entry), [])) if v is not None]
            typical = lower_median(peers) if peers else None
            flag = value < ratio * typical if value is not None and typical is not None else None
            row.update({key: value, typical_col: typical, peers_col: len(peers), flag_col: flag})
            row["truncated"] = row["truncated"] or bool(flag)
        out.append(row)
    return sorted(out, key=lambda r: (r["batch_txn_dtl_sk"], json.dumps(r, sort_keys=True)))


def test_payload_checks_match_plain_rules(spark):
    got = A.receipt_payload_checks(spark.createDataFrame(ROWS, SCHEMA))
    rows = sorted(
        ({k: r[k] for k in expected()[0]} for r in got.collect()),
        key=lambda r: (r["batch_txn_dtl_sk"], json.dumps(r, sort_keys=True)),
    )
    assert rows == expected()
    flagged = {r["batch_txn_dtl_sk"] for r in rows if r["truncated"]}
    assert flagged == {6, 8, 10, 20}


def test_payload_checks_keep_every_receipt(spark):
    root = data_dir("sf0.01")
    got = jobs.receipt_payload_checks(spark, root)
    total = spark.read.parquet(f"{root}/batch_txn_dtl.parquet").count()
    assert got.count() == total
    assert got.filter("truncated AND short_records IS NULL AND short_size IS NULL").count() == 0


def test_payload_checks_on_odd_tables(spark):
    root = data_dir("odd")
    got = jobs.receipt_payload_checks(spark, root)
    total = spark.read.parquet(f"{root}/batch_txn_dtl.parquet").count()
    assert got.count() == total
    bad = got.filter(
        "(record_count < 0) OR (file_size_bytes < 0)"
        " OR (short_records IS NOT NULL AND record_count IS NULL)"
        " OR (record_count IS NOT NULL AND record_peers > 0 AND short_records IS NULL)"
        " OR (batch_config_dtl_sk IS NULL AND typical_record_count IS NOT NULL)"
    )
    assert bad.count() == 0


def checksum_of(text):
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        return None
    v = doc.get("checksum_md5") if isinstance(doc, dict) else None
    return v if isinstance(v, str) else None


COPIES = [
    # Replayed: one receipt twice, same checksum.
    (1, 10, 1, 11, payload(5, 50, checksum_md5="a" * 32)),
    (1, 10, 1, 11, payload(5, 50, checksum_md5="a" * 32)),
    # Sent again corrected: new receipt key, new checksum, plus a copy without one.
    (2, 10, 1, 12, payload(5, 50, checksum_md5="b" * 32)),
    (3, 10, 1, 12, payload(6, 60, checksum_md5="c" * 32)),
    (4, 10, 1, 12, payload(6, 60, checksum=("c" * 32))),
    # Sent again unchanged, one copy's payload broken.
    (5, 11, 2, 21, payload(1, 1, checksum_md5="d" * 32)),
    (6, 11, 2, 21, '{"checksum_md5": "' + "d" * 16),
    (7, 11, 2, 21, payload(1, 1, checksum_md5=7)),
    # Received once, and a receipt without a manifest key: not reported.
    (8, 12, 2, 22, payload(1, 1, checksum_md5="e" * 32)),
    (9, 12, 2, None, payload(1, 1, checksum_md5="e" * 32)),
    (10, 12, 2, None, payload(1, 1, checksum_md5="f" * 32)),
]


def test_checksum_conflicts_match_plain_rules(spark):
    got = {(r["batch_txn_sk"], r["batch_config_dtl_sk"]): r.asDict()
           for r in A.receipt_checksum_conflicts(spark.createDataFrame(COPIES, SCHEMA)).collect()}
    groups = {}
    for receipt, batch, feed, entry, text in COPIES:
        if entry is not None:
            groups.setdefault((batch, entry), []).append((receipt, feed, checksum_of(text)))
    want = {}
    for key, rows in groups.items():
        if len(rows) > 1:
            sums = {c for _, _, c in rows if c is not None}
            want[key] = {
                "batch_txn_sk": key[0], "batch_config_dtl_sk": key[1], "batch_config_sk": min(f for _, f, _ in rows),
                "receipt_rows": len(rows), "distinct_receipts": len({r for r, _, _ in rows}),
                "checksums": len(sums), "unreadable": sum(c is None for _, _, c in rows),
                "conflicting": len(sums) > 1,
            }
    assert got == want
    assert {k for k, v in got.items() if v["conflicting"]} == {(10, 12)}


def test_checksum_conflicts_cover_duplicate_receipts(spark):
    root = data_dir("odd")
    got = jobs.receipt_checksum_conflicts(spark, root)
    dup = jobs.duplicate_receipts(spark, root)
    cols = ["batch_txn_sk", "batch_config_dtl_sk", "batch_config_sk", "receipt_rows", "distinct_receipts"]
    assert sorted(got.select(*cols).collect()) == sorted(dup.select(*cols).collect())
    assert got.filter("checksums + unreadable > receipt_rows OR (conflicting AND checksums < 2)").count() == 0
