"""Renamed files against plain Python, on made-up rows and on the given tables."""

import json

import pytest
from compare import bag
from conftest import data_dir

from feedwatch.operators.renamed import renamed_files
from feedwatch.sources.tables import read_table

RECEIPTS = "batch_txn_dtl_sk long, batch_txn_sk long, batch_config_sk long, batch_config_dtl_sk long, batch_txn_json_dtl string"
MANIFEST = "batch_config_sk long, batch_config_dtl_sk long, batch_config_dtl_src_file_nm string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(receipts, manifest):
    fold = lambda name: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in name)
    known = {(m["batch_config_sk"], m["batch_config_dtl_sk"]) for m in manifest if m["batch_config_dtl_sk"] is not None}
    received = {(r["batch_txn_sk"], r["batch_config_sk"], r["batch_config_dtl_sk"]) for r in receipts}
    rows = {}
    for r in receipts:
        batch, feed = r["batch_txn_sk"], r["batch_config_sk"]
        try:
            name = json.loads(r["batch_txn_json_dtl"] or "")["file_name"]
        except (ValueError, KeyError, TypeError):
            continue
        if (feed, r["batch_config_dtl_sk"]) in known or not isinstance(name, str):
            continue
        near = [(edits(fold(name), fold(m["batch_config_dtl_src_file_nm"])), m["batch_config_dtl_sk"], m["batch_config_dtl_src_file_nm"]) for m in manifest
                if m["batch_config_sk"] == feed and None not in (m["batch_config_dtl_sk"], m["batch_config_dtl_src_file_nm"]) and (batch, feed, m["batch_config_dtl_sk"]) not in received]
        if near:
            count, key, missing = min(near)
            rows[r["batch_txn_dtl_sk"]] = (r["batch_txn_dtl_sk"], batch, feed, name, key, missing, count)
    return list(rows.values())


def test_nearest_missing_file_of_the_batch(spark):
    named = lambda name: json.dumps({"file_name": name}, ensure_ascii=False)
    manifest = [(1, 10, "Claims_2026.csv"), (1, 11, "members.csv"), (1, 12, "membres.csv"), (1, None, "claims.csv"), (1, 14, None), (2, 20, "été.csv"), (2, 21, "𝒳y"), (3, 30, "x")]
    receipts = [(1, 100, 1, 99, named("CLAIMS-2026.csv")), (1, 100, 1, 99, named("CLAIMS-2026.csv")), (2, 100, 1, None, named("member.csv")), (3, 100, 1, 11, named("members.csv")),
                (4, 101, 1, 99, named("memb.csv")), (5, 200, 2, 10, named("ÉTÉ.csv")), (6, 200, 2, 98, named("𝒳")), (7, 200, 2, 98, '{"file_name": 5}'), (8, 200, 2, 98, '{"file_name": "a"'),
                (9, 200, 2, 98, None), (10, 300, 3, 98, named("x")), (11, 300, 3, 30, None), (12, 200, 2, 97, named(""))]
    r, m = spark.createDataFrame(receipts, RECEIPTS), spark.createDataFrame(manifest, MANIFEST)
    got = renamed_files(r, m).collect()
    assert bag(got) == bag(plain(r.collect(), m.collect()))
    found = {row["batch_txn_dtl_sk"]: (row["batch_config_dtl_sk"], row["edits"]) for row in got}
    assert found == {1: (10, 1), 2: (12, 2), 4: (11, 3), 5: (20, 2), 6: (21, 1), 12: (21, 2)}
    assert renamed_files(r.limit(0), m).count() == renamed_files(r, m.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_files(spark, scale):
    receipts, manifest = (read_table(spark, data_dir(scale), name) for name in ("batch_txn_dtl", "batch_config_dtl"))
    want = plain(receipts.collect(), manifest.collect())
    assert bag(renamed_files(receipts, manifest).collect()) == bag(want) and want
