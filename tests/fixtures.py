"""Small control tables built in the tests, covering one edge case per feed.

All rows are made up for the tests. Unless a case says otherwise a feed is active
with the delay check on, a batch waits 24 hours, and its extract time is its window
end. ``NEW`` and ``OLD`` are window ends before and well before the run time.
"""

from datetime import datetime, timedelta

from feedwatch import schemas
from feedwatch.sources.tables import MonitorTables

AS_OF = "2024-06-01 00:00:00"
NEW = datetime(2024, 5, 31)
OLD = datetime(2024, 1, 2)
CREATED = datetime(2024, 1, 1)

OPEN, DONE = 100011, 100012


def _rows(schema, records):
    names = [f.name for f in schema.fields]
    out = []
    for rec in records:
        rec = {"crt_dttm": CREATED, **rec}
        out.append(tuple(rec.get(n) for n in names))
    return out


def feed(sk, name=None, active=True, flag="Y", app="GOLD", obj=None, script=None, emails=None):
    return {
        "batch_config_sk": sk,
        "batch_config_nm": name if name is not None else f"feed {sk}",
        "batch_config_sts_sk": 100003 if active else 100004,
        "batch_config_trgt_app": app,
        "batch_config_trgt_obj_nm": obj or f"obj_{sk}",
        "batch_config_trgt_scrpt": script or f"wf_{sk}",
        "batch_config_alert_email_list": emails,
        "batch_config_excp_chk_ind": flag,
    }


def entry(sk, feed_sk, name):
    return {"batch_config_dtl_sk": sk, "batch_config_sk": feed_sk, "batch_config_dtl_src_file_nm": name}


def batch(sk, feed_sk, status, end, wait=24, extract="end"):
    return {
        "batch_txn_sk": sk,
        "batch_config_sk": feed_sk,
        "batch_txn_sts_sk": status,
        "batch_txn_data_extract_dt": end if extract == "end" else extract,
        "batch_txn_wndw_bgn_dt": end - timedelta(days=1),
        "batch_txn_wndw_end_dt": end,
        "batch_txn_max_wait_hours": wait,
    }


def receipt(sk, entry_sk, batch_sk, feed_sk, reason=None):
    return {
        "batch_txn_dtl_sk": sk,
        "batch_config_dtl_sk": entry_sk,
        "batch_txn_sk": batch_sk,
        "batch_config_sk": feed_sk,
        "batch_txn_dtl_sts_sk": 100021,
        "batch_txn_dtl_excp_rsn_sk": reason,
    }


FEEDS = [feed(i) for i in (1, 2, 3, 4, 7, 8, 9, 10, 11, 12, 14, 15, 16)] + [
    feed(5, active=False),
    feed(13, flag="N"),
]
MANIFEST = [
    entry(11, 1, "a"), entry(12, 1, "b"), entry(13, 1, "c"),
    entry(21, 2, "a"),
    entry(31, 3, "a"),
    entry(41, 4, "a"), entry(42, 4, "b"),
    entry(51, 5, "a"),
    entry(61, 6, "a"),
    entry(999999, 8, "a"),
    entry(141, 14, "a"),
]
BATCHES = [
    batch(101, 1, OPEN, NEW),
    batch(201, 2, OPEN, OLD),
    batch(301, 3, OPEN, NEW),
    batch(401, 4, OPEN, NEW), batch(402, 4, OPEN, NEW),
    batch(500, 5, DONE, OLD), batch(501, 5, OPEN, OLD),
    batch(601, 6, OPEN, OLD),
    batch(701, 7, OPEN, NEW),
    batch(801, 8, OPEN, NEW),
    batch(901, 9, DONE, datetime(2024, 3, 27)),
    batch(1001, 10, DONE, datetime(2024, 3, 26, 23, 59, 59, 999999)),
    batch(1101, 11, DONE, NEW), batch(1102, 11, DONE, OLD),
    batch(1201, 12, DONE, OLD, wait=None),
    batch(1301, 13, DONE, OLD),
    batch(1501, 15, DONE, OLD), batch(1501, 15, DONE, OLD),
    batch(None, 16, DONE, NEW), batch(1601, 16, DONE, OLD),
]
RECEIPTS = [
    receipt(1, 11, 101, 1), receipt(2, 11, 101, 1), receipt(3, 19, 101, 1),
    receipt(4, 31, 301, 3, reason=100017),
    receipt(5, 41, 401, 4), receipt(6, 42, 402, 4),
    receipt(7, 51, 500, 5),
]


def edge_tables(spark, feeds=FEEDS, manifest=MANIFEST, batches=BATCHES, receipts=RECEIPTS) -> MonitorTables:
    def df(schema, records):
        return spark.createDataFrame(_rows(schema, records), schema)

    return MonitorTables(
        df(schemas.BATCH_CONFIG, feeds),
        df(schemas.BATCH_CONFIG_DTL, manifest),
        df(schemas.BATCH_TXN, batches),
        df(schemas.BATCH_TXN_DTL, receipts),
    )
