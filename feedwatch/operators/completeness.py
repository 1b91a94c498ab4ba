"""The open-batch check: which expected files of feeds with an open batch are missing.

A feed is *open* when one of its batch rows has the open status. Its manifest
entries are reconciled against the receipts of *all* open batches, pooled per
feed, on (feed key, manifest key). A receipt's status and reason do not matter, a
NULL manifest key never matches, and a receipt that matches no manifest entry
plays no part.

Scale notes. Receipts are the largest table, so they are cut to open batches
(a semi join) before anything else. Outer joins are written as an inner join
plus an anti join against distinct keys: the inner join lets adaptive execution
split a skewed key on either side, the anti side has one row per key, and no
NULL-padded rows are shuffled into one partition by a NULL join key. The alert
path aggregates receipts per manifest entry before joining, so a feed's alert is
bounded by its manifest, not by how many files it received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, MonitorCodes
from feedwatch.operators.joins import left_join
from feedwatch.session import as_of_literal

FEED = "batch_config_sk"
ENTRY = "batch_config_dtl_sk"
NAME = "batch_config_dtl_src_file_nm"
BATCH = "batch_txn_sk"
RECEIPT = "batch_txn_dtl_sk"

FEED_DETAIL = ("batch_config_nm", "batch_config_trgt_app", "batch_config_trgt_obj_nm", "batch_config_trgt_scrpt")
BATCH_DETAIL = (
    "batch_txn_sts_sk",
    "batch_txn_data_extract_dt",
    "batch_txn_wndw_bgn_dt",
    "batch_txn_wndw_end_dt",
    "batch_txn_expct_file_cnt",
    "batch_txn_recv_file_cnt",
)

STATUS_COLUMNS = (
    "batch_txn_sk",
    "batch_config_sk",
    "batch_txn_sts_sk",
    "batch_txn_data_extract_dt",
    "batch_txn_wndw_bgn_dt",
    "batch_txn_wndw_end_dt",
    "batch_txn_expct_file_cnt",
    "batch_txn_recv_file_cnt",
    "batch_config_dtl_sk",
    "batch_config_dtl_src_file_nm",
    "batch_config_nm",
    "batch_config_trgt_app",
    "batch_config_trgt_obj_nm",
    "batch_config_trgt_scrpt",
    "file_rcvd",
)


def open_batches(batches: DataFrame, codes: MonitorCodes = DEFAULT_CODES, as_of=None) -> DataFrame:
    """Batch rows with the open status, of any age.

    With ``as_of``, only batches whose window ended strictly before it count as
    open, the narrower reading of "open and overdue for files".
    """
    cond = F.col("batch_txn_sts_sk") == codes.batch_open
    if as_of is not None:
        cond = cond & (F.col("batch_txn_wndw_end_dt") < as_of_literal(as_of))
    return batches.filter(cond)


def open_receipts(receipts: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Receipts whose batch key is the key of an open batch row; several open rows
    with one key do not multiply a receipt."""
    return receipts.join(open_rows.select(BATCH), BATCH, "left_semi")


def open_manifest(manifest: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Manifest entries of feeds with at least one open batch."""
    return manifest.join(open_rows.select(FEED), FEED, "left_semi")


def received_entries(receipts: DataFrame) -> DataFrame:
    """Distinct (feed, manifest key) pairs that some receipt carries."""
    return receipts.filter(F.col(ENTRY).isNotNull()).select(FEED, ENTRY).distinct()


def reconcile_manifest(manifest: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each manifest entry with every receipt that matches it on (feed, manifest key),
    or one row with NULL receipt columns when none does. ``matched`` flags the
    first kind.

    ``manifest`` and ``receipts`` are normally the open manifest and the open
    receipts. Matched and unmatched entries are found by an inner join and an anti
    join against the distinct received keys rather than one left join: adaptive
    execution can split a skewed receipts side (one entry receiving a large share
    of all receipts) only in the inner join, at the cost of a second receipts scan.
    """
    m = manifest.select(FEED, ENTRY, NAME)
    r = receipts.select(FEED, ENTRY, RECEIPT, BATCH)
    matched = m.join(r, [FEED, ENTRY], "inner").withColumn("matched", F.lit(True))
    unmatched = (
        m.join(received_entries(r), [FEED, ENTRY], "left_anti")
        .withColumn(RECEIPT, F.lit(None).cast("bigint"))
        .withColumn(BATCH, F.lit(None).cast("bigint"))
        .withColumn("matched", F.lit(False))
    )
    return matched.unionByName(unmatched)


def file_received(reconciled: DataFrame) -> DataFrame:
    """Reconciled rows with ``file_rcvd``: true exactly when a receipt matched."""
    return reconciled.withColumn("file_rcvd", F.col("matched"))


def attach_batch(reconciled: DataFrame, batches: DataFrame, open_rows: DataFrame | None = None) -> DataFrame:
    """Each reconciled row with the batch rows of its receipt's batch key (a repeated
    batch row repeats it). Rows without a receipt, or whose key has no batch row,
    keep NULL batch columns. The batch is reached through the receipt only.

    When the receipts are those of ``open_rows``, passing ``open_rows`` cuts the
    batch table to rows of open keys before the join, so only that slice is
    shuffled or broadcast rather than the whole table.
    """
    if open_rows is not None:
        batches = batches.join(open_rows.select(BATCH), BATCH, "left_semi")
    b = batches.select(F.col(BATCH).alias("_batch_key"), *BATCH_DETAIL)
    hit = reconciled.filter(F.col("matched"))
    miss = reconciled.filter(~F.col("matched"))
    joined = hit.join(b, hit[BATCH] == b["_batch_key"], "left")
    padded = miss.select("*", F.lit(None).cast("bigint").alias("_batch_key"), *[
        F.lit(None).cast(batches.schema[c].dataType).alias(c) for c in BATCH_DETAIL
    ])
    out = joined.unionByName(padded)
    return out.withColumn("batch_txn_sk_joined", F.col("_batch_key")).drop("_batch_key")


def attach_feed(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows with the feed's name and targets; NULL when the feed has no config row.
    Feed status and check flag are ignored."""
    return rows.join(feeds.select(FEED, *FEED_DETAIL), FEED, "left")


def open_batch_status(
    manifest: DataFrame,
    receipts: DataFrame,
    batches: DataFrame,
    feeds: DataFrame,
    codes: MonitorCodes = DEFAULT_CODES,
    open_rows: DataFrame | None = None,
) -> DataFrame:
    """Arrival status of every expected file of every feed with an open batch: one row
    per matching receipt of any open batch times each batch row of that receipt's
    batch, or one row with NULL receipt and batch columns when nothing matched.

    ``batch_txn_sk`` is the joined batch row's key, NULL without one.
    """
    open_rows = open_batches(batches, codes) if open_rows is None else open_rows
    recon = reconcile_manifest(open_manifest(manifest, open_rows), open_receipts(receipts, open_rows))
    rows = attach_feed(attach_batch(recon, batches, open_rows), feeds)
    return rows.select(
        F.col("batch_txn_sk_joined").alias("batch_txn_sk"),
        FEED,
        *BATCH_DETAIL,
        ENTRY,
        NAME,
        *FEED_DETAIL,
        F.col("matched").alias("file_rcvd"),
    )


def missing_files(manifest: DataFrame, receipts: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Manifest entries of open feeds that no receipt of any open batch matches.

    A NULL manifest key never matches, so such an entry is always missing; a file
    listed under two keys can be missing twice.
    """
    entries = open_manifest(manifest, open_rows).select(FEED, ENTRY, NAME)
    got = received_entries(open_receipts(receipts, open_rows))
    return entries.join(got, [FEED, ENTRY], "left_anti")


def entry_receipts(receipts: DataFrame) -> DataFrame:
    """Per (feed, manifest key) carried by a receipt: ``newest_batch``, the highest
    batch key among those receipts. Partial aggregation combines a busy entry's
    receipts before the shuffle."""
    return (
        receipts.filter(F.col(ENTRY).isNotNull())
        .groupBy(FEED, ENTRY)
        .agg(F.max(BATCH).alias("newest_batch"), F.lit(True).alias("received"))
    )


def entry_status(manifest: DataFrame, receipts: DataFrame, open_rows: DataFrame) -> DataFrame:
    """One row per manifest entry of an open feed with ``received`` and the newest
    batch key that delivered it, without expanding the entry by its receipts."""
    entries = open_manifest(manifest, open_rows).select(FEED, ENTRY, NAME)
    got = entry_receipts(open_receipts(receipts, open_rows))
    return entries.join(got, [FEED, ENTRY], "left").withColumn(
        "received", F.coalesce(F.col("received"), F.lit(False))
    )


def missing_entries(missing: Column) -> tuple[Column, Column]:
    """Aggregates over manifest entries: ``missing_count`` and ``missing_files``, the number
    and the names of those that are ``missing``, ordered by manifest key, then name."""
    names = F.sort_array(F.collect_list(F.when(missing, F.struct(F.col(ENTRY).alias("k"), F.col(NAME).alias("n")))))
    return F.count_if(missing).alias("missing_count"), F.transform(names, lambda s: s["n"]).alias("missing_files")


def missing_summary(manifest: DataFrame, receipts: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Per open feed with a manifest: ``missing_count`` and ``missing_files``, the
    missing entries' names ordered by manifest key (NULL first), then name (NULL
    first). Feeds with nothing missing get 0 and an empty list. ``newest_batch`` is
    the highest batch key among receipts that matched one of the feed's entries.

    Each feed's list is collected from its missing entries only, so its size is
    bounded by the manifest.
    """
    status = entry_status(manifest, receipts, open_rows)
    missing = ~F.col("received")
    return status.groupBy(FEED).agg(
        *missing_entries(missing),
        F.max("newest_batch").alias("newest_batch"),
    )


def header_from_summary(summary: DataFrame, batches: DataFrame, feeds: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Feed header values for :func:`missing_summary` rows: ``extract_dt``, the
    greatest extract time over the batch rows of the feed's newest matched batch key
    (NULL without a match), and the feed's name, workflow and target application.

    A matched receipt belongs to an open batch, so the newest matched key is an open
    key: extract times are taken per open key only and joined to the summary, which
    is computed once.
    """
    extract = (
        batches.join(open_rows.select(BATCH), BATCH, "left_semi")
        .groupBy(BATCH)
        .agg(F.max("batch_txn_data_extract_dt").alias("extract_dt"))
        .withColumnRenamed(BATCH, "newest_batch")
    )
    return (
        left_join(summary, extract, "newest_batch", spread_by=FEED)
        .join(feeds.select(FEED, "batch_config_nm", "batch_config_trgt_scrpt", "batch_config_trgt_app"), FEED, "left")
    )


def feed_header(
    manifest: DataFrame,
    receipts: DataFrame,
    batches: DataFrame,
    feeds: DataFrame,
    open_rows: DataFrame,
) -> DataFrame:
    """Per open feed with a manifest: ``extract_dt`` of its newest matched batch and the
    feed's name, workflow and target application.

    The newest matched batch is the highest batch key among receipts that matched
    one of the feed's open manifest entries; its extract time is the greatest over
    that key's batch rows, NULL when there is no match or no value.
    """
    summary = missing_summary(manifest, receipts, open_rows)
    return header_from_summary(summary, batches, feeds, open_rows).select(
        FEED, "extract_dt", "batch_config_nm", "batch_config_trgt_scrpt", "batch_config_trgt_app"
    )


def group_by_feed(status: DataFrame) -> DataFrame:
    """Status rows nested under their feed, sorted by (manifest key, file name, batch
    key, received) with NULLs first, identical rows repeated.

    The nested list of one feed is one row, so it grows with that feed's matches;
    the alert path uses :func:`missing_summary` instead.
    """
    rows = F.struct(
        F.col(ENTRY).alias("batch_config_dtl_sk"),
        F.col(NAME).alias("batch_config_dtl_src_file_nm"),
        F.col(BATCH).alias("batch_txn_sk"),
        F.col("file_rcvd").alias("file_rcvd"),
    )
    return status.groupBy(FEED).agg(F.sort_array(F.collect_list(rows)).alias("status_rows")).withColumn(
        "row_count", F.size("status_rows").cast("bigint")
    )


def open_batch_status_per_batch(
    manifest: DataFrame, receipts: DataFrame, batches: DataFrame, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """Each open batch reconciled alone against its feed's manifest: one row per
    (open batch key, manifest entry of its feed) with ``receipt_rows``, the receipts
    of that batch for that entry, and ``file_rcvd``.

    Receipt rows are counted per (batch, feed, manifest key) before the join, so the
    join has one row per entry and batch.
    """
    open_keys = (
        open_batches(batches, codes)
        .filter(F.col(BATCH).isNotNull())
        .select(BATCH, FEED)
        .distinct()
    )
    pairs = open_keys.join(manifest.select(FEED, ENTRY, NAME), FEED, "inner")
    counts = (
        receipts.filter(F.col(ENTRY).isNotNull())
        .join(open_keys.select(BATCH), BATCH, "left_semi")
        .groupBy(BATCH, FEED, ENTRY)
        .agg(F.count(F.lit(1)).alias("receipt_rows"))
    )
    return (
        pairs.join(counts, [BATCH, FEED, ENTRY], "left")
        .withColumn("receipt_rows", F.coalesce(F.col("receipt_rows"), F.lit(0)).cast("bigint"))
        .withColumn("file_rcvd", F.col("receipt_rows") > 0)
        .select(BATCH, FEED, ENTRY, NAME, "receipt_rows", "file_rcvd")
    )


# Reference SQL for the results above, written in the DuckDB dialect over views
# named after the tables. Each states the result directly as one SQL query, and the
# tests compare it with the Spark plan. Placeholders: {open} is the open batch
# status code.

OPEN_BATCHES_SQL = """
SELECT batch_txn_sk, batch_config_sk, batch_txn_wndw_end_dt
FROM batch_txn WHERE batch_txn_sts_sk = {open}
"""

OPEN_CHECK_CTES = """
WITH ob AS (SELECT batch_txn_sk, batch_config_sk FROM batch_txn WHERE batch_txn_sts_sk = {open}),
om AS (SELECT batch_config_dtl_sk, batch_config_sk, batch_config_dtl_src_file_nm FROM batch_config_dtl
       WHERE batch_config_sk IN (SELECT batch_config_sk FROM ob)),
orc AS (SELECT batch_txn_dtl_sk, batch_config_dtl_sk, batch_txn_sk, batch_config_sk FROM batch_txn_dtl
        WHERE batch_txn_sk IN (SELECT batch_txn_sk FROM ob)),
recon AS (SELECT m.batch_config_sk, m.batch_config_dtl_sk, m.batch_config_dtl_src_file_nm,
                 r.batch_txn_dtl_sk, r.batch_txn_sk
          FROM om m LEFT JOIN orc r
          ON m.batch_config_sk = r.batch_config_sk AND m.batch_config_dtl_sk = r.batch_config_dtl_sk),
status AS (SELECT bt.batch_txn_sk, m.batch_config_sk, bt.batch_txn_sts_sk, bt.batch_txn_data_extract_dt,
                  bt.batch_txn_wndw_bgn_dt, bt.batch_txn_wndw_end_dt, bt.batch_txn_expct_file_cnt,
                  bt.batch_txn_recv_file_cnt, m.batch_config_dtl_sk, m.batch_config_dtl_src_file_nm,
                  bc.batch_config_nm, bc.batch_config_trgt_app, bc.batch_config_trgt_obj_nm,
                  bc.batch_config_trgt_scrpt, m.batch_txn_dtl_sk IS NOT NULL AS file_rcvd
           FROM recon m
           LEFT JOIN batch_txn bt ON m.batch_txn_sk = bt.batch_txn_sk
           LEFT JOIN batch_config bc ON m.batch_config_sk = bc.batch_config_sk),
summary AS (SELECT batch_config_sk, count(*) FILTER (WHERE NOT file_rcvd) AS missing_count,
                   coalesce(list(batch_config_dtl_src_file_nm ORDER BY batch_config_dtl_sk NULLS FIRST,
                                 batch_config_dtl_src_file_nm NULLS FIRST) FILTER (WHERE NOT file_rcvd),
                            []::VARCHAR[]) AS missing_files
            FROM status GROUP BY batch_config_sk),
newest AS (SELECT batch_config_sk, max(batch_txn_sk) AS k FROM status GROUP BY batch_config_sk),
header AS (SELECT n.batch_config_sk,
                  (SELECT max(s.batch_txn_data_extract_dt) FROM status s
                   WHERE s.batch_config_sk = n.batch_config_sk AND s.batch_txn_sk = n.k) AS extract_dt,
                  bc.batch_config_nm, bc.batch_config_trgt_scrpt, bc.batch_config_trgt_app
           FROM newest n LEFT JOIN batch_config bc ON n.batch_config_sk = bc.batch_config_sk)
"""

OPEN_RECEIPTS_SQL = OPEN_CHECK_CTES + "SELECT * FROM orc"
OPEN_MANIFEST_SQL = OPEN_CHECK_CTES + "SELECT * FROM om"
RECONCILE_MANIFEST_SQL = OPEN_CHECK_CTES + "SELECT * FROM recon"
FILE_RECEIVED_SQL = OPEN_CHECK_CTES + """
SELECT batch_config_sk, batch_config_dtl_sk, batch_txn_dtl_sk, batch_txn_dtl_sk IS NOT NULL AS file_rcvd FROM recon
"""
ATTACH_BATCH_SQL = OPEN_CHECK_CTES + """
SELECT r.batch_config_sk, r.batch_config_dtl_sk, r.batch_txn_dtl_sk, bt.batch_txn_sk, bt.batch_txn_sts_sk,
       bt.batch_txn_data_extract_dt, bt.batch_txn_wndw_end_dt
FROM recon r LEFT JOIN batch_txn bt ON r.batch_txn_sk = bt.batch_txn_sk
"""
ATTACH_FEED_SQL = OPEN_CHECK_CTES + """
SELECT r.batch_config_sk, r.batch_config_dtl_sk, r.batch_txn_dtl_sk, bc.batch_config_nm, bc.batch_config_trgt_app,
       bc.batch_config_trgt_obj_nm, bc.batch_config_trgt_scrpt
FROM recon r LEFT JOIN batch_config bc ON r.batch_config_sk = bc.batch_config_sk
"""
OPEN_BATCH_STATUS_SQL = OPEN_CHECK_CTES + "SELECT * FROM status"
MISSING_FILES_SQL = OPEN_CHECK_CTES + """
SELECT batch_config_sk, batch_config_dtl_sk, batch_config_dtl_src_file_nm FROM om m
WHERE NOT EXISTS (SELECT 1 FROM orc r WHERE r.batch_config_sk = m.batch_config_sk
                  AND r.batch_config_dtl_sk = m.batch_config_dtl_sk)
"""
MISSING_SUMMARY_SQL = OPEN_CHECK_CTES + "SELECT * FROM summary"
FEED_HEADER_SQL = OPEN_CHECK_CTES + "SELECT * FROM header"
GROUP_BY_FEED_SQL = OPEN_CHECK_CTES + """
SELECT batch_config_sk,
       list({'batch_config_dtl_sk': batch_config_dtl_sk, 'batch_config_dtl_src_file_nm': batch_config_dtl_src_file_nm,
             'batch_txn_sk': batch_txn_sk, 'file_rcvd': file_rcvd}
            ORDER BY batch_config_dtl_sk NULLS FIRST, batch_config_dtl_src_file_nm NULLS FIRST,
                     batch_txn_sk NULLS FIRST, file_rcvd NULLS FIRST) AS status_rows,
       count(*) AS row_count
FROM status GROUP BY batch_config_sk
"""
OPEN_BATCH_STATUS_PER_BATCH_SQL = """
WITH ok AS (SELECT DISTINCT batch_txn_sk, batch_config_sk FROM batch_txn
            WHERE batch_txn_sts_sk = {open} AND batch_txn_sk IS NOT NULL)
SELECT *, receipt_rows > 0 AS file_rcvd FROM (
  SELECT ok.batch_txn_sk, ok.batch_config_sk, m.batch_config_dtl_sk, m.batch_config_dtl_src_file_nm,
         (SELECT count(*) FROM batch_txn_dtl d WHERE d.batch_txn_sk = ok.batch_txn_sk
          AND d.batch_config_sk = ok.batch_config_sk AND d.batch_config_dtl_sk = m.batch_config_dtl_sk) AS receipt_rows
  FROM ok JOIN batch_config_dtl m ON m.batch_config_sk = ok.batch_config_sk)
"""
OPEN_PAST_WINDOW_SQL = """
WITH ob AS (SELECT batch_txn_sk, batch_config_sk FROM batch_txn
            WHERE batch_txn_sts_sk = {open} AND batch_txn_wndw_end_dt < {as_of})
SELECT m.batch_config_sk,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM batch_txn_dtl r
           WHERE r.batch_txn_sk IN (SELECT batch_txn_sk FROM ob)
           AND r.batch_config_sk = m.batch_config_sk AND r.batch_config_dtl_sk = m.batch_config_dtl_sk)) AS missing_count
FROM batch_config_dtl m WHERE m.batch_config_sk IN (SELECT batch_config_sk FROM ob)
GROUP BY m.batch_config_sk
"""
