"""Health and data-quality reports over the control tables.

These explain why the two checks say what they say: receipts counted twice, files
nobody expects, counters that disagree with receipts, feeds that can never alert,
codes the lookup does not know, and how late files arrive. Each report is a
grouped aggregate with partial (map-side) aggregation; none collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, MonitorCodes
from feedwatch.functions.jsonschema import count_field, parse_document, text_field
from feedwatch.operators import completeness as C
from feedwatch.operators import lateness as L
from feedwatch.session import as_of_literal

FEED = "batch_config_sk"
BATCH = "batch_txn_sk"
ENTRY = "batch_config_dtl_sk"
RECEIPT = "batch_txn_dtl_sk"

# Code columns of the control tables, by table; their values are lookup keys.
CODE_COLUMNS = (
    ("batch_config", "batch_config_sts_sk"),
    ("batch_config", "batch_config_load_prcss_nm_sk"),
    ("batch_config_dtl", "batch_config_dtl_src_file_typ_sk"),
    ("batch_txn", "batch_txn_sts_sk"),
    ("batch_txn", "batch_txn_excp_rsn_sk"),
    ("batch_txn", "batch_txn_trgr_sts_cd_sk"),
    ("batch_txn_dtl", "batch_txn_dtl_sts_sk"),
    ("batch_txn_dtl", "batch_txn_dtl_excp_rsn_sk"),
)


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """(batch, manifest key) pairs received more than once: ``receipt_rows`` and
    ``distinct_receipts`` (1 means one receipt replayed, more means sent again)."""
    return (
        receipts.filter(F.col(ENTRY).isNotNull())
        .groupBy(BATCH, ENTRY)
        .agg(
            F.min(FEED).alias(FEED),
            F.count(F.lit(1)).alias("receipt_rows"),
            F.countDistinct(RECEIPT).alias("distinct_receipts"),
        )
        .filter(F.col("receipt_rows") > 1)
        .select(BATCH, ENTRY, FEED, "receipt_rows", "distinct_receipts")
    )


def receipt_checksum_conflicts(receipts: DataFrame) -> DataFrame:
    """(batch, manifest key) pairs received more than once, with the payload checksums
    of the copies: ``checksums``, the number of distinct ``checksum_md5`` texts among
    them, ``unreadable``, copies without one (missing key, other type, broken
    payload), and ``conflicting``, true when the copies carry different checksums:
    the file was corrected and sent again rather than replayed.

    Distinct counts are planned as two aggregation levels, so one busy pair is
    combined map-side like any other.
    """
    copies = receipts.filter(F.col(ENTRY).isNotNull()).select(
        BATCH, ENTRY, FEED, RECEIPT,
        text_field(parse_document(F.col("batch_txn_json_dtl")), "checksum_md5").alias("_checksum"),
    )
    return (
        copies.groupBy(BATCH, ENTRY)
        .agg(
            F.min(FEED).alias(FEED),
            F.count(F.lit(1)).alias("receipt_rows"),
            F.countDistinct(RECEIPT).alias("distinct_receipts"),
            F.countDistinct("_checksum").alias("checksums"),
            F.count_if(F.col("_checksum").isNull()).alias("unreadable"),
        )
        .filter(F.col("receipt_rows") > 1)
        .select(
            BATCH, ENTRY, FEED, "receipt_rows", "distinct_receipts", "checksums", "unreadable",
            (F.col("checksums") > 1).alias("conflicting"),
        )
    )


def unexpected_receipts(receipts: DataFrame, manifest: DataFrame, *columns: str) -> DataFrame:
    """Distinct receipts whose file no manifest entry of their feed expects, with further
    ``columns`` of theirs if wanted."""
    expected = manifest.filter(F.col(ENTRY).isNotNull()).select(FEED, ENTRY).distinct()
    return (
        receipts.join(expected, [FEED, ENTRY], "left_anti")
        .select(RECEIPT, BATCH, FEED, ENTRY, *columns)
        .dropDuplicates([RECEIPT])
    )


def file_count_mismatch(batches: DataFrame, receipts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Batches whose stored received-file counter is NULL or differs from the number
    of distinct expected files their receipts cover."""
    stored = (
        batches.filter(F.col(BATCH).isNotNull())
        .groupBy(BATCH)
        .agg(F.min(FEED).alias(FEED), F.max("batch_txn_recv_file_cnt").alias("stored_count"))
    )
    expected = manifest.filter(F.col(ENTRY).isNotNull()).select(FEED, ENTRY).distinct()
    covered = (
        receipts.filter(F.col(ENTRY).isNotNull())
        .join(expected, [FEED, ENTRY], "left_semi")
        .select(BATCH, ENTRY)
        .distinct()
        .groupBy(BATCH)
        .agg(F.count(F.lit(1)).alias("received_count"))
    )
    return (
        stored.join(covered, BATCH, "left")
        .withColumn("received_count", F.coalesce(F.col("received_count"), F.lit(0)).cast("bigint"))
        .filter(F.col("stored_count").isNull() | (F.col("stored_count") != F.col("received_count")))
        .select(BATCH, FEED, "stored_count", "received_count")
    )


def feeds_without_manifest(
    feeds: DataFrame, manifest: DataFrame, batches: DataFrame, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """Configured feeds with no expected file, and whether they have an open batch."""
    open_feeds = C.open_batches(batches, codes).select(FEED).distinct().withColumn("has_open_batch", F.lit(True))
    return (
        feeds.select(FEED, "batch_config_nm")
        .join(manifest.select(FEED), FEED, "left_anti")
        .join(open_feeds, FEED, "left")
        .withColumn("has_open_batch", F.coalesce(F.col("has_open_batch"), F.lit(False)))
    )


def orphan_batches(batches: DataFrame, feeds: DataFrame, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Feeds that have batch rows but no configuration row: row and open-row counts.

    Counts are aggregated per feed first, so the anti join sees one row per feed.
    """
    per_feed = batches.groupBy(FEED).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("batch_txn_sts_sk") == codes.batch_open).alias("open_rows"),
    )
    return per_feed.join(feeds.select(FEED), FEED, "left_anti")


def never_loaded_feeds(feeds: DataFrame, batches: DataFrame, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Monitored feeds that have never had a batch row."""
    loaded = batches.select(FEED).distinct()
    return L.monitored_feeds(feeds, codes).select(FEED, "batch_config_nm").join(loaded, FEED, "left_anti")


def unknown_codes(tables: dict[str, DataFrame], lookup_values: DataFrame) -> DataFrame:
    """Non-NULL code values that match no lookup value, per table and column, with the
    number of rows carrying each.

    Each table is scanned once: its code columns become (column, code) pairs that
    are counted per distinct code map-side, and the handful of distinct codes of all
    tables is matched against the lookup in one anti join.
    """
    known = lookup_values.select(F.col("look_up_typ_val_sk").alias("code")).distinct()
    columns_of: dict[str, list[str]] = {}
    for table, column in CODE_COLUMNS:
        columns_of.setdefault(table, []).append(column)
    parts = []
    for table, columns in columns_of.items():
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code")) for c in columns])
        )
        parts.append(
            tables[table]
            .select(pairs.alias("p"))
            .select(F.lit(table).alias("table_name"), "p.column_name", "p.code")
            .filter(F.col("code").isNotNull())
            .groupBy("table_name", "column_name", "code")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts.join(known, "code", "left_anti").select("table_name", "column_name", "code", "row_count")


def duplicate_manifest_entries(manifest: DataFrame) -> DataFrame:
    """File names a feed's manifest lists more than once (exact comparison; NULL names
    are not grouped), with the number of entries and of distinct keys."""
    name = "batch_config_dtl_src_file_nm"
    return (
        manifest.filter(F.col(name).isNotNull())
        .groupBy(FEED, name)
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct(ENTRY).alias("key_count"))
        .filter(F.col("entries") > 1)
    )


def stale_open_batches(batches: DataFrame, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Open batches that are no longer their feed's newest: window end and the number
    of newer batch keys of the feed.

    ``newer_batches`` counts distinct keys above each open key; it is computed from the
    per-feed distinct keys with the same block scheme as batch ranking, so a busy
    feed is not one task.
    """
    keyed = batches.filter(F.col(BATCH).isNotNull())
    per_key = keyed.groupBy(FEED, BATCH).agg(
        F.max("batch_txn_wndw_end_dt").alias("wndw_end"),
        F.max((F.col("batch_txn_sts_sk") == codes.batch_open).cast("int")).alias("is_open"),
    )
    ranked = L.rank_batches(per_key.select(FEED, BATCH, "wndw_end", "is_open"))
    return (
        ranked.filter((F.col("is_open") == 1) & (F.col("batch_rank") > 1))
        .select(FEED, BATCH, "wndw_end", (F.col("batch_rank") - 1).cast("bigint").alias("newer_batches"))
    )


def batch_status_counts(batches: DataFrame, lookup_values: DataFrame) -> DataFrame:
    """Batch rows and distinct batch keys per status code, with the code's name."""
    names = lookup_values.select(
        F.col("look_up_typ_val_sk").alias("batch_txn_sts_sk"), F.col("look_up_typ_val").alias("status_name")
    )
    counts = batches.groupBy("batch_txn_sts_sk").agg(
        F.count(F.lit(1)).alias("batch_rows"), F.countDistinct(BATCH).alias("distinct_batches")
    )
    return counts.join(names, "batch_txn_sts_sk", "left").select(
        "batch_txn_sts_sk", "status_name", "batch_rows", "distinct_batches"
    )


def hours_between(start: str, end: str):
    """Fractional hours from ``start`` to ``end``, exact to the microsecond. The
    difference of two wall-clock values is taken without any time zone, so a
    daylight-saving change in the session zone does not shift it."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def late_receipts(batches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per feed, receipts that arrived after their batch's deadline (the largest
    deadline among the batch key's rows) and the worst lateness in hours."""
    deadlines = (
        L.sla_deadline(batches.filter(F.col(BATCH).isNotNull()))
        .filter(F.col("sla").isNotNull())
        .groupBy(BATCH)
        .agg(F.max("sla").alias("deadline"))
    )
    late = (
        receipts.select(RECEIPT, BATCH, FEED, "crt_dttm")
        .join(deadlines, BATCH, "inner")
        .filter(F.col("crt_dttm") > F.col("deadline"))
        .withColumn("hours_late", hours_between("deadline", "crt_dttm"))
    )
    return late.groupBy(FEED).agg(
        F.countDistinct(RECEIPT).alias("late_receipts"), F.max("hours_late").alias("max_hours_late")
    )


def wait_hours_percentiles(batches: DataFrame, receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed, how many hours after the window end files arrive: the number of
    receipts and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a busy feed never gathers its values in one place; ``accuracy``
    10000 bounds the rank error to 1/10000 of the group size.
    """
    ends = (
        batches.filter(F.col(BATCH).isNotNull())
        .groupBy(BATCH)
        .agg(F.max("batch_txn_wndw_end_dt").alias("wndw_end"))
    )
    waits = receipts.select(BATCH, FEED, "crt_dttm").join(ends, BATCH, "inner").withColumn(
        "wait_hours", hours_between("wndw_end", "crt_dttm")
    )
    return waits.groupBy(FEED).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("wait_hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("wait_hours", 0.95, accuracy).alias("p95_hours"),
    )


def delay_alert_recipients(delayed: DataFrame) -> DataFrame:
    """Distinct (feed, address) of delayed feeds, from their ';'-separated alert list,
    trimmed and lower-cased; empty pieces are dropped."""
    pieces = delayed.select(
        FEED, F.explode(F.split(F.col("batch_config_alert_email_list"), ";")).alias("piece")
    )
    address = F.lower(F.trim(F.col("piece")))
    return pieces.select(FEED, address.alias("address")).filter(F.col("address") != "").distinct()


def feed_status_report(
    feeds: DataFrame,
    batches: DataFrame,
    summary: DataFrame,
    delayed: DataFrame,
    codes: MonitorCodes = DEFAULT_CODES,
) -> DataFrame:
    """One health line per configured feed: latest batch key, open batches, missing
    files and whether the feed is delayed."""
    per_feed = batches.groupBy(FEED).agg(
        F.max(BATCH).alias("latest_batch_txn_sk"),
        F.countDistinct(F.when(F.col("batch_txn_sts_sk") == codes.batch_open, F.col(BATCH))).alias("open_batches"),
    )
    delayed_feeds = delayed.select(FEED).distinct().withColumn("is_delayed", F.lit(True))
    return (
        feeds.select(FEED)
        .join(per_feed, FEED, "left")
        .join(summary.select(FEED, "missing_count"), FEED, "left")
        .join(delayed_feeds, FEED, "left")
        .select(
            FEED,
            "latest_batch_txn_sk",
            F.coalesce(F.col("open_batches"), F.lit(0)).cast("bigint").alias("open_batches"),
            F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
            F.coalesce(F.col("is_delayed"), F.lit(False)).alias("is_delayed"),
        )
    )


# Reference SQL for the reports above, in the DuckDB dialect over views named
# after the tables; the tests compare it with the Spark plans. Placeholders:
# {open} batch status, {active} feed status, {flag} check flag.

DUPLICATE_RECEIPTS_SQL = """
SELECT batch_txn_sk, batch_config_dtl_sk, min(batch_config_sk) AS batch_config_sk, count(*) AS receipt_rows,
       count(DISTINCT batch_txn_dtl_sk) AS distinct_receipts
FROM batch_txn_dtl WHERE batch_config_dtl_sk IS NOT NULL
GROUP BY batch_txn_sk, batch_config_dtl_sk HAVING count(*) > 1
"""
UNEXPECTED_RECEIPTS_SQL = """
SELECT DISTINCT ON (batch_txn_dtl_sk) batch_txn_dtl_sk, batch_txn_sk, batch_config_sk, batch_config_dtl_sk
FROM batch_txn_dtl r
WHERE NOT EXISTS (SELECT 1 FROM batch_config_dtl m WHERE m.batch_config_sk = r.batch_config_sk
                  AND m.batch_config_dtl_sk = r.batch_config_dtl_sk)
"""
FILE_COUNT_MISMATCH_SQL = """
WITH s AS (SELECT batch_txn_sk, min(batch_config_sk) AS batch_config_sk, max(batch_txn_recv_file_cnt) AS stored_count
           FROM batch_txn WHERE batch_txn_sk IS NOT NULL GROUP BY batch_txn_sk),
c AS (SELECT r.batch_txn_sk, count(DISTINCT r.batch_config_dtl_sk) AS n FROM batch_txn_dtl r
      WHERE EXISTS (SELECT 1 FROM batch_config_dtl m WHERE m.batch_config_sk = r.batch_config_sk
                    AND m.batch_config_dtl_sk = r.batch_config_dtl_sk)
      GROUP BY r.batch_txn_sk)
SELECT s.batch_txn_sk, s.batch_config_sk, s.stored_count, coalesce(c.n, 0) AS received_count
FROM s LEFT JOIN c ON s.batch_txn_sk = c.batch_txn_sk
WHERE s.stored_count IS NULL OR s.stored_count <> coalesce(c.n, 0)
"""
FEEDS_WITHOUT_MANIFEST_SQL = """
SELECT bc.batch_config_sk, bc.batch_config_nm,
       EXISTS (SELECT 1 FROM batch_txn b WHERE b.batch_config_sk = bc.batch_config_sk
               AND b.batch_txn_sts_sk = {open}) AS has_open_batch
FROM batch_config bc
WHERE NOT EXISTS (SELECT 1 FROM batch_config_dtl m WHERE m.batch_config_sk = bc.batch_config_sk)
"""
ORPHAN_BATCHES_SQL = """
SELECT batch_config_sk, count(*) AS batch_rows, count(*) FILTER (WHERE batch_txn_sts_sk = {open}) AS open_rows
FROM batch_txn b
WHERE NOT EXISTS (SELECT 1 FROM batch_config bc WHERE bc.batch_config_sk = b.batch_config_sk)
GROUP BY batch_config_sk
"""
NEVER_LOADED_FEEDS_SQL = """
SELECT batch_config_sk, batch_config_nm FROM batch_config bc
WHERE batch_config_sts_sk = {active} AND batch_config_excp_chk_ind = '{flag}'
AND NOT EXISTS (SELECT 1 FROM batch_txn b WHERE b.batch_config_sk = bc.batch_config_sk)
"""
UNKNOWN_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS INTEGER) AS code,
    count(*) AS row_count FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT look_up_typ_val_sk FROM look_up_typ_val)
    GROUP BY {column}"""
    for table, column in CODE_COLUMNS
)
DUPLICATE_MANIFEST_ENTRIES_SQL = """
SELECT batch_config_sk, batch_config_dtl_src_file_nm, count(*) AS entries,
       count(DISTINCT batch_config_dtl_sk) AS key_count
FROM batch_config_dtl WHERE batch_config_dtl_src_file_nm IS NOT NULL
GROUP BY batch_config_sk, batch_config_dtl_src_file_nm HAVING count(*) > 1
"""
STALE_OPEN_BATCHES_SQL = """
WITH k AS (SELECT batch_config_sk, batch_txn_sk, max(batch_txn_wndw_end_dt) AS wndw_end,
                  bool_or(batch_txn_sts_sk = {open}) AS is_open
           FROM batch_txn WHERE batch_txn_sk IS NOT NULL GROUP BY batch_config_sk, batch_txn_sk)
SELECT a.batch_config_sk, a.batch_txn_sk, a.wndw_end,
       (SELECT count(*) FROM k b WHERE b.batch_config_sk = a.batch_config_sk AND b.batch_txn_sk > a.batch_txn_sk)
           AS newer_batches
FROM k a WHERE a.is_open AND a.batch_txn_sk < (SELECT max(batch_txn_sk) FROM k c
                                               WHERE c.batch_config_sk = a.batch_config_sk)
"""
BATCH_STATUS_COUNTS_SQL = """
SELECT b.batch_txn_sts_sk, (SELECT max(v.look_up_typ_val) FROM look_up_typ_val v
                            WHERE v.look_up_typ_val_sk = b.batch_txn_sts_sk) AS status_name,
       count(*) AS batch_rows, count(DISTINCT batch_txn_sk) AS distinct_batches
FROM batch_txn b GROUP BY b.batch_txn_sts_sk
"""
LATE_RECEIPTS_SQL = """
WITH d AS (SELECT batch_txn_sk, max(batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR) AS deadline
           FROM batch_txn WHERE batch_txn_sk IS NOT NULL GROUP BY batch_txn_sk HAVING deadline IS NOT NULL)
SELECT r.batch_config_sk, count(DISTINCT r.batch_txn_dtl_sk) AS late_receipts,
       max(epoch_us(r.crt_dttm) - epoch_us(d.deadline)) / 3600000000.0 AS max_hours_late
FROM batch_txn_dtl r JOIN d ON r.batch_txn_sk = d.batch_txn_sk
WHERE r.crt_dttm > d.deadline GROUP BY r.batch_config_sk
"""

# The next two build on the delay check's reference SQL.
DELAY_ALERT_RECIPIENTS_SQL = L.LATEST_MONITORED_CTES + """
SELECT DISTINCT batch_config_sk, lower(trim(piece)) AS address
FROM (SELECT batch_config_sk, unnest(string_split(batch_config_alert_email_list, ';')) AS piece
      FROM lm WHERE sla < {as_of} - {grace_days} * INTERVAL 1 DAY)
WHERE lower(trim(piece)) <> ''
"""
FEED_STATUS_REPORT_SQL = C.OPEN_CHECK_CTES.rstrip() + ", " + L.LATEST_MONITORED_CTES.strip()[len("WITH "):] + """
SELECT bc.batch_config_sk,
       (SELECT max(b.batch_txn_sk) FROM batch_txn b WHERE b.batch_config_sk = bc.batch_config_sk)
           AS latest_batch_txn_sk,
       (SELECT count(DISTINCT b.batch_txn_sk) FROM batch_txn b WHERE b.batch_config_sk = bc.batch_config_sk
        AND b.batch_txn_sts_sk = {open}) AS open_batches,
       coalesce((SELECT s.missing_count FROM summary s WHERE s.batch_config_sk = bc.batch_config_sk), 0)
           AS missing_count,
       EXISTS (SELECT 1 FROM lm WHERE lm.batch_config_sk = bc.batch_config_sk
               AND lm.sla < {as_of} - {grace_days} * INTERVAL 1 DAY) AS is_delayed
FROM batch_config bc
"""


def open_batch_age(
    manifest: DataFrame, receipts: DataFrame, batches: DataFrame, as_of, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """Per open batch: how many hours have passed since its window ended at the run
    time, and how many of its feed's expected files this batch itself still lacks,
    to rank the oldest gaps first.

    The missing count reconciles each open batch alone, so a file that only another
    open batch delivered still counts as missing here. It is the feed's manifest
    rows minus those matched by the batch's distinct received manifest keys, so no
    (batch, manifest entry) pairs are formed: a feed with many open batches and a
    long manifest costs its receipts and manifest, not their product.
    """
    open_keys = (
        C.open_batches(batches, codes)
        .filter(F.col(BATCH).isNotNull())
        .groupBy(FEED, BATCH)
        .agg(F.max("batch_txn_wndw_end_dt").alias("wndw_end"))
    )
    per_entry = manifest.filter(F.col(FEED).isNotNull()).groupBy(FEED, ENTRY).agg(F.count(F.lit(1)).alias("rows"))
    per_feed = per_entry.groupBy(FEED).agg(F.sum("rows").alias("expected"))
    matched = (
        receipts.filter(F.col(ENTRY).isNotNull())
        .join(open_keys.select(BATCH, FEED), [BATCH, FEED], "left_semi")
        .select(BATCH, FEED, ENTRY)
        .distinct()
        .join(per_entry.filter(F.col(ENTRY).isNotNull()), [FEED, ENTRY], "inner")
        .groupBy(BATCH, FEED)
        .agg(F.sum("rows").alias("matched"))
    )
    missing = (
        open_keys.select(BATCH, FEED)
        .join(per_feed, FEED, "inner")
        .join(matched, [BATCH, FEED], "left")
        .groupBy(BATCH)
        .agg(F.sum(F.col("expected") - F.coalesce(F.col("matched"), F.lit(0))).alias("missing_files"))
    )
    return (
        open_keys.join(missing, BATCH, "left")
        .select(
            FEED,
            BATCH,
            "wndw_end",
            hours_between("wndw_end", as_of_literal(as_of)).alias("hours_open"),
            F.coalesce(F.col("missing_files"), F.lit(0)).cast("bigint").alias("missing_files"),
        )
    )


def receipt_lateness_by_week(batches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per feed and week of arrival (weeks start on Monday): receipts whose batch has a
    deadline, how many of them arrived after it, and the late share, to spot feeds
    drifting towards delay."""
    deadlines = (
        L.sla_deadline(batches.filter(F.col(BATCH).isNotNull()))
        .filter(F.col("sla").isNotNull())
        .groupBy(BATCH)
        .agg(F.max("sla").alias("deadline"))
    )
    rows = receipts.select(BATCH, FEED, "crt_dttm").join(deadlines, BATCH, "inner")
    return (
        rows.groupBy(FEED, F.trunc(F.to_date("crt_dttm"), "week").cast("timestamp_ntz").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_if(F.col("crt_dttm") > F.col("deadline")).alias("late_receipts"),
        )
        .withColumn("late_share", F.col("late_receipts") / F.col("receipts"))
    )


def receipt_payload_checks(
    receipts: DataFrame, ratio: float = 0.5, accuracy: int = 10000
) -> DataFrame:
    """Every receipt with its payload's record count and file size beside the
    typical values of the same expected file, flagging loads that look truncated.

    A value is usable when the payload is one JSON document whose ``record_count``
    (``file_size_bytes``) is a non-negative integer. The typical value of a file is
    the approximate median of the usable values over all receipts of its (feed,
    manifest key), this one included; ``record_peers`` and ``size_peers`` count
    them. ``short_records`` (``short_size``) is true when the value is below
    ``ratio`` times the typical one, false when it is not, and NULL when the value
    is unusable or the receipt has no manifest key. ``truncated`` is true when either flag is.

    The medians come from mergeable sketches aggregated map-side per file, so a
    file receiving a large share of all receipts never gathers its values in one
    task; receipts then meet their file's single statistics row in a join whose
    receipts side adaptive execution can split.
    """
    values = receipts.select(
        RECEIPT, BATCH, FEED, ENTRY, parse_document(F.col("batch_txn_json_dtl")).alias("_doc")
    ).select(
        RECEIPT,
        BATCH,
        FEED,
        ENTRY,
        count_field(F.col("_doc"), "record_count").alias("record_count"),
        count_field(F.col("_doc"), "file_size_bytes").alias("file_size_bytes"),
    )
    typical = (
        values.filter(F.col(ENTRY).isNotNull())
        .groupBy(FEED, ENTRY)
        .agg(
            F.percentile_approx("record_count", 0.5, accuracy).alias("typical_record_count"),
            F.count("record_count").alias("record_peers"),
            F.percentile_approx("file_size_bytes", 0.5, accuracy).alias("typical_file_size_bytes"),
            F.count("file_size_bytes").alias("size_peers"),
        )
    )

    def short(value: str, typical_value: str):
        return F.when(F.col(value).isNotNull(), F.col(value) < F.lit(ratio) * F.col(typical_value))

    rows = values.join(typical, [FEED, ENTRY], "left").select(
        RECEIPT,
        BATCH,
        FEED,
        ENTRY,
        "record_count",
        "typical_record_count",
        F.coalesce(F.col("record_peers"), F.lit(0)).alias("record_peers"),
        "file_size_bytes",
        "typical_file_size_bytes",
        F.coalesce(F.col("size_peers"), F.lit(0)).alias("size_peers"),
        short("record_count", "typical_record_count").alias("short_records"),
        short("file_size_bytes", "typical_file_size_bytes").alias("short_size"),
    )
    return rows.withColumn(
        "truncated", F.coalesce(F.col("short_records"), F.lit(False)) | F.coalesce(F.col("short_size"), F.lit(False))
    )


OPEN_BATCH_AGE_SQL = """
WITH ok AS (SELECT batch_config_sk, batch_txn_sk, max(batch_txn_wndw_end_dt) AS wndw_end FROM batch_txn
            WHERE batch_txn_sts_sk = {open} AND batch_txn_sk IS NOT NULL GROUP BY batch_config_sk, batch_txn_sk),
pairs AS (SELECT DISTINCT batch_txn_sk, batch_config_sk FROM ok)
SELECT ok.batch_config_sk, ok.batch_txn_sk, ok.wndw_end,
       (epoch_us({as_of}) - epoch_us(ok.wndw_end)) / 3600000000.0 AS hours_open,
       (SELECT count(*) FROM pairs p JOIN batch_config_dtl m ON m.batch_config_sk = p.batch_config_sk
        WHERE p.batch_txn_sk = ok.batch_txn_sk
          AND NOT EXISTS (SELECT 1 FROM batch_txn_dtl d WHERE d.batch_txn_sk = p.batch_txn_sk
                          AND d.batch_config_sk = p.batch_config_sk
                          AND d.batch_config_dtl_sk = m.batch_config_dtl_sk)) AS missing_files
FROM ok
"""
RECEIPT_LATENESS_BY_WEEK_SQL = """
WITH d AS (SELECT batch_txn_sk, max(batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR) AS deadline
           FROM batch_txn WHERE batch_txn_sk IS NOT NULL GROUP BY batch_txn_sk HAVING deadline IS NOT NULL)
SELECT r.batch_config_sk, CAST(date_trunc('week', r.crt_dttm) AS TIMESTAMP) AS week_start, count(*) AS receipts,
       count(*) FILTER (WHERE r.crt_dttm > d.deadline) AS late_receipts,
       count(*) FILTER (WHERE r.crt_dttm > d.deadline) / count(*) AS late_share
FROM batch_txn_dtl r JOIN d ON r.batch_txn_sk = d.batch_txn_sk
GROUP BY r.batch_config_sk, week_start
"""
