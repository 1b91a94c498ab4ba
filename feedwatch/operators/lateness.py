"""The delay check: monitored feeds whose latest batch is long past its deadline.

A feed's latest batch is the one with the highest batch key (keys are serial, so
the highest was created last), not the newest window; ties and repeated rows all
count, and a NULL key counts as the highest. Its deadline (``sla``) is the window
end plus the batch's own allowed wait in hours. The feed is delayed when that
deadline lies more than ``grace_days`` before the run time.

Per-feed work is done with aggregates rather than a window partitioned by feed:
one very busy feed would otherwise put all of its batches in one task. The
aggregates combine map-side, and rows are matched back on (feed, batch key),
which spreads a busy feed over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, DEFAULT_GRACE_DAYS, MonitorCodes
from feedwatch.session import as_of_literal

FEED = "batch_config_sk"
KEY = "batch_txn_sk"

# Width, in key values, of the key blocks used to rank a feed's batches. A block
# holds at most this many distinct keys, which bounds each window partition.
RANK_BLOCK = 1 << 16

FEED_COLUMNS = (
    "batch_config_sk",
    "batch_config_nm",
    "batch_config_trgt_app",
    "batch_config_trgt_obj_nm",
    "batch_config_trgt_scrpt",
    "batch_config_alert_email_list",
)


def sla_column(end: str = "batch_txn_wndw_end_dt", hours: str = "batch_txn_max_wait_hours") -> Column:
    """Window end plus the allowed wait in hours; NULL when either is NULL.

    Multiplying an hour interval keeps fractional waits exact to the microsecond.
    """
    return F.col(end) + F.expr("INTERVAL '1' HOUR") * F.col(hours)


def sla_deadline(batches: DataFrame) -> DataFrame:
    """Each batch row with its deadline ``sla``."""
    return batches.withColumn("sla", sla_column())


def cutoff(as_of, grace_days: int = DEFAULT_GRACE_DAYS) -> Column:
    """The latest deadline that still counts as on time: ``as_of`` minus the grace."""
    return as_of_literal(as_of) - F.make_dt_interval(F.lit(int(grace_days)))


def overdue_batches(batches: DataFrame, as_of, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Batch rows whose deadline is strictly before the cutoff; NULL deadlines drop out."""
    return sla_deadline(batches).filter(F.col("sla") < cutoff(as_of, grace_days))


def latest_keys(batches: DataFrame) -> DataFrame:
    """One row per feed: ``latest_key``, its highest batch key, or NULL when the feed
    has a row with a NULL key (such rows count as the highest)."""
    return batches.groupBy(FEED).agg(
        F.when(F.max(F.col(KEY).isNull()), F.lit(None).cast("bigint"))
        .otherwise(F.max(KEY))
        .alias("latest_key")
    )


def latest_batch(batches: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Each feed's latest batch rows: all rows carrying the feed's latest key,
    NULL-safe, so repeated and tied rows all survive."""
    keys = latest_keys(batches) if keys is None else keys
    b = batches.alias("b")
    k = keys.alias("k")
    return b.join(
        k,
        (F.col(f"b.{FEED}") == F.col(f"k.{FEED}")) & F.col(f"b.{KEY}").eqNullSafe(F.col("k.latest_key")),
        "inner",
    ).select("b.*")


def rank_batches(batches: DataFrame, block: int = RANK_BLOCK) -> DataFrame:
    """Every batch row with ``batch_rank``: 1 plus the number of the feed's rows that
    come strictly earlier in key order, highest key first and NULL keys before all.

    Equivalent to ``rank()`` over the feed ordered by key descending with NULLs
    first, computed so that no task holds a whole feed: rows are ranked within one key
    block at a time, and each block adds the number of rows in the feed's higher blocks.
    """
    # Feed and block as one value: NULLs match, and ranking and join share one shuffle.
    place = F.struct(F.col(FEED).alias("feed"), F.floor(F.col(KEY) / F.lit(block)).alias("block"))
    rows = batches.withColumn("_place", place)
    higher = Window.partitionBy("_of.feed").orderBy(F.col("_of.block").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(F.col("_place").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    blocks = blocks.select("_of", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"))
    ranked = rows.withColumn("_rank", F.rank().over(Window.partitionBy("_place").orderBy(F.col(KEY).desc())))
    return ranked.join(blocks, F.col("_place") == F.col("_of")).select(
        *batches.columns, (F.col("_rank") + F.col("_higher")).cast("int").alias("batch_rank"))


def monitored_feeds(feeds: DataFrame, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Active feeds whose delay-check flag is exactly the 'on' value (case and blanks
    count)."""
    return feeds.filter(
        (F.col("batch_config_sts_sk") == codes.feed_active)
        & (F.col("batch_config_excp_chk_ind") == codes.check_flag_on)
    )


def latest_monitored(
    feeds: DataFrame, batches: DataFrame, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """Each monitored feed joined to its latest batch rows, with their deadline.

    The feed filter is applied to the small per-feed key table before the batch
    rows are matched, so only monitored feeds' batches are joined.
    """
    monitored = monitored_feeds(feeds, codes).select(*FEED_COLUMNS)
    keys = latest_keys(batches).join(monitored.select(FEED), FEED, "left_semi")
    latest = latest_batch(batches, keys)
    return sla_deadline(latest).join(monitored, FEED, "inner")


def delayed_batches(
    feeds: DataFrame,
    batches: DataFrame,
    as_of,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
) -> DataFrame:
    """Monitored feeds whose latest batch's deadline is before ``as_of`` minus the
    grace period: one row per kept latest row, with the feed's columns.

    The deadline test comes after choosing the latest rows, so an older overdue
    batch of a feed that has loaded since never counts.
    """
    rows = latest_monitored(feeds, batches, codes).filter(F.col("sla") < cutoff(as_of, grace_days))
    return rows.select(*FEED_COLUMNS, "batch_txn_data_extract_dt", "sla")


# Reference SQL for the results above, in the DuckDB dialect over views named
# after the tables; the tests compare it with the Spark plan. Placeholders:
# {active} feed status, {flag} check flag, {as_of} run time literal, {grace_days}.

SLA_DEADLINE_SQL = """
SELECT batch_txn_sk, batch_config_sk, batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR AS sla
FROM batch_txn
"""
OVERDUE_BATCHES_SQL = """
SELECT * FROM (""" + SLA_DEADLINE_SQL + """) WHERE sla < {as_of} - {grace_days} * INTERVAL 1 DAY
"""
RANK_BATCHES_SQL = """
SELECT batch_txn_sk, batch_config_sk,
       CAST(rank() OVER (PARTITION BY batch_config_sk ORDER BY batch_txn_sk DESC NULLS FIRST) AS INTEGER) AS batch_rank
FROM batch_txn
"""
LATEST_BATCH_SQL = """
SELECT batch_txn_sk, batch_config_sk, batch_txn_wndw_end_dt, batch_txn_max_wait_hours, batch_txn_data_extract_dt
FROM (SELECT *, rank() OVER (PARTITION BY batch_config_sk ORDER BY batch_txn_sk DESC NULLS FIRST) AS r
      FROM batch_txn) WHERE r = 1
"""
MONITORED_FEEDS_SQL = """
SELECT batch_config_sk, batch_config_nm, batch_config_trgt_app, batch_config_trgt_obj_nm, batch_config_trgt_scrpt,
       batch_config_alert_email_list
FROM batch_config WHERE batch_config_sts_sk = {active} AND batch_config_excp_chk_ind = '{flag}'
"""
LATEST_MONITORED_CTES = """
WITH latest AS (SELECT *, batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR AS sla
                FROM (SELECT *, rank() OVER (PARTITION BY batch_config_sk ORDER BY batch_txn_sk DESC NULLS FIRST) AS r
                      FROM batch_txn) WHERE r = 1),
lm AS (SELECT bc.batch_config_sk, l.batch_txn_sk, bc.batch_config_nm, bc.batch_config_trgt_app,
              bc.batch_config_trgt_obj_nm, bc.batch_config_trgt_scrpt, bc.batch_config_alert_email_list,
              l.batch_txn_data_extract_dt, l.sla
       FROM latest l JOIN batch_config bc ON l.batch_config_sk = bc.batch_config_sk
       WHERE bc.batch_config_sts_sk = {active} AND bc.batch_config_excp_chk_ind = '{flag}')
"""
LATEST_MONITORED_SQL = LATEST_MONITORED_CTES + """
SELECT batch_config_sk, batch_txn_sk, batch_config_nm, batch_txn_data_extract_dt, sla FROM lm
"""
DELAYED_BATCHES_SQL = LATEST_MONITORED_CTES + """
SELECT batch_config_sk, batch_config_nm, batch_config_trgt_app, batch_config_trgt_obj_nm, batch_config_trgt_scrpt,
       batch_config_alert_email_list, batch_txn_data_extract_dt, sla
FROM lm WHERE sla < {as_of} - {grace_days} * INTERVAL 1 DAY
"""
