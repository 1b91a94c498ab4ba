"""The monitor evaluated at each scheduled tick of the tick table.

With the control tables as they stand, an open-batch alert does not depend on the
run time, and a delayed latest row stays delayed from the first tick later than its
deadline plus the grace period. So instead of re-running the checks per tick, each
alert becomes a point in time (open alerts at the start of time, delayed ones at
their deadline plus the grace) and each tick counts the points before it. The
counts are running totals over the time line (:mod:`feedwatch.operators.running`),
so neither the tick table nor the alerts pass through the driver, however long the
schedule grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, DEFAULT_GRACE_DAYS, MonitorCodes
from feedwatch.operators import completeness as C
from feedwatch.operators import lateness as L
from feedwatch.operators.lateness import LATEST_MONITORED_CTES
from feedwatch.operators.running import TIME, sum_before
from feedwatch.sources.tables import MonitorTables

# A time before any tick: open-batch alerts fire at every tick.
START_OF_TIME = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _tick_times(ticks: DataFrame) -> DataFrame:
    return ticks.select(F.col("tick_ts").alias(TIME)).filter(F.col(TIME).isNotNull()).distinct()


def _delay_threshold(grace_days: int) -> Column:
    return F.col("sla") + F.make_dt_interval(F.lit(int(grace_days)))


def alert_counts_by_tick(
    spark: SparkSession,
    tables: MonitorTables,
    ticks: DataFrame,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
) -> DataFrame:
    """Per distinct tick time: the number of open-batch and delayed-batch alerts a run
    at that time raises; a tick without alerts has zeros.

    A delayed row fires at a tick when its deadline plus the grace is strictly before
    the tick; a NULL deadline never fires.
    """
    open_rows = C.open_batches(tables.batch_txn, codes)
    # One open-batch alert per feed with an open batch and a manifest: counting them
    # needs the manifest only, not the receipts.
    opened = (
        C.open_manifest(tables.batch_config_dtl, open_rows)
        .select(C.FEED)
        .distinct()
        .select(F.expr(START_OF_TIME).alias(TIME), F.lit(1).alias("o"), F.lit(0).alias("d"))
    )
    delayed = L.latest_monitored(tables.batch_config, tables.batch_txn, codes).select(
        _delay_threshold(grace_days).alias(TIME), F.lit(0).alias("o"), F.lit(1).alias("d")
    )
    counts = sum_before(opened.unionByName(delayed), _tick_times(ticks), ["o", "d"])
    return counts.select(
        F.col(TIME).alias("tick_ts"),
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("open_alerts"),
        F.coalesce(F.col("d"), F.lit(0)).cast("bigint").alias("delayed_alerts"),
    )


def delay_alert_changes(
    spark: SparkSession,
    tables: MonitorTables,
    ticks: DataFrame,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
) -> DataFrame:
    """Feeds that became delayed between consecutive ticks (change 'new').

    A feed is delayed at a tick when one of its latest rows is, so it joins the
    delayed set at the first tick after its earliest deadline plus the grace and,
    with the tables unchanged, stays there: no delay clears between ticks. A feed
    already delayed at the first tick gives no row.

    Each tick's position is the number of ticks before it; a feed's first delayed
    tick is the one whose position equals the number of ticks at or before the
    feed's threshold.
    """
    times = _tick_times(ticks)
    ones = times.select(TIME, F.lit(1).alias("n"))
    positions = sum_before(ones, times, ["n"]).select(F.col(TIME).alias("tick_ts"), F.col("n").alias("position"))
    thresholds = (
        L.latest_monitored(tables.batch_config, tables.batch_txn, codes)
        .groupBy(L.FEED)
        .agg(F.min(_delay_threshold(grace_days)).alias(TIME))
        .filter(F.col(TIME).isNotNull())
    )
    first = sum_before(ones, thresholds, ["n"], inclusive=True).filter(F.col("n") >= 1)
    return first.join(positions, first["n"] == positions["position"], "inner").select(
        "tick_ts", L.FEED, F.lit("new").alias("change")
    )


# Reference SQL in the DuckDB dialect: the runs at each tick evaluated one by one,
# with no shortcut, for the tests to compare with the plans above.

_TICK_CTES = (
    LATEST_MONITORED_CTES.rstrip()
    + """,
t AS (SELECT DISTINCT tick_ts FROM monitor_ticks WHERE tick_ts IS NOT NULL),
delayed AS (SELECT t.tick_ts, lm.batch_config_sk FROM t JOIN lm
            ON lm.sla < t.tick_ts - {grace_days} * INTERVAL 1 DAY)
"""
)
ALERT_COUNTS_BY_TICK_SQL = _TICK_CTES + """
SELECT t.tick_ts,
       (SELECT count(DISTINCT m.batch_config_sk) FROM batch_config_dtl m
        WHERE m.batch_config_sk IN (SELECT batch_config_sk FROM batch_txn WHERE batch_txn_sts_sk = {open}))
           AS open_alerts,
       (SELECT count(*) FROM delayed d WHERE d.tick_ts = t.tick_ts) AS delayed_alerts
FROM t
"""
DELAY_ALERT_CHANGES_SQL = _TICK_CTES + """,
ordered AS (SELECT tick_ts, lag(tick_ts) OVER (ORDER BY tick_ts) AS prev_ts FROM t),
sets AS (SELECT DISTINCT tick_ts, batch_config_sk FROM delayed)
SELECT o.tick_ts, s.batch_config_sk, 'new' AS change FROM ordered o JOIN sets s ON s.tick_ts = o.tick_ts
WHERE o.prev_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.tick_ts = o.prev_ts AND p.batch_config_sk = s.batch_config_sk)
UNION ALL
SELECT o.tick_ts, p.batch_config_sk, 'cleared' FROM ordered o JOIN sets p ON p.tick_ts = o.prev_ts
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.tick_ts = o.tick_ts AND s.batch_config_sk = p.batch_config_sk)
"""
