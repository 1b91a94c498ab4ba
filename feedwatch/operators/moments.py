"""Batches as they stood at each of many moments, from the log of their changes.

A change of a batch holds from its commit time until a change with a higher number holds.
Instead of rebuilding the batches for every moment, each change is placed on the range of
moments at which it held. A range is cut into blocks of 1, 2, 4, ... moments, so a change
that held for years is a few rows, and what is asked of a moment is asked of the blocks
around it: one for each size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, DEFAULT_GRACE_DAYS, KIND_DELAYED, KIND_OPEN, MonitorCodes
from feedwatch.operators import completeness as C
from feedwatch.operators import lateness as L
from feedwatch.session import as_of_literal

FEED, BATCH, CHANGE = "batch_config_sk", "batch_txn_sk", "change_sk"
BLOCK_SIZES = 24  # powers of two: enough for 16 million moments


def _blocks(first: Column, end: Column) -> Column:
    """The blocks (``size``, ``number``) that make up the moments from ``first`` to before
    ``end``: of each size, those whose surrounding block of twice the size doesn't fit."""

    def of_size(size: Column) -> Column:
        low = -F.call_function("shiftright", -first, size)
        high = F.call_function("shiftright", end, size)
        block = lambda here, number: F.when((low < high) & here, F.struct(size.alias("size"), number.alias("number")))
        return F.array(block(low % 2 == 1, low), block(high % 2 == 1, high - 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES)), of_size)))


def moment_days(moments: DataFrame, time_column: str) -> DataFrame:
    """The distinct times by day: ``day``, the sorted ``times`` on it and how many come
    ``before`` it. Days without any between the first and the day after the last have rows
    too. Only these rows, one a day, are ordered as a whole."""
    time = F.col(time_column)
    days = moments.filter(time.isNotNull()).groupBy(F.to_date(time).alias("begin")).agg(F.sort_array(F.collect_set(time)).alias("times"))
    order = Window.orderBy("begin")
    ends = F.coalesce(F.lead("begin").over(order), F.date_add("begin", 2))
    before = F.coalesce(F.sum(F.size("times")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = days.withColumns({"before": before, "end": ends}).select("begin", "times", "before", F.explode(F.sequence("begin", F.date_sub("end", 1))).alias("day"))
    own = F.col("day") == F.col("begin")
    return spans.select("day", F.when(own, F.col("times")).otherwise(F.slice("times", 1, 0)).alias("times"),
                        F.when(own, F.col("before")).otherwise(F.col("before") + F.size("times")).alias("before"))


def with_position(rows: DataFrame, days: DataFrame, time_column: str, name: str) -> DataFrame:
    """``rows`` with the number of moments before the time in ``time_column``; NULL times
    come after all."""
    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    day = F.greatest(F.least(F.coalesce(F.to_date(time_column), F.date_add(ends.select("last").scalar(), 1)), ends.select("last").scalar()), ends.select("first").scalar())
    found = rows.withColumn("_day", day).join(days, F.col("_day") == F.col("day"))
    past = lambda moment: F.col(time_column).isNull() | (moment < F.col(time_column))
    return found.select(*rows.columns, (F.col("before") + F.size(F.filter("times", past))).alias(name))


def held_changes(changes: DataFrame) -> DataFrame:
    """The changes that left a batch as it stood for some time: from ``change_ts`` to before
    ``until``, or to this day if that is NULL. Copies and deletions are left out."""
    # A batch has a handful of changes: it opens, completes or fails, and may be reopened.
    later = Window.partitionBy(BATCH).orderBy(F.desc(CHANGE)).rowsBetween(Window.unboundedPreceding, -1)
    held = changes.withColumn("until", F.min("change_ts").over(later))
    return held.filter((F.col("until").isNull() | (F.col("change_ts") < F.col("until"))) & ~F.col("change_op").eqNullSafe("D"))


def latest_at_moments(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Each feed's latest batch (highest key) at each moment at which it had one:
    ``batch_config_sk``, the moment's ``position`` and ``time``, and the ``sla`` that the batch
    then had.

    A batch is as the change with the highest number of those committed by then left it; a
    deleted one is gone. When a change arrived plays no part, and its copies change nothing.
    """
    held = held_changes(L.sla_deadline(changes).select(BATCH, CHANGE, "change_ts", "change_op", FEED, "sla"))
    ranges = with_position(with_position(held, days, "change_ts", "first"), days, "until", "end").filter("first < end")
    placed = ranges.select(FEED, BATCH, "sla", F.explode(_blocks(F.col("first"), F.col("end"))).alias("block"))
    best = placed.groupBy(FEED, "block").agg(F.max(F.struct(BATCH, "sla")).alias("latest"))
    around = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES)), lambda size: F.struct(size.alias("size"), F.call_function("shiftright", F.col("position"), size).alias("number")))
    asked = numbered(days).select("position", "time", F.explode(around).alias("block"))
    return best.join(asked, "block").groupBy(FEED, "position", "time").agg(F.max("latest").alias("latest")).select(FEED, "position", "time", "latest.sla")


def numbered(days: DataFrame) -> DataFrame:
    """Every moment's ``time`` and ``position``, from 0."""
    return days.select("before", F.posexplode("times").alias("place", "time")).select((F.col("before") + F.col("place")).alias("position"), "time")


def delay_history(feeds: DataFrame, changes: DataFrame, ticks: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS,
                  codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """When each monitored feed was delayed, judged at every tick by the batches as they
    stood then: the first and last tick of each delay, the next tick, at which it was over
    (NULL if it lasts), and the deadline missed at the first tick."""
    days = moment_days(ticks, "tick_ts")
    monitored = L.monitored_feeds(feeds, codes).select(FEED)
    latest = latest_at_moments(changes.join(monitored, FEED, "left_semi"), days)
    delayed = latest.filter(F.col("sla") < F.col("time") - F.make_dt_interval(F.lit(int(grace_days))))
    # In a row of ticks, position and rank grow together.
    in_row = F.col("position") - F.row_number().over(Window.partitionBy(FEED).orderBy("position"))
    delays = delayed.withColumn("in_row", in_row).groupBy(FEED, "in_row").agg(
        F.min(F.struct("time", "sla")).alias("first"), F.max(F.struct("time", "position")).alias("last"))
    following = numbered(days).select(F.col("time").alias("cleared_tick_ts"), (F.col("position") - 1).alias("before"))
    return delays.join(following, F.col("last.position") == F.col("before"), "left").select(
        FEED, F.col("first.time").alias("first_tick_ts"), F.col("last.time").alias("last_tick_ts"), "cleared_tick_ts", "first.sla")


def standing_alerts(feeds: DataFrame, manifest: DataFrame, receipts: DataFrame, changes: DataFrame, times: list,
                    grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """The alerts that stood at each of ``times`` (``tick_ts``), by the batches and receipts
    there were then: feed and kind, and for open batches the missing files and their number.

    All times are judged in one plan, which lists them.
    """
    held = held_changes(changes.select(BATCH, CHANGE, "change_ts", "change_op", FEED, "batch_txn_sts_sk"))
    then = F.filter(F.array(*[as_of_literal(time) for time in times]), lambda t: (t >= F.col("change_ts")) & (F.col("until").isNull() | (t < F.col("until"))))
    opened = held.filter(F.col("batch_txn_sts_sk") == codes.batch_open).select(FEED, BATCH, F.explode(then).alias("tick_ts"))
    expected = manifest.select(FEED, C.ENTRY, C.NAME).join(opened.select(FEED, "tick_ts").distinct(), FEED)
    arrived = receipts.select(BATCH, FEED, C.ENTRY, "crt_dttm").join(opened.select(BATCH, "tick_ts"), BATCH).filter("crt_dttm <= tick_ts")
    received = arrived.select("tick_ts", FEED, C.ENTRY).distinct().withColumn("received", F.lit(True))
    status = expected.join(received, ["tick_ts", FEED, C.ENTRY], "left")
    incomplete = status.groupBy("tick_ts", FEED).agg(*C.missing_entries(F.col("received").isNull()))

    ticks = feeds.sparkSession.range(1).select(F.explode(F.array(*[as_of_literal(time) for time in times])).alias("tick_ts"))
    monitored = L.monitored_feeds(feeds, codes).select(FEED)
    latest = latest_at_moments(changes.join(monitored, FEED, "left_semi"), moment_days(ticks, "tick_ts"))
    delayed = latest.filter(F.col("sla") < F.col("time") - F.make_dt_interval(F.lit(int(grace_days)))).select(F.col("time").alias("tick_ts"), FEED)
    return incomplete.withColumn("alert_kind", F.lit(KIND_OPEN)).unionByName(delayed.withColumn("alert_kind", F.lit(KIND_DELAYED)), allowMissingColumns=True)


def alert_changes(standing: DataFrame, ticks: DataFrame) -> DataFrame:
    """What changed at each tick of ``ticks`` since its ``previous_ts`` (NULL: there is none),
    from the :func:`standing_alerts` of both: alerts that are ``new`` or ``cleared``, and
    open-batch alerts whose missing files ``changed``."""
    key = ["tick_ts", "alert_kind", FEED]
    now = standing.join(ticks, "tick_ts").select(*key, "missing_count", "missing_files", F.lit(True).alias("stands"))
    earlier = standing.withColumnRenamed("tick_ts", "previous_ts").join(ticks, "previous_ts").select(*key, F.col("missing_files").alias("files_before"), F.lit(True).alias("stood"))
    change = F.when(F.col("stood").isNull(), "new").when(F.col("stands").isNull(), "cleared").when(~F.col("missing_files").eqNullSafe(F.col("files_before")), "changed")
    return now.join(earlier, key, "full").select(*key, change.alias("change"), "missing_count").filter("change IS NOT NULL")


# The results above in the DuckDB dialect: the batches rebuilt at every tick.
DELAY_HISTORY_SQL = """
WITH t AS (SELECT tick_ts, row_number() OVER (ORDER BY tick_ts) AS n FROM (SELECT DISTINCT tick_ts FROM monitor_ticks WHERE tick_ts IS NOT NULL)),
b AS (SELECT t.tick_ts, t.n, c.* FROM t JOIN batch_txn_log c ON c.change_ts <= t.tick_ts
      QUALIFY row_number() OVER (PARTITION BY t.tick_ts, batch_txn_sk ORDER BY change_sk DESC) = 1),
l AS (SELECT * FROM b WHERE change_op <> 'D'
      QUALIFY row_number() OVER (PARTITION BY tick_ts, batch_config_sk ORDER BY batch_txn_sk DESC) = 1),
d AS (SELECT batch_config_sk, tick_ts, n, batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR AS sla FROM l
      WHERE sla < tick_ts - {grace_days} * INTERVAL 1 DAY AND batch_config_sk IN (
          SELECT batch_config_sk FROM batch_config WHERE batch_config_sts_sk = {active} AND batch_config_excp_chk_ind = '{flag}')),
g AS (SELECT *, n - row_number() OVER (PARTITION BY batch_config_sk ORDER BY n) AS delay FROM d)
SELECT batch_config_sk, min(tick_ts) AS first_tick_ts, max(tick_ts) AS last_tick_ts,
       (SELECT tick_ts FROM t WHERE t.n = max(g.n) + 1) AS cleared_tick_ts, arg_min(sla, n) AS sla
FROM g GROUP BY batch_config_sk, delay
"""
ALERT_CHANGES_SQL = """
WITH t AS (SELECT tick_ts, row_number() OVER (ORDER BY tick_ts) AS n FROM (SELECT DISTINCT tick_ts FROM monitor_ticks WHERE tick_ts IS NOT NULL)),
b AS (SELECT t.n, t.tick_ts, c.* FROM t JOIN batch_txn_log c ON c.change_ts <= t.tick_ts
      QUALIFY row_number() OVER (PARTITION BY t.n, batch_txn_sk ORDER BY change_sk DESC) = 1),
l AS (SELECT * FROM b WHERE change_op <> 'D'),
o AS (SELECT * FROM l WHERE batch_txn_sts_sk = {open}),
r AS (SELECT DISTINCT o.n, d.batch_config_sk, d.batch_config_dtl_sk FROM o JOIN batch_txn_dtl d ON d.batch_txn_sk = o.batch_txn_sk AND d.crt_dttm <= o.tick_ts),
m AS (SELECT f.n, f.batch_config_sk, batch_config_dtl_sk AS k, batch_config_dtl_src_file_nm AS name, r.n IS NULL AS missing
      FROM (SELECT DISTINCT n, batch_config_sk FROM o) f JOIN batch_config_dtl USING (batch_config_sk) LEFT JOIN r USING (n, batch_config_sk, batch_config_dtl_sk)),
a AS (SELECT n, 'open' AS alert_kind, batch_config_sk, count(*) FILTER (missing) AS missing_count,
             coalesce(list(name ORDER BY k NULLS FIRST, name NULLS FIRST) FILTER (missing), []) AS files FROM m GROUP BY 1, 3
      UNION ALL
      SELECT n, 'delayed', batch_config_sk, NULL, NULL FROM (
          SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY n, batch_config_sk ORDER BY batch_txn_sk DESC) = 1)
      WHERE batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR < tick_ts - {grace_days} * INTERVAL 1 DAY AND batch_config_sk IN (
          SELECT batch_config_sk FROM batch_config WHERE batch_config_sts_sk = {active} AND batch_config_excp_chk_ind = '{flag}')),
p AS (SELECT n + 1 AS n, alert_kind, batch_config_sk, files, true AS stood FROM a),
c AS (SELECT n, alert_kind, batch_config_sk, a.missing_count, CASE WHEN stood IS NULL THEN 'new' WHEN a.k IS NULL THEN 'cleared'
             WHEN a.files IS DISTINCT FROM p.files THEN 'changed' END AS change
      FROM (SELECT *, alert_kind AS k FROM a) a FULL JOIN p USING (n, alert_kind, batch_config_sk))
SELECT tick_ts, alert_kind, batch_config_sk, change, missing_count FROM c JOIN t USING (n) WHERE change IS NOT NULL
"""
