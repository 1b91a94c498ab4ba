"""Reports over the whole history of batches, their changes and the exceptions about them.

They look past the latest batch: periods that nothing loaded, deadlines kept and missed,
what another grace period would have meant, and which new batches are likely to be late.
Steps that follow a feed's rows in order run in blocks (see
:func:`feedwatch.operators.running.extremes_before`), so a very busy feed is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.codes import BATCH_COMPLETED, CONTROL_TARGET, DEFAULT_CODES, DEFAULT_GRACE_DAYS, MonitorCodes
from feedwatch.operators import lateness as L
from feedwatch.operators.running import extremes_before
from feedwatch.plans.exceptions import control_events
from feedwatch.session import as_of_literal

FEED, BATCH = "batch_config_sk", "batch_txn_sk"
BEGIN, END = "batch_txn_wndw_bgn_dt", "batch_txn_wndw_end_dt"
DAY_MICROSECONDS = 86_400_000_000

CURRENT_COLUMNS = (BATCH, FEED, "batch_txn_sts_sk", "batch_txn_data_extract_dt", BEGIN, END, "batch_txn_max_wait_hours", "change_sk")


def batch_window_gaps(batches: DataFrame, completed: int = BATCH_COMPLETED) -> DataFrame:
    """Periods between a feed's first and last loaded moment that no completed batch
    covers, and whether a batch with another status tried to (``attempted``).

    A gap ends where a window begins after every earlier window has ended, so the latest
    end so far is all that has to be known of earlier rows.
    """
    done = F.col("batch_txn_sts_sk").eqNullSafe(completed)
    begins = batches.filter(F.col(END) > F.col(BEGIN)).groupBy(FEED, BEGIN).agg(
        F.max(F.when(done, F.col(END))).alias("covered"), F.max(F.when(~done, F.col(END))).alias("tried"))
    rows = extremes_before(begins, FEED, BEGIN, F.to_date(BEGIN), {"covered_before": "covered", "tried_before": "tried"})
    gaps = rows.filter(F.col("covered").isNotNull() & (F.col("covered_before") < F.col(BEGIN)))
    return gaps.select(FEED, F.col("covered_before").alias("gap_bgn"), F.col(BEGIN).alias("gap_end"),
                       F.coalesce(F.col("tried_before") > F.col("covered_before"), F.lit(False)).alias("attempted"))


def delay_incident_report(feeds: DataFrame, batches: DataFrame, events: DataFrame, as_of,
                          grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Every delayed feed with the exceptions reported about it since its last load:
    their number and the latest one. Copies of an event count once."""
    late = F.coalesce(F.col("sla") < L.cutoff(as_of, grace_days), F.lit(False))
    delayed = L.latest_monitored(feeds, batches, codes).groupBy(FEED).agg(
        F.max(END).alias("last_wndw_end"), F.max(late).alias("late")).filter("late").drop("late")
    known = events.filter(F.col("received_ts") <= as_of_literal(as_of))
    found = known.join(delayed, FEED).filter(F.col("event_ts") >= F.col("last_wndw_end"))
    latest = F.max(F.struct("event_ts", "event_sk", "exception_type", "event_message")).alias("latest")
    reported = found.groupBy(FEED).agg(F.countDistinct("event_sk").alias("exceptions"), latest)
    return delayed.join(reported, FEED, "left").select(
        FEED, "last_wndw_end", F.coalesce("exceptions", F.lit(0)).cast("bigint").alias("exceptions"),
        F.col("latest.event_ts").alias("last_event_ts"), F.col("latest.exception_type").alias("last_exception_type"),
        F.col("latest.event_message").alias("last_event_message"))


def grace_period_impact(feeds: DataFrame, batches: DataFrame, as_of, longest: int = 90,
                        codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """For each grace period from 0 to ``longest`` days, the delay alerts it would have
    raised: those a newer batch ended (``cleared``) and those that last (``standing``).

    A batch can be late only while it is its feed's latest: from its creation until a batch
    with a higher key is created. Rows that share a key are one batch.
    """
    monitored = L.monitored_feeds(feeds, codes).select(FEED).distinct()
    one = L.sla_deadline(batches).filter(F.col(BATCH).isNotNull()).join(monitored, FEED, "left_semi").groupBy(FEED, BATCH).agg(
        F.min("crt_dttm").alias("created"), F.max("sla").alias("sla"))
    spans = extremes_before(one, FEED, -F.col(BATCH), -F.floor(F.col(BATCH) / L.RANK_BLOCK), {"replaced": "created"}, smallest=True)
    now = as_of_literal(as_of)
    cleared = F.coalesce(F.col("replaced") < now, F.lit(False))
    late_by = F.timestamp_diff("MICROSECOND", F.col("sla"), F.col("end"))
    # The longest grace period, in whole days, that still raises the alert.
    top = F.least(F.lit(longest), F.floor((late_by - 1) / DAY_MICROSECONDS)).cast("int")
    alerts = spans.select("created", "sla", cleared.alias("cleared"), F.when(cleared, F.col("replaced")).otherwise(now).alias("end"))
    counts = alerts.filter((F.col("created") < F.col("end")) & (F.col("sla") < F.col("end"))).groupBy(top.alias("top")).agg(
        F.count_if("cleared").alias("cleared"), F.count_if(~F.col("cleared")).alias("standing"))
    raised = counts.select(F.explode(F.sequence(F.lit(0), "top")).alias("grace_days"), "cleared", "standing")
    periods = batches.sparkSession.range(longest + 1).select(F.col("id").cast("int").alias("grace_days"), F.lit(0).alias("cleared"), F.lit(0).alias("standing"))
    total = raised.unionByName(periods).groupBy("grace_days").agg(F.sum("cleared").alias("cleared"), F.sum("standing").alias("standing"))
    return total.select("grace_days", (F.col("cleared") + F.col("standing")).alias("alerts"), "cleared", "standing")


def deadline(end: Column, hours: Column) -> Column:
    return end + F.expr("INTERVAL '1' HOUR") * hours


def completed_at(completed: int) -> Column:
    """When a batch was first completed, as an aggregate over its changes."""
    done = (F.col("batch_txn_sts_sk") == completed) & ~F.col("change_op").eqNullSafe("D")
    return F.min(F.when(done, F.col("change_ts")))


def due_batches(changes: DataFrame, as_of, completed: int = BATCH_COMPLETED) -> DataFrame:
    """Feed, deadline (``due``) and first completion (``done``) of each batch that was due
    before ``as_of``, by the changes until then. Deleted batches are left out."""
    last = F.max(F.struct("change_sk", "change_op", FEED, END, "batch_txn_max_wait_hours")).alias("last")
    batches = changes.filter(F.col("change_ts") <= as_of_literal(as_of)).groupBy(BATCH).agg(last, completed_at(completed).alias("done"))
    return batches.filter(~F.col("last.change_op").eqNullSafe("D")).select(
        f"last.{FEED}", "done", deadline(F.col(f"last.{END}"), F.col("last.batch_txn_max_wait_hours")).alias("due")).filter(F.col("due") < as_of_literal(as_of))


def sla_attainment(changes: DataFrame, as_of, completed: int = BATCH_COMPLETED) -> DataFrame:
    """Per feed and month of the deadline, how many batches were completed in time, later
    or not at all. Deleted batches and those not due by ``as_of`` are left out."""
    counts = due_batches(changes, as_of, completed).groupBy(FEED, F.to_date(F.date_trunc("month", "due")).alias("month")).agg(
        F.count("*").alias("batches"), F.count_if(F.col("done") <= F.col("due")).alias("on_time"),
        F.count_if(F.col("done") > F.col("due")).alias("late"), F.count_if(F.col("done").isNull()).alias("unfinished"))
    return counts.withColumn("on_time_share", F.col("on_time") / F.col("batches"))


def completion_curve(changes: DataFrame, as_of, completed: int = BATCH_COMPLETED) -> DataFrame:
    """Per feed, the estimated share of batches completed within so many hours of their
    opening (Kaplan-Meier): one row for each age, in whole hours, at which one completed.

    A batch that is still open, or was deleted first, counts among those ``at_risk`` up to
    its age, so unfinished batches neither count as failures nor make the others look fast.
    """
    now = as_of_literal(as_of)
    last = F.max(F.struct("change_sk", FEED, "change_op", "change_ts")).alias("last")
    batches = changes.filter(F.col("change_ts") <= now).groupBy(BATCH).agg(last, F.min("change_ts").alias("opened"), completed_at(completed).alias("done"))
    end = F.when(F.col("last.change_op").eqNullSafe("D"), F.col("last.change_ts")).otherwise(now)
    hours = lambda until: F.timestamp_diff("MICROSECOND", F.col("opened"), until) / 3_600_000_000
    age = F.when(F.col("done").isNotNull(), F.ceil(hours(F.col("done")))).otherwise(F.floor(hours(end)))
    ages = batches.groupBy(f"last.{FEED}", age.alias("hours")).agg(F.count("*").alias("n"), F.count("done").alias("completed"))
    # From here on a feed has one row for each whole hour at most.
    feed = Window.partitionBy(FEED)
    counts = ages.withColumn("at_risk", F.sum("n").over(feed.orderBy(F.desc("hours")))).filter("completed > 0")
    so_far = feed.orderBy("hours")
    all_done = F.max(F.col("completed") == F.col("at_risk")).over(so_far)
    left = F.exp(F.sum(F.log(1 - F.col("completed") / F.col("at_risk"))).over(so_far))
    return counts.select(FEED, "hours", "at_risk", "completed", F.when(all_done, 1.0).otherwise(1 - left).alias("share_completed"))


def forecast_missed_deadlines(changes: DataFrame, cutoff, weight: float = 20.0, completed: int = BATCH_COMPLETED) -> DataFrame:
    """How likely each batch opened from ``cutoff`` on is to miss its deadline.

    The share of misses is learned from batches due before ``cutoff``: over all of them,
    then among those with the same allowed wait, then among those of the same feed too. Each
    narrower share counts its batches against ``weight`` batches at the wider share, so a
    feed with little history stays near the others.
    """
    start, wait = as_of_literal(cutoff), "batch_txn_max_wait_hours"
    first = F.min(F.struct("change_sk", "change_ts", FEED, END, wait)).alias("first")
    # Completions from the cutoff on are not used: batches due before it are decided by then.
    done = completed_at(completed)
    batches = changes.groupBy(BATCH).agg(first, done.alias("done")).select(
        BATCH, "first.change_ts", f"first.{FEED}", f"first.{wait}", deadline(F.col(f"first.{END}"), F.col(f"first.{wait}")).alias("deadline"), "done").filter("deadline IS NOT NULL")
    past = batches.filter((F.col("change_ts") < start) & (F.col("deadline") < start))
    missed = F.sum(F.coalesce(F.col("done") > F.col("deadline"), F.lit(True)).cast("int"))
    per_feed = past.groupBy(FEED, wait).agg(missed.alias("missed"), F.count("*").alias("n"))
    per_wait = per_feed.groupBy(wait).agg(F.sum("missed").alias("wait_missed"), F.sum("n").alias("wait_n"))
    overall = per_wait.agg(F.coalesce(F.sum("wait_missed") / F.sum("wait_n"), F.lit(0.5)).alias("overall")).scalar()
    share = lambda missed, n, wider: (F.coalesce(missed, F.lit(0)) + weight * wider) / (F.coalesce(n, F.lit(0)) + weight)
    new = batches.filter(F.col("change_ts") >= start).join(per_wait, wait, "left").join(per_feed, [FEED, wait], "left")
    by_wait = share(F.col("wait_missed"), F.col("wait_n"), overall)
    return new.select(BATCH, FEED, "deadline", share(F.col("missed"), F.col("n"), by_wait).alias("miss_probability"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Of each batch the change with the highest number, whenever it arrived: the batch as
    it stands, with ``change_op`` D if it was deleted. Merging the result with further
    changes gives the same as taking all changes at once."""
    last = F.max(F.struct("change_sk", "change_op", *[c for c in CURRENT_COLUMNS if c not in (BATCH, "change_sk")])).alias("last")
    return changes.groupBy(BATCH).agg(last).select(*[BATCH if c == BATCH else f"last.{c}" for c in CURRENT_COLUMNS], "last.change_op")


def deadline_facts(changes: DataFrame, completed: int = BATCH_COMPLETED) -> DataFrame:
    """What a change tells of its batch's deadline, in the form that
    :func:`merged_deadlines` merges."""
    done = (F.col("batch_txn_sts_sk") == completed) & ~F.col("change_op").eqNullSafe("D")
    return changes.select(BATCH, "change_sk", "change_op", FEED, deadline(F.col(END), F.col("batch_txn_max_wait_hours")).alias("deadline"),
                          F.when(done, F.col("change_ts")).alias("completed_ts"), F.col("change_ts").alias("seen_ts"))


def merged_deadlines(facts: DataFrame) -> DataFrame:
    """One row per batch: feed and deadline of its last change, and when it was first
    completed. ``seen_ts`` is its latest commit time."""
    last = F.max(F.struct("change_sk", "change_op", FEED, "deadline")).alias("last")
    rows = facts.groupBy(BATCH).agg(last, F.min("completed_ts").alias("completed_ts"), F.max("seen_ts").alias("seen_ts"))
    return rows.select(BATCH, "last.*", "completed_ts", "seen_ts")


def missed_by(clock: Column) -> Column:
    """Whether a row of :func:`merged_deadlines` is a deadline missed before ``clock``."""
    late = F.col("completed_ts").isNull() | (F.col("completed_ts") > F.col("deadline"))
    return F.coalesce((F.col("deadline") < clock) & late & ~F.col("change_op").eqNullSafe("D"), F.lit(False))


def exception_incidents(events: DataFrame, gap_hours: int = 24, target: str = CONTROL_TARGET) -> DataFrame:
    """Control-system exceptions of a feed that follow each other within ``gap_hours``,
    grouped into incidents. Events without a feed are treated as one feed."""
    own = control_events(events, target).filter(F.col("event_ts").isNotNull())
    times = own.select(FEED, "event_ts").distinct().withColumn("same", F.col("event_ts"))
    day = F.to_date("event_ts")
    before = extremes_before(times, FEED, "event_ts", day, {"previous": "same"})
    starts = F.col("previous").isNull() | (F.col("event_ts") > F.col("previous") + F.make_dt_interval(hours=F.lit(gap_hours)))
    marked = before.select(FEED, "event_ts", F.when(starts, F.col("event_ts")).alias("start"))
    begun = extremes_before(marked, FEED, "event_ts", day, {"earlier": "start"}).select(
        F.col(FEED).alias("feed"), F.col("event_ts").alias("at"), F.coalesce("start", "earlier").alias("first_event_ts"))
    rows = own.join(begun, own[FEED].eqNullSafe(begun["feed"]) & (own["event_ts"] == begun["at"]))
    return rows.groupBy(FEED, "first_event_ts").agg(
        F.max("event_ts").alias("last_event_ts"), F.count("*").alias("events"), F.sort_array(F.collect_set("exception_type")).alias("exception_types"))


# Reference SQL for the results above, in the DuckDB dialect over views named after the tables.

COMPLETION_CURVE_SQL = """
WITH c AS (SELECT * FROM batch_txn_log WHERE change_ts <= {as_of}),
b AS (SELECT arg_max(batch_config_sk, change_sk) AS batch_config_sk, min(change_ts) AS opened,
             min(change_ts) FILTER (batch_txn_sts_sk = 100012 AND change_op <> 'D') AS done,
             CASE WHEN arg_max(change_op, change_sk) = 'D' THEN arg_max(change_ts, change_sk) ELSE {as_of} END AS stop
      FROM c GROUP BY batch_txn_sk),
a AS (SELECT batch_config_sk, done, CAST(CASE WHEN done IS NOT NULL THEN ceil((epoch_us(done) - epoch_us(opened)) / 3600000000.0)
             ELSE floor((epoch_us(stop) - epoch_us(opened)) / 3600000000.0) END AS BIGINT) AS hours FROM b),
h AS (SELECT batch_config_sk, hours, count(*) AS completed FROM a WHERE done IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, (SELECT count(*) FROM a WHERE a.batch_config_sk = h.batch_config_sk AND a.hours >= h.hours) AS at_risk FROM h)
SELECT batch_config_sk, hours, at_risk, completed,
       1 - (SELECT product(1 - p.completed / p.at_risk) FROM r p WHERE p.batch_config_sk = r.batch_config_sk AND p.hours <= r.hours) AS share_completed
FROM r
"""
MISSED_DEADLINES_SQL = """
WITH l AS (SELECT * FROM batch_txn_log QUALIFY row_number() OVER (PARTITION BY batch_txn_sk ORDER BY change_sk DESC) = 1),
c AS (SELECT batch_txn_sk, min(change_ts) AS completed_ts FROM batch_txn_log
      WHERE batch_txn_sts_sk = 100012 AND change_op <> 'D' GROUP BY batch_txn_sk)
SELECT batch_txn_sk, batch_config_sk, batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR AS deadline, completed_ts
FROM l LEFT JOIN c USING (batch_txn_sk)
WHERE change_op <> 'D' AND deadline < (SELECT max(change_ts) FROM batch_txn_log) AND (completed_ts IS NULL OR completed_ts > deadline)
"""
BATCH_WINDOW_GAPS_SQL = """
WITH w AS (SELECT * FROM batch_txn WHERE batch_txn_wndw_end_dt > batch_txn_wndw_bgn_dt),
c AS (SELECT batch_config_sk, batch_txn_wndw_bgn_dt AS gap_end, max(batch_txn_wndw_end_dt) OVER (
          PARTITION BY batch_config_sk ORDER BY batch_txn_wndw_bgn_dt, batch_txn_wndw_end_dt
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_bgn
      FROM w WHERE batch_txn_sts_sk = 100012)
SELECT batch_config_sk, gap_bgn, gap_end, EXISTS (
    SELECT 1 FROM w WHERE w.batch_config_sk = c.batch_config_sk AND w.batch_txn_sts_sk <> 100012
    AND w.batch_txn_wndw_bgn_dt < gap_end AND w.batch_txn_wndw_end_dt > gap_bgn) AS attempted
FROM c WHERE gap_bgn < gap_end
"""
DELAY_INCIDENT_REPORT_SQL = L.LATEST_MONITORED_CTES + """,
d AS (SELECT batch_config_sk, max(batch_txn_wndw_end_dt) AS last_wndw_end FROM latest
      WHERE batch_config_sk IN (SELECT batch_config_sk FROM lm WHERE sla < {as_of} - {grace_days} * INTERVAL 1 DAY) GROUP BY 1),
e AS (SELECT DISTINCT ON (event_sk) * FROM exception_events WHERE received_ts <= {as_of}),
r AS (SELECT e.*, row_number() OVER (PARTITION BY e.batch_config_sk ORDER BY event_ts DESC, event_sk DESC) AS r,
             count(*) OVER (PARTITION BY e.batch_config_sk) AS n
      FROM e JOIN d ON e.batch_config_sk = d.batch_config_sk AND event_ts >= last_wndw_end)
SELECT d.batch_config_sk, last_wndw_end, coalesce(n, 0) AS exceptions, event_ts AS last_event_ts,
       exception_type AS last_exception_type, event_message AS last_event_message
FROM d LEFT JOIN r ON d.batch_config_sk = r.batch_config_sk AND r.r = 1
"""
GRACE_PERIOD_IMPACT_SQL = """
WITH b AS (SELECT batch_config_sk, batch_txn_sk, min(crt_dttm) AS created,
                  max(batch_txn_wndw_end_dt + batch_txn_max_wait_hours * INTERVAL 1 HOUR) AS sla
           FROM batch_txn WHERE batch_txn_sk IS NOT NULL AND batch_config_sk IN (
               SELECT batch_config_sk FROM batch_config WHERE batch_config_sts_sk = {active} AND batch_config_excp_chk_ind = '{flag}')
           GROUP BY 1, 2),
n AS (SELECT *, min(created) OVER (PARTITION BY batch_config_sk ORDER BY batch_txn_sk DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next FROM b),
s AS (SELECT *, coalesce(next < {as_of}, false) AS cleared, CASE WHEN next < {as_of} THEN next ELSE {as_of} END AS stop FROM n)
SELECT CAST(g AS INTEGER) AS grace_days, count(created) AS alerts, count(created) FILTER (cleared) AS cleared,
       count(created) FILTER (NOT cleared) AS standing
FROM range(91) AS t(g) LEFT JOIN s ON created < stop AND sla + CAST(g AS INTEGER) * INTERVAL 1 DAY < stop
GROUP BY g
"""
SLA_ATTAINMENT_SQL = """
WITH c AS (SELECT * FROM batch_txn_log WHERE change_ts <= {as_of}),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY batch_txn_sk ORDER BY change_sk DESC) = 1),
d AS (SELECT l.batch_config_sk, l.batch_txn_wndw_end_dt + l.batch_txn_max_wait_hours * INTERVAL 1 HOUR AS due,
             (SELECT min(change_ts) FROM c WHERE c.batch_txn_sk = l.batch_txn_sk AND c.batch_txn_sts_sk = 100012
              AND c.change_op <> 'D') AS done
      FROM l WHERE change_op <> 'D')
SELECT batch_config_sk, CAST(date_trunc('month', due) AS DATE) AS month, count(*) AS batches,
       count(*) FILTER (done <= due) AS on_time, count(*) FILTER (done > due) AS late,
       count(*) FILTER (done IS NULL) AS unfinished, count(*) FILTER (done <= due) / count(*) AS on_time_share
FROM d WHERE due < {as_of} GROUP BY 1, 2
"""
CURRENT_BATCHES_SQL = """
SELECT batch_txn_sk, batch_config_sk, batch_txn_sts_sk, batch_txn_data_extract_dt, batch_txn_wndw_bgn_dt,
       batch_txn_wndw_end_dt, batch_txn_max_wait_hours, change_sk
FROM (SELECT * FROM batch_txn_log QUALIFY row_number() OVER (PARTITION BY batch_txn_sk ORDER BY change_sk DESC) = 1)
WHERE change_op <> 'D'
"""
EXCEPTION_INCIDENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_sk) * FROM exception_events WHERE target = 'CTRL'),
s AS (SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY batch_config_sk ORDER BY event_ts) + INTERVAL 24 HOUR, true) AS starts FROM e),
i AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY batch_config_sk ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS incident FROM s)
SELECT batch_config_sk, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(*) AS events,
       coalesce(list_sort(list(DISTINCT exception_type) FILTER (exception_type IS NOT NULL)), []) AS exception_types
FROM i GROUP BY batch_config_sk, incident
"""
