"""Reports on the rhythm of feeds: those that fell silent, those whose files began to arrive
later, and those that are late on the same days.

None of them needs a missed deadline of the latest batch, so they show a problem before the
delay check can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.codes import BATCH_COMPLETED, DEFAULT_CODES, MonitorCodes
from feedwatch.operators import lateness as L
from feedwatch.operators.history import due_batches
from feedwatch.operators.running import extremes_before, medians
from feedwatch.session import as_of_literal

FEED, BATCH, RECEIPT, END = "batch_config_sk", "batch_txn_sk", "batch_txn_dtl_sk", "batch_txn_wndw_end_dt"
MINUTE, HOUR = 60_000_000, 3_600_000_000  # in microseconds


def silent_feeds(feeds: DataFrame, batches: DataFrame, as_of, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Monitored feeds whose last load is at least one usual interval ago at ``as_of``, with
    the number of loads they seem to have missed.

    A load is a distinct window end up to ``as_of``, whatever became of its batch; the usual
    interval is the median time from one load to the next. Feeds with a single load have none.
    """
    monitored = L.monitored_feeds(feeds, codes).select(FEED).distinct()
    now = as_of_literal(as_of)
    loads = batches.filter(F.col(END) <= now).join(monitored, FEED, "left_semi").select(FEED, END).distinct()
    gaps = extremes_before(loads.withColumn("same", F.col(END)), FEED, END, F.to_date(END), {"previous": "same"})
    usual = medians(gaps.select(FEED, F.timestamp_diff("MICROSECOND", F.col("previous"), F.col(END)).alias("gap")), [FEED], "gap", MINUTE)
    last = loads.groupBy(FEED).agg(F.max(END).alias("last_wndw_end"))
    silent = F.timestamp_diff("MICROSECOND", F.col("last_wndw_end"), now)
    return last.join(usual, FEED).select(
        FEED, "last_wndw_end", (F.col("median") / HOUR).alias("usual_hours"), (silent / HOUR).alias("silent_hours"),
        F.floor(silent / F.col("median")).alias("loads_missed")).filter("loads_missed >= 1")


def arrival_delay_shift(batches: DataFrame, receipts: DataFrame, min_days: int = 7, min_explained: float = 0.5) -> DataFrame:
    """Per feed, the day that best divides its history into a time before and a time after,
    by how long files took to arrive after their window ended.

    Each day counts with its median delay, so a few very late files move nothing. The day is
    the one after which the two parts' means leave the least squared differences; ``explained``
    is the share of all differences that the division accounts for. ``shifted`` tells whether
    files really began to arrive later: the second mean is higher and explains at least
    ``min_explained``. Both parts have ``min_days`` days or more; shorter histories have no row.
    """
    ends = batches.groupBy(BATCH).agg(F.max(END).alias("end"))
    arrived = receipts.select(RECEIPT, BATCH, FEED, "crt_dttm").dropDuplicates([RECEIPT]).join(ends, BATCH)
    delays = arrived.select(FEED, F.to_date("end").alias("day"), F.timestamp_diff("MICROSECOND", F.col("end"), F.col("crt_dttm")).alias("delay"))
    # Twice the median is a whole number: sums are exact, and equally good days stay equal.
    days = medians(delays, [FEED, "day"], "delay", MINUTE).select(FEED, "day", (F.col("median") * 2).cast("decimal(38,0)").alias("value"))
    # From here on a feed has one row for each day at most.
    feed = Window.partitionBy(FEED)
    before = feed.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        FEED, "day", F.count("*").over(feed).alias("n"), F.sum("value").over(feed).alias("total"), F.sum(F.col("value") * F.col("value")).over(feed).alias("squares"),
        F.count("*").over(before).alias("k"), F.sum("value").over(before).alias("part"))
    splits = sums.filter((F.col("k") >= min_days) & (F.col("n") - F.col("k") >= min_days))
    apart = (F.col("part") * F.col("n") - F.col("total") * F.col("k")).cast("double")
    gain = apart * apart / (F.col("k") * (F.col("n") - F.col("k")))
    spread = (F.col("squares") * F.col("n") - F.col("total") * F.col("total")).cast("double")
    mean = lambda total, n: total.cast("double") / n / (2 * HOUR)
    best = splits.groupBy(FEED).agg(F.max(F.struct(
        gain.alias("gain"), (-F.unix_date("day")).alias("earliest"), F.col("day").alias("shift_day"), mean(F.col("part"), F.col("k")).alias("hours_before"),
        mean(F.col("total") - F.col("part"), F.col("n") - F.col("k")).alias("hours_after"), F.when(spread > 0, gain / spread).otherwise(0.0).alias("explained"))).alias("best"))
    shifted = (F.col("hours_after") > F.col("hours_before")) & (F.col("explained") >= min_explained)
    return best.select(FEED, "best.shift_day", "best.hours_before", "best.hours_after", "best.explained").withColumn("shifted", shifted)


def feeds_late_together(changes: DataFrame, as_of, min_days: int = 3, min_share: float = 0.5, completed: int = BATCH_COMPLETED) -> DataFrame:
    """Pairs of feeds that missed deadlines on the same days: on ``min_days`` days or more, and
    on at least ``min_share`` of the days on which either was late.

    Feeds are not compared with all others. Two feeds that share enough days also share one
    among the first few of each, with the days on which few feeds were late put first; only
    feeds that meet on such a day are compared. Each brings all its late days along, so pairs
    are judged where they meet and never move.
    """
    if min_days < 2:
        raise ValueError("min_days must be at least 2")
    due = due_batches(changes, as_of, completed)
    late = due.filter(F.col("done").isNull() | (F.col("done") > F.col("due"))).select(FEED, F.to_date("due").alias("day")).distinct()
    rarity = late.groupBy("day").agg(F.count("*").alias("feeds"))
    # A feed has one entry for each calendar day at most. Its days also set bits of one number.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.unix_date("day"), F.lit(64)))
    sets = late.join(rarity, "day").groupBy(FEED).agg(F.sort_array(F.collect_list(F.struct("feeds", "day"))).alias("late"), F.bit_or(bit).alias("bits"))
    sets = sets.select(FEED, F.col("late.day").alias("days"), F.size("late").cast("long").alias("n"), "bits").filter(F.col("n") >= min_days)
    needed = F.greatest(F.lit(min_days), F.ceil(F.col("n") * min_share - 1e-9))
    first = sets.select("*", F.explode(F.slice("days", F.lit(1), (F.col("n") - needed + 1).cast("int"))).alias("day"))
    # These few bytes make many pairs: with a fixed number, adaptive execution does not merge small partitions.
    first = first.repartition(int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "day")
    a, b = (first.select("day", *[F.col(c).alias(f"{c}_{side}") for c in (FEED, "days", "n", "bits")]) for side in "ab")
    # Each bit that only one feed has stands for a day that the other lacks: most pairs end here.
    shared = lambda x, y: F.col(f"n_{x}") - F.bit_count(F.col(f"bits_{x}").bitwiseAND(F.bitwise_not(f"bits_{y}")))
    enough = F.greatest(F.lit(min_days), (F.col("n_a") + F.col("n_b")) * (min_share / (1 + min_share)) - 1e-9)
    likely = a.join(b, "day").filter((F.col(f"{FEED}_a") < F.col(f"{FEED}_b")) & (F.least(shared("a", "b"), shared("b", "a")) >= enough))
    # Exploded, the common days are found once for each pair left by the filter above; a plain
    # column would be computed for each use, and before that filter.
    met = likely.select("*", F.explode(F.array(F.array_intersect("days_a", "days_b"))).alias("both"))
    together = F.size("both").cast("long")
    share = together / (F.col("n_a") + F.col("n_b") - together)
    # Feeds can meet on several days; the first one counts.
    return met.filter((F.get("both", F.lit(0)) == F.col("day")) & (together >= min_days) & (share >= min_share)).select(
        F.col(f"{FEED}_a").alias("feed_a"), F.col(f"{FEED}_b").alias("feed_b"), F.col("n_a").alias("late_days_a"),
        F.col("n_b").alias("late_days_b"), together.alias("days_together"), share.alias("share"))


# Reference SQL for the results above, in the DuckDB dialect over views named after the tables.

SILENT_FEEDS_SQL = """
WITH l AS (SELECT DISTINCT batch_config_sk, batch_txn_wndw_end_dt AS t FROM batch_txn
           WHERE batch_txn_wndw_end_dt <= {as_of} AND batch_config_sk IN (
               SELECT batch_config_sk FROM batch_config WHERE batch_config_sts_sk = {active} AND batch_config_excp_chk_ind = '{flag}')),
g AS (SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY batch_config_sk ORDER BY t)) AS gap FROM l),
f AS (SELECT batch_config_sk, max(t) AS last_wndw_end, median(gap) AS usual, epoch_us({as_of}) - epoch_us(max(t)) AS silent FROM g GROUP BY 1)
SELECT batch_config_sk, last_wndw_end, usual / 3600000000 AS usual_hours, silent / 3600000000 AS silent_hours,
       CAST(floor(silent / usual) AS BIGINT) AS loads_missed
FROM f WHERE silent >= usual
"""
ARRIVAL_DELAY_SHIFT_SQL = """
WITH e AS (SELECT batch_txn_sk, max(batch_txn_wndw_end_dt) AS t FROM batch_txn GROUP BY 1),
r AS (SELECT DISTINCT ON (batch_txn_dtl_sk) * FROM batch_txn_dtl),
d AS (SELECT r.batch_config_sk, CAST(t AS DATE) AS day, median(epoch_us(r.crt_dttm) - epoch_us(t)) / 3600000000 AS v
      FROM r JOIN e ON r.batch_txn_sk = e.batch_txn_sk GROUP BY 1, 2),
s AS (SELECT a.batch_config_sk, a.day AS shift_day, avg(b.v) FILTER (b.day < a.day) AS hours_before, avg(b.v) FILTER (b.day >= a.day) AS hours_after,
             count(*) FILTER (b.day < a.day) AS n_before, count(*) FILTER (b.day >= a.day) AS n_after, var_pop(b.v) * count(*) AS whole,
             var_pop(b.v) FILTER (b.day < a.day) * n_before + var_pop(b.v) FILTER (b.day >= a.day) * n_after AS rest
      FROM d a JOIN d b ON a.batch_config_sk = b.batch_config_sk GROUP BY 1, 2)
SELECT batch_config_sk, shift_day, hours_before, hours_after, CASE WHEN whole > 0 THEN 1 - rest / whole ELSE 0 END AS explained,
       hours_after > hours_before AND explained >= 0.5 AS shifted
FROM s WHERE n_before >= 7 AND n_after >= 7
QUALIFY row_number() OVER (PARTITION BY batch_config_sk ORDER BY rest, shift_day) = 1
"""
FEEDS_LATE_TOGETHER_SQL = """
WITH c AS (SELECT * FROM batch_txn_log WHERE change_ts <= {as_of}),
b AS (SELECT arg_max(batch_config_sk, change_sk) AS feed, arg_max(change_op, change_sk) AS op,
             max_by(batch_txn_wndw_end_dt + coalesce(batch_txn_max_wait_hours, 1000000) * INTERVAL 1 HOUR, change_sk) AS due,
             min(change_ts) FILTER (batch_txn_sts_sk = 100012 AND change_op <> 'D') AS done FROM c GROUP BY batch_txn_sk),
d AS (SELECT DISTINCT feed, CAST(due AS DATE) AS day FROM b WHERE op <> 'D' AND due < {as_of} AND (done IS NULL OR done > due)),
n AS (SELECT feed, count(*) AS days FROM d GROUP BY 1),
p AS (SELECT x.feed AS feed_a, y.feed AS feed_b, count(*) AS days_together FROM d x JOIN d y ON x.day = y.day AND x.feed < y.feed GROUP BY 1, 2)
SELECT feed_a, feed_b, a.days AS late_days_a, b.days AS late_days_b, days_together, days_together / (a.days + b.days - days_together) AS share
FROM p JOIN n a ON a.feed = feed_a JOIN n b ON b.feed = feed_b
WHERE days_together >= 3 AND days_together / (a.days + b.days - days_together) >= 0.5
"""
