"""Notices of alerts that begin, change or end: late ticks, failed sends and restarts."""

import functools

from compare import bag
from conftest import data_dir
from pyspark.sql import functions as F

from feedwatch.plans import jobs
from feedwatch.sources.tables import read_table
from feedwatch.streaming import notices as N
from senders import FlakySender, sent_messages


def test_late_ticks_correct_notices_and_nothing_is_sent_twice(spark, tmp_path):
    root, landed, table = data_dir("odd"), str(tmp_path / "ticks"), str(tmp_path / "notices")
    tables = lambda: {name: read_table(spark, root, name) for name in ("batch_config", "batch_config_dtl", "batch_txn_dtl", "batch_txn_log")}
    ticks = read_table(spark, root, "monitor_ticks")
    days = [row[0] for row in ticks.filter("tick_ts IS NOT NULL").select("tick_ts").distinct().orderBy("tick_ts").collect()]
    sender = functools.partial(FlakySender, str(tmp_path / "sent"))

    def land(*numbers):
        ticks.filter(F.col("tick_ts").isin([days[n] for n in numbers])).coalesce(1).write.mode("append").parquet(landed)
        N.start_notice_stream(spark, landed, tables, table, str(tmp_path / "progress"), sender_factory=sender).awaitTermination()
        return N.notices(spark, table)

    result = ["tick_ts", "alert_kind", "batch_config_sk", "change", "missing_count"]
    # The last day comes first; the fifth arrives after both of its neighbours.
    land(len(days) - 1)
    before = bag(land(0, 1, 2, 3, 5).select(result).collect())
    got = land(*range(4, len(days) - 1), 2).collect()
    stands = lambda rows: bag([[row[name] for name in result] for row in rows])
    assert stands(got) == bag(jobs.notify_changes_stream(spark, root).collect()) != before

    # Feeds ending in 0 can't be reached; those ending in 1 or 2 take a second attempt.
    for row in got:
        digit = row["batch_config_sk"] % 10
        assert (row["attempts"], row["delivered"]) == ((3, False) if digit == 0 else (2, True) if digit < 3 else (1, True))
    attempts = spark.read.parquet(f"{table}-deliveries")
    assert attempts.filter("status = 200").groupBy("run", "alert_id", "copy").count().filter("count > 1").isEmpty()
    sent = len(sent_messages(str(tmp_path / "sent")))
    assert sent == attempts.count()

    # Progress that is lost makes the stream judge every tick again, but not send again.
    N.start_notice_stream(spark, landed, tables, table, str(tmp_path / "other-progress"), sender_factory=sender).awaitTermination()
    assert len(sent_messages(str(tmp_path / "sent"))) == sent and stands(N.notices(spark, table).collect()) == stands(got)


def test_no_ticks_give_no_notices(spark, tmp_path):
    assert N.notices(spark, str(tmp_path / "none")).count() == 0
