"""Reports over batch history on hand-built rows, the forecast's quality on held-out
batches, and tables kept from streams whose rows arrive late, repeated and over several runs.
All rows built here are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from compare import bag
from conftest import data_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.operators import history as H
from feedwatch.plans import jobs
from feedwatch.sources.tables import read_table
from feedwatch.streaming import deadlines as DL
from feedwatch.streaming import derived as DT

START = datetime(2026, 1, 1)


def at(hours):
    return START + timedelta(hours=hours)


def test_window_gaps_of_nested_and_touching_windows(spark):
    done, failed = 100012, 100013
    windows = [(1, 0, 10, done), (1, 2, 3, done), (1, 10, 12, done), (1, 60, 70, done), (1, 80, 90, done), (1, 5, 61, failed),
               (1, 70, 70, failed), (1, 90, 95, failed), (2, 0, 5, done), (2, 9, 8, done), (None, 0, 1, done), (None, 2, 3, done)]
    rows = spark.createDataFrame([(f, at(b), at(e), s) for f, b, e, s in windows],
                                 "batch_config_sk long, batch_txn_wndw_bgn_dt timestamp_ntz, batch_txn_wndw_end_dt timestamp_ntz, batch_txn_sts_sk int")
    got = H.batch_window_gaps(rows).collect()
    assert bag(got) == bag([(1, at(12), at(60), True), (1, at(70), at(80), False), (None, at(1), at(2), False)])
    assert H.batch_window_gaps(rows.limit(0)).count() == 0


def test_incidents_merge_when_a_late_event_joins_them(spark):
    events = [(1, 7, 0, "A"), (2, 7, 30, "B"), (3, 7, 15, None), (3, 7, 15, None), (4, 7, 90, "A"), (5, None, 1, "C"), (6, None, 25, "A")]
    rows = spark.createDataFrame([(k, f, "CTRL", None, t, None, at(h), at(h)) for k, f, h, t in events], schemas.EXCEPTION_EVENTS)
    want = [(7, at(0), at(30), 3, ["A", "B"]), (7, at(90), at(90), 1, ["A"]), (None, at(1), at(25), 2, ["A", "C"])]
    assert bag(H.exception_incidents(rows).collect()) == bag(want)
    assert H.exception_incidents(rows.filter("event_sk <> 3")).filter("batch_config_sk = 7").count() == 3


def test_forecast_beats_the_overall_share_and_reads_nothing_later(spark):
    cutoff, end = "2026-05-01 00:00:00", datetime(2026, 7, 1)
    changes = read_table(spark, data_dir("sf0.1"), "batch_txn_log")
    found = {r["batch_txn_sk"]: r for r in H.forecast_missed_deadlines(changes, cutoff).collect()}
    batches = {}
    for r in sorted(set(changes.drop("received_ts").collect()), key=lambda r: r["change_sk"]):
        batches.setdefault(r["batch_txn_sk"], []).append(r)
    past, new = [], []
    for key, own in batches.items():
        if own[0]["batch_txn_wndw_end_dt"] is None or own[0]["batch_txn_max_wait_hours"] is None:
            assert key not in found
            continue
        due = own[0]["batch_txn_wndw_end_dt"] + timedelta(hours=own[0]["batch_txn_max_wait_hours"])
        missed = not any(r["batch_txn_sts_sk"] == 100012 and r["change_op"] != "D" and r["change_ts"] <= due for r in own)
        if own[0]["change_ts"] >= datetime(2026, 5, 1):
            assert found[key]["deadline"] == due
            if due < end:
                new.append((found[key]["miss_probability"], missed))
        elif due < datetime(2026, 5, 1):
            past.append(missed)
    share = sum(past) / len(past)
    error = lambda guesses: sum((p - m) ** 2 for p, m in guesses) / len(new)
    assert len(new) > 1000 and error(new) <= 0.95 * error([(share, m) for _, m in new])
    opened = changes.groupBy("batch_txn_sk").agg(F.min("change_sk").alias("change_sk"))
    earlier = changes.filter(F.col("change_ts") < cutoff).union(changes.join(opened, ["batch_txn_sk", "change_sk"], "left_semi").select(changes.columns))
    assert bag(H.forecast_missed_deadlines(earlier, cutoff).collect()) == bag(found.values())


def test_unfinished_batches_lower_no_share(spark):
    done, opened = 100012, 100011
    log = [(1, "I", 0, 1, opened), (2, "U", 2, 1, done), (3, "I", 0, 2, opened), (4, "U", 4, 2, done), (5, "I", 0, 3, opened), (5, "I", 0, 3, opened),
           (6, "I", 0, 4, opened), (7, "D", 3, 4, opened), (8, "U", 30, 3, done)]
    rows = spark.createDataFrame([(sk, op, at(hour), batch, 7, status) for sk, op, hour, batch, status in log],
                                 "change_sk long, change_op string, change_ts timestamp_ntz, batch_txn_sk long, batch_config_sk long, batch_txn_sts_sk int")
    # Of four batches one completes after 2 hours; one is deleted after 3; of two left one completes after 4.
    assert bag(H.completion_curve(rows, at(10)).collect()) == bag([(7, 2, 4, 1, 0.25), (7, 4, 2, 1, 0.625)])
    assert bag(H.completion_curve(rows, at(99)).collect()) == bag([(7, 2, 4, 1, 0.25), (7, 4, 2, 1, 0.625), (7, 30, 1, 1, 1.0)])
    assert H.completion_curve(rows.limit(0), at(10)).count() == 0


def landed_in_parts(spark, tmp_path, name, job, parts=3):
    """The job's result after its table arrived in ``parts`` files, newest rows first and
    the first file twice, each read by a run of its own."""
    table = read_table(spark, data_dir("odd"), name)
    folder = tmp_path / f"{name}.parquet"
    for number in [*range(parts), 0]:
        rows = table.filter(F.pmod(F.xxhash64("received_ts"), F.lit(parts)) == number)
        rows.orderBy(F.desc("received_ts")).coalesce(1).write.mode("append").parquet(str(folder))
        result = job(spark, str(tmp_path), table_path=str(tmp_path / "table"), checkpoint_location=str(tmp_path / "progress"))
    return result


def test_batch_table_of_changes_in_several_runs(spark, tmp_path):
    got = landed_in_parts(spark, tmp_path, "batch_txn_log", jobs.sync_batch_table)
    assert bag(got.collect()) == bag(jobs.sync_batch_table(spark, data_dir("odd")).collect())


def test_incidents_of_events_in_several_runs(spark, tmp_path):
    got = landed_in_parts(spark, tmp_path, "exception_events", jobs.exception_incidents_stream)
    assert bag(got.collect()) == bag(jobs.exception_incidents_stream(spark, data_dir("odd")).collect())


def test_missed_deadlines_in_any_order_of_arrival(spark, tmp_path):
    got = landed_in_parts(spark, tmp_path, "batch_txn_log", jobs.deadline_timer_stream)
    assert bag(got.collect()) == bag(jobs.deadline_timer_stream(spark, data_dir("odd")).collect()) and got.count() > 10


CHANGE = "change_sk long, change_op string, change_ts timestamp_ntz, batch_txn_sk long, batch_config_sk long, batch_txn_sts_sk int, batch_txn_wndw_end_dt timestamp_ntz, batch_txn_max_wait_hours int"


def land(spark, folder, *changes):
    """Batch changes as (number, kind, hour, batch, status, hours until the deadline)."""
    rows = spark.createDataFrame([(sk, op, at(hour), batch, 7, status, at(0), due) for sk, op, hour, batch, status, due in changes], CHANGE)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.BATCH_TXN_LOG.fields if f.name not in rows.columns]
    rows.select("*", *missing).select(*schemas.BATCH_TXN_LOG.names).coalesce(1).write.mode("append").parquet(folder)


def test_each_miss_is_reported_once_when_the_clock_passes_it(spark, tmp_path):
    folder, table, progress = (str(tmp_path / name) for name in ("changes", "table", "progress"))
    opened, done = 100011, 100012
    far = 5 << 20  # a batch in another part of the table

    def reports():
        DL.start_deadline_stream(spark, folder, table, progress).awaitTermination()
        return sorted((r["batch"], r["batch_txn_sk"]) for r in DL.reported_deadlines(spark, table).collect())

    land(spark, folder, (1, "I", 1, 1, opened, 10), (2, "I", 2, far, opened, 12), (3, "I", 3, 3, opened, 4))
    assert reports() == []
    land(spark, folder, (4, "U", 5, 1, done, 10), (5, "I", 6, 5, opened, 99))
    assert reports() == [(1, 3)]
    land(spark, folder, (6, "I", 20, 6, opened, 99))  # the batch in the other part sent nothing
    assert reports() == [(1, 3), (2, far)]
    land(spark, folder, (7, "U", 3, 3, done, 4), (7, "U", 3, 3, done, 4))  # it was in time after all
    assert reports() == [(1, 3), (2, far)]
    assert [r["batch_txn_sk"] for r in DL.missed_deadlines(spark, table).collect()] == [far]
    land(spark, folder, (8, "U", 21, 1, done, 2))  # a deadline moved to before its completion
    assert reports() == [(1, 3), (2, far), (4, 1)]


def test_a_micro_batch_rewrites_only_the_parts_of_its_rows(spark, tmp_path):
    folder, table, progress = (str(tmp_path / name) for name in ("changes", "table", "progress"))
    files = lambda part: sorted(p.name for p in (tmp_path / "table" / f"part={part}").glob("*.parquet"))
    calls = []

    def start(on_merge=None):
        return DT.start_merged_table(spark, folder, schemas.BATCH_TXN_LOG, lambda rows: rows, DL.key_range("batch_txn_sk"), H.latest_changes, table, progress, on_merge=on_merge)

    land(spark, folder, *[(i, "I", i, i << 20, 100011, 10) for i in range(4)])
    start().awaitTermination()
    before = {part: files(part) for part in range(4)}
    land(spark, folder, (9, "U", 9, 2 << 20, 100012, 10))
    # A stop before anything is written: the next start does the same again.
    with pytest.raises(StreamingQueryException):
        start(lambda *_: calls.append(1) or 1 / 0).awaitTermination()
    start(lambda old, new, _: calls.append((old.count(), new.count()))).awaitTermination()
    assert calls == [1, (1, 1)] and {part for part in range(4) if files(part) != before[part]} == {2}
    rows = DT.read_derived_table(spark, table, "batch_txn_sk long, change_sk long").collect()
    assert {r["batch_txn_sk"] >> 20: r["change_sk"] for r in rows} == {0: 0, 1: 1, 2: 9, 3: 3}
