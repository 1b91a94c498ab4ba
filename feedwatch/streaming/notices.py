"""Notices of alerts that begin, change or end, instead of every alert at every run.

For each tick the stream stores the alerts that stood then, compares them with those of the
tick before it in time, and sends the differences. If a tick arrives late, the one after it
is compared again: its stored notices are corrected, and only new ones are sent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwatch import schemas
from feedwatch.codes import DEFAULT_CODES, DEFAULT_GRACE_DAYS, MonitorCodes
from feedwatch.functions.envelope import business_envelope, envelope_json, stable_id
from feedwatch.operators import moments as M
from feedwatch.session import as_of_text, path_exists
from feedwatch.sinks.outbox import RUN_PART, read_outbox, run_key, write_partition, write_runs
from feedwatch.sinks.retries import MAX_ATTEMPTS, message_states, send_until_delivered
from feedwatch.streaming.monitor import TICKS_AT_ONCE

TICK = "tick_ts"
NOTICE_SCHEMA = ("tick_ts timestamp_ntz, alert_kind string, batch_config_sk long, change string, missing_count long, "
                 "message string, alert_id string, body string")


def _keys(times: list) -> list[str]:
    return [run_key(as_of_text(time)) for time in times]


def with_message(changes: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each of :func:`feedwatch.operators.moments.alert_changes` with its sentence, a
    repeatable ``alert_id`` and its JSON body."""
    files = F.when(F.col("missing_count").isNotNull(), F.format_string("; %d files missing", "missing_count")).otherwise("")
    message = F.concat(F.lit("Feed "), F.col(M.FEED).cast("string"), F.lit(": "), "alert_kind", F.lit(" alert "), "change", files)
    named = changes.join(feeds.select(M.FEED, "batch_config_nm", "batch_config_trgt_app"), M.FEED, "left")
    rows = named.withColumn("message", message).withColumn("alert_id", stable_id(F.col("message"), F.col(TICK)))
    body = business_envelope(F.col("message"), F.col("batch_config_nm"), F.lit(None), F.col("batch_config_trgt_app"), F.col(TICK), F.col("alert_id"))
    return rows.select(TICK, "alert_kind", M.FEED, "change", "missing_count", "message", "alert_id", envelope_json(body).alias("body"))


def start_notice_stream(spark: SparkSession, ticks_path: str, load_tables: Callable[[], dict[str, DataFrame]], table_path: str,
                        checkpoint_location: str, grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES,
                        sender_factory=None, max_attempts: int = MAX_ATTEMPTS, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the notices of all ticks arriving at ``ticks_path`` in ``table_path`` and send them.

    ``load_tables`` gives ``batch_config``, ``batch_config_dtl``, ``batch_txn_dtl`` and
    ``batch_txn_log`` by name, anew for each micro-batch. Notices are stored before they are
    sent. Every attempt is recorded in ``<table_path>-deliveries``: after a stop, notices that
    were delivered are not sent again.
    """
    table_path = table_path.rstrip("/")
    reader = spark.readStream.schema(schemas.MONITOR_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        times = sorted({row[TICK] for row in batch.distinct().collect()})
        if not times:
            return
        tables = load_tables()
        for start in range(0, len(times), TICKS_AT_ONCE):
            group = times[start : start + TICKS_AT_ONCE]
            standing = M.standing_alerts(tables["batch_config"], tables["batch_config_dtl"], tables["batch_txn_dtl"], tables["batch_txn_log"], group, grace_days, codes)
            write_runs(standing, f"{table_path}-standing", [as_of_text(time) for time in group], TICK)
        write_partition(batch.distinct(), f"{table_path}-ticks", "batch", str(batch_id))
        # One row for each run of the monitor so far.
        seen = spark.read.schema(f"{TICK} timestamp_ntz").parquet(f"{table_path}-ticks").select(TICK).distinct()
        ordered = seen.withColumn("previous_ts", F.lag(TICK).over(Window.orderBy(TICK)))
        touched = ordered.join(batch.select(F.col(TICK).alias("new")).distinct(), F.col("new").isin(F.col(TICK), F.col("previous_ts")), "left_semi")
        pairs = sorted(touched.collect(), key=lambda row: row[TICK])
        for start in range(0, len(pairs), TICKS_AT_ONCE):
            notify(tables["batch_config"], pairs[start : start + TICKS_AT_ONCE])

    def notify(feeds: DataFrame, pairs: list) -> None:
        times = [pair[TICK] for pair in pairs]
        both = _keys({time for pair in pairs for time in pair if time is not None})
        schema = f"{TICK} timestamp_ntz, alert_kind string, {M.FEED} long, missing_count long, missing_files array<string>"
        standing = read_outbox(spark, f"{table_path}-standing", None, spark.createDataFrame([], schema).schema).filter(F.col(RUN_PART).isin(both))
        changes = M.alert_changes(standing, spark.createDataFrame(pairs, f"{TICK} timestamp_ntz, previous_ts timestamp_ntz"))
        write_runs(with_message(changes, feeds), table_path, [as_of_text(time) for time in times], TICK)
        stored = _stored(spark, table_path).filter(F.col(RUN_PART).isin(_keys(times)))
        send_until_delivered(spark, stored, sender_factory, f"{table_path}-deliveries", max_attempts, _keys(times))

    ticks = reader.parquet(ticks_path).select(TICK).filter(F.col(TICK).isNotNull())
    writer = ticks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], f"{NOTICE_SCHEMA}, {RUN_PART} string")
    return read_outbox(spark, table_path, None, spark.createDataFrame([], NOTICE_SCHEMA).schema)


def notices(spark: SparkSession, table_path: str) -> DataFrame:
    """Every notice as it stands, with what became of it: ``attempts``, ``status`` and
    whether it was ``delivered``."""
    table_path = table_path.rstrip("/")
    return message_states(spark, _stored(spark, table_path), f"{table_path}-deliveries")
