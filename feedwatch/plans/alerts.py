"""Alerts of a monitor run: the open-batch and delayed-batch findings as messages.

Each alert row carries its kind, feed, sentence and the values its envelope needs,
so the union of both kinds becomes envelopes and JSON bodies in one projection.
The whole run is one lazy plan; no rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, DEFAULT_GRACE_DAYS, KIND_DELAYED, KIND_OPEN, MonitorCodes
from feedwatch.functions.envelope import business_envelope, envelope_json, random_id, stable_id
from feedwatch.functions.text import delay_message, format_timestamp, open_message
from feedwatch.operators import completeness as C
from feedwatch.operators import lateness as L
from feedwatch.operators.completeness import OPEN_CHECK_CTES
from feedwatch.operators.lateness import LATEST_MONITORED_CTES
from feedwatch.schemas import ENVELOPE_FIELDS
from feedwatch.session import as_of_literal, as_of_text_column
from feedwatch.sources.tables import MonitorTables
from feedwatch.sqltext import name_list, text_or_none, ts_text

ALERT_COLUMNS = ("alert_kind", "batch_config_sk", "message", "feed_name", "application", "extract_text")


def open_alert_rows(
    tables: MonitorTables, codes: MonitorCodes = DEFAULT_CODES, open_rows: DataFrame | None = None
) -> DataFrame:
    """One row per feed with an open batch and a manifest: missing files, header
    values and the open-batch sentence."""
    open_rows = C.open_batches(tables.batch_txn, codes) if open_rows is None else open_rows
    summary = C.missing_summary(tables.batch_config_dtl, tables.batch_txn_dtl, open_rows)
    rows = C.header_from_summary(summary, tables.batch_txn, tables.batch_config, open_rows)
    return rows.select(
        F.lit(KIND_OPEN).alias("alert_kind"),
        C.FEED,
        "missing_count",
        "missing_files",
        "extract_dt",
        open_message(
            C.FEED, "missing_count", "missing_files", "extract_dt", "batch_config_trgt_scrpt", "batch_config_trgt_app"
        ).alias("message"),
        F.col("batch_config_nm").alias("feed_name"),
        F.col("batch_config_trgt_app").alias("application"),
        format_timestamp("extract_dt").alias("extract_text"),
    )


def delayed_alert_rows(
    tables: MonitorTables, as_of, grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """One row per delayed latest batch row with the delayed-batch sentence."""
    rows = L.delayed_batches(tables.batch_config, tables.batch_txn, as_of, grace_days, codes)
    return _delayed_alert_select(rows)


def _delayed_alert_select(rows: DataFrame, *extra: Column) -> DataFrame:
    return rows.select(
        *extra,
        F.lit(KIND_DELAYED).alias("alert_kind"),
        L.FEED,
        "sla",
        "batch_txn_data_extract_dt",
        delay_message(
            L.FEED, "batch_txn_data_extract_dt", "sla", "batch_config_trgt_scrpt", "batch_config_trgt_app"
        ).alias("message"),
        F.col("batch_config_nm").alias("feed_name"),
        F.col("batch_config_trgt_app").alias("application"),
        format_timestamp("batch_txn_data_extract_dt").alias("extract_text"),
    )


def alert_envelope_column(as_of, alert_id: Column | None = None) -> Column:
    return business_envelope(
        F.col("message"), F.col("feed_name"), F.col("extract_text"), F.col("application"), as_of, alert_id
    )


def open_batch_alerts(tables: MonitorTables, as_of, codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """One alert per feed with an open batch, listing the files still missing;
    ``as_of`` only stamps the envelope's event time."""
    rows = open_alert_rows(tables, codes)
    return rows.select(
        C.FEED, "missing_count", "message", envelope_json(alert_envelope_column(as_of)).alias("alert_json")
    )


def delayed_batch_alerts(
    tables: MonitorTables, as_of, grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """One alert per delayed latest batch row; tied or repeated rows repeat it."""
    rows = delayed_alert_rows(tables, as_of, grace_days, codes)
    return rows.select(L.FEED, "sla", "message", envelope_json(alert_envelope_column(as_of)).alias("alert_json"))


def union_alerts(
    tables: MonitorTables, as_of, grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES
) -> DataFrame:
    """Both kinds of alert in one bag, repeats kept, a feed possibly in both."""
    open_rows = open_alert_rows(tables, codes).select(*ALERT_COLUMNS)
    delayed = delayed_alert_rows(tables, as_of, grace_days, codes).select(*ALERT_COLUMNS)
    return open_rows.unionByName(delayed)


def with_alert_id(alerts: DataFrame, as_of) -> DataFrame:
    """Alerts with ``alert_id``, a function of (kind, sentence, run time) only, so
    identical alerts of a run share it and a rerun reproduces it."""
    return alerts.withColumn("alert_id", stable_id(F.col("alert_kind"), F.col("message"), as_of_text_column(as_of)))


def alert_envelope(
    tables: MonitorTables,
    as_of,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
    stable_ids: bool = False,
) -> DataFrame:
    """Every alert with its sixteen envelope fields as columns."""
    alerts = union_alerts(tables, as_of, grace_days, codes)
    alert_id = None
    if stable_ids:
        alerts = with_alert_id(alerts, as_of)
        alert_id = F.col("alert_id")
    env = alert_envelope_column(as_of, alert_id).alias("env")
    return alerts.select("alert_kind", "batch_config_sk", env).select(
        "alert_kind", "batch_config_sk", *[F.col(f"env.{f}").alias(f) for f in ENVELOPE_FIELDS]
    )


def run_alerts(
    tables: MonitorTables,
    as_of,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
    stable_ids: bool = False,
) -> DataFrame:
    """Every alert of one run as (kind, feed, sentence, JSON body).

    With ``stable_ids`` the envelope's uuid is the alert's repeatable identifier
    (and ``alert_id`` is kept), otherwise a fresh random UUID per alert.
    """
    alerts = union_alerts(tables, as_of, grace_days, codes)
    if stable_ids:
        alerts = with_alert_id(alerts, as_of)
        body = envelope_json(alert_envelope_column(as_of, F.col("alert_id")))
        return alerts.select("alert_kind", "batch_config_sk", "message", body.alias("body"), "alert_id")
    body = envelope_json(alert_envelope_column(as_of, random_id()))
    return alerts.select("alert_kind", "batch_config_sk", "message", body.alias("body"))


def alerts_at_times(
    tables: MonitorTables,
    times,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
) -> DataFrame:
    """The alerts of runs at several times in one plan: one row per alert per run
    time (``run_ts``), with its stable id and JSON body.

    Open-batch alerts do not depend on the run time, so they are computed once and
    repeated for each time; a delayed latest row is repeated for each time it is
    overdue at. The result is the union of the single runs at those times.
    """
    arr = F.array(*[as_of_literal(t) for t in times])
    grace = F.make_dt_interval(F.lit(int(grace_days)))
    opened = open_alert_rows(tables, codes).select(F.explode(arr).alias("run_ts"), *ALERT_COLUMNS)
    latest = L.latest_monitored(tables.batch_config, tables.batch_txn, codes)
    due = F.explode(F.filter(arr, lambda t: F.col("sla") < t - grace)).alias("run_ts")
    delayed = _delayed_alert_select(latest, due).select("run_ts", *ALERT_COLUMNS)
    alerts = with_alert_id(opened.unionByName(delayed), F.col("run_ts"))
    body = envelope_json(alert_envelope_column(F.col("run_ts"), F.col("alert_id")))
    return alerts.select("run_ts", "alert_kind", "batch_config_sk", "message", "alert_id", body.alias("body"))


# Reference SQL for the alert texts, in the DuckDB dialect; the tests compare it
# with the plans above. It builds on the open-batch reference SQL.

_OPEN_MESSAGE = (
    "'Feed ' || s.batch_config_sk || ' has an open batch waiting for ' || s.missing_count || ' file(s) ' || "
    + name_list("s.missing_files")
    + " || ' (extract time ' || "
    + ts_text("h.extract_dt")
    + " || '); workflow ' || "
    + text_or_none("h.batch_config_trgt_scrpt")
    + " || ' on ' || "
    + text_or_none("h.batch_config_trgt_app")
    + " || ' has not started.'"
)
_DELAY_MESSAGE = (
    "'Feed ' || batch_config_sk || ' last loaded extract ' || "
    + ts_text("batch_txn_data_extract_dt")
    + " || ' and its next files were due by ' || "
    + ts_text("sla")
    + " || '; workflow ' || "
    + text_or_none("batch_config_trgt_scrpt")
    + " || ' on ' || "
    + text_or_none("batch_config_trgt_app")
    + " || ' has not started.'"
)

OPEN_MESSAGE_SQL = OPEN_CHECK_CTES + f"""
SELECT s.batch_config_sk, {_OPEN_MESSAGE} AS message
FROM summary s JOIN header h ON s.batch_config_sk = h.batch_config_sk
"""
FORMAT_NAME_LIST_SQL = OPEN_CHECK_CTES + f"""
SELECT s.batch_config_sk, {name_list("s.missing_files")} AS missing_list FROM summary s
"""
DELAY_MESSAGE_SQL = LATEST_MONITORED_CTES + f"""
SELECT batch_config_sk, {_DELAY_MESSAGE} AS message
FROM lm WHERE sla < {{as_of}} - {{grace_days}} * INTERVAL 1 DAY
"""
UNION_ALERTS_SQL = (
    OPEN_CHECK_CTES.rstrip()
    + ", "
    + LATEST_MONITORED_CTES.strip()[len("WITH "):]
    + f"""
SELECT 'open' AS alert_kind, s.batch_config_sk, {_OPEN_MESSAGE} AS message
FROM summary s JOIN header h ON s.batch_config_sk = h.batch_config_sk
UNION ALL
SELECT 'delayed', batch_config_sk, {_DELAY_MESSAGE} FROM lm
WHERE sla < {{as_of}} - {{grace_days}} * INTERVAL 1 DAY
"""
)
FORMAT_TIMESTAMP_SQL = f"SELECT batch_txn_sk, {ts_text('batch_txn_data_extract_dt')} AS extract_text FROM batch_txn"
EVENT_TIME_SQL = "SELECT tick_sk, strftime(tick_ts, '%Y-%m-%d %H:%M:%S') AS event_time FROM monitor_ticks"
