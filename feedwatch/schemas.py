"""Declared schemas of the control tables and of the alert envelope.

Every column is nullable: the control database declares no constraints. Times are
wall-clock values without a zone (``TIMESTAMP_NTZ``), so no session time zone can
shift them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_AUDIT = [
    T.StructField("crt_by_user_id", T.StringType()),
    T.StructField("upd_by_user_id", T.StringType()),
    T.StructField("crt_dttm", T.TimestampNTZType()),
    T.StructField("upd_dttm", T.TimestampNTZType()),
]


def _table(*fields: tuple[str, T.DataType], audit: bool = True) -> T.StructType:
    cols = [T.StructField(name, dtype) for name, dtype in fields]
    return T.StructType(cols + (list(_AUDIT) if audit else []))


LONG, INT, STR, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()

BATCH_CONFIG = _table(
    ("batch_config_sk", LONG),
    ("tenant_cd", STR),
    ("batch_config_nm", STR),
    ("batch_config_desc", STR),
    ("batch_config_cnt", INT),
    ("batch_config_sngl_file_ind", STR),
    ("batch_config_freq_hour", INT),
    ("batch_config_sla_hour", INT),
    ("lob_sk", LONG),
    ("batch_config_sts_sk", INT),
    ("batch_config_load_prcss_nm_sk", INT),
    ("batch_config_trgt_app", STR),
    ("batch_config_trgt_obj_nm", STR),
    ("batch_config_trgt_scrpt", STR),
    ("batch_config_alert_email_list", STR),
    ("batch_config_excp_chk_ind", STR),
)

BATCH_CONFIG_DTL = _table(
    ("batch_config_dtl_sk", LONG),
    ("batch_config_sk", LONG),
    ("batch_config_dtl_src_file_nm", STR),
    ("batch_config_dtl_src_file_typ_sk", INT),
)

BATCH_TXN = _table(
    ("batch_txn_sk", LONG),
    ("batch_config_sk", LONG),
    ("batch_txn_sts_sk", INT),
    ("batch_txn_data_extract_dt", TS),
    ("batch_txn_wndw_bgn_dt", TS),
    ("batch_txn_wndw_end_dt", TS),
    ("batch_txn_expct_file_cnt", INT),
    ("batch_txn_recv_file_cnt", INT),
    ("batch_txn_excp_rsn_sk", INT),
    ("batch_txn_trgr_sts_cd_sk", INT),
    ("batch_txn_max_wait_hours", INT),
)

BATCH_TXN_DTL = _table(
    ("batch_txn_dtl_sk", LONG),
    ("batch_config_dtl_sk", LONG),
    ("batch_txn_sk", LONG),
    ("batch_config_sk", LONG),
    ("batch_txn_dtl_sts_sk", INT),
    ("batch_txn_json_dtl", STR),
    ("batch_txn_dtl_excp_rsn_sk", INT),
)

LOOK_UP_TYP_CD = _table(
    ("look_up_typ_cd", STR),
    ("look_up_typ_cd_desc", STR),
)

LOOK_UP_TYP_VAL = _table(
    ("look_up_typ_val_sk", INT),
    ("look_up_typ_cd", STR),
    ("look_up_typ_val", STR),
    ("look_up_typ_val_desc", STR),
)

EXCEPTION_EVENTS = _table(
    ("event_sk", LONG),
    ("batch_config_sk", LONG),
    ("target", STR),
    ("extracttimestamp", STR),
    ("exception_type", STR),
    ("event_message", STR),
    ("event_ts", TS),
    ("received_ts", TS),
    audit=False,
)

BATCH_TXN_LOG = _table(
    ("change_sk", LONG),
    ("change_op", STR),
    ("change_ts", TS),
    ("batch_txn_sk", LONG),
    ("batch_config_sk", LONG),
    ("batch_txn_sts_sk", INT),
    ("batch_txn_data_extract_dt", TS),
    ("batch_txn_wndw_bgn_dt", TS),
    ("batch_txn_wndw_end_dt", TS),
    ("batch_txn_max_wait_hours", INT),
    ("received_ts", TS),
    audit=False,
)

MONITOR_TICKS = _table(("tick_sk", LONG), ("tick_ts", TS), audit=False)

# Declared schema of every table the library reads, by table name.
TABLES: dict[str, T.StructType] = {
    "batch_config": BATCH_CONFIG,
    "batch_config_dtl": BATCH_CONFIG_DTL,
    "batch_txn": BATCH_TXN,
    "batch_txn_dtl": BATCH_TXN_DTL,
    "look_up_typ_cd": LOOK_UP_TYP_CD,
    "look_up_typ_val": LOOK_UP_TYP_VAL,
    "exception_events": EXCEPTION_EVENTS,
    "batch_txn_log": BATCH_TXN_LOG,
    "monitor_ticks": MONITOR_TICKS,
}

# The four control tables a monitor run reads.
CONTROL_TABLES = ("batch_config", "batch_config_dtl", "batch_txn", "batch_txn_dtl")

# Columns of the control tables that the two checks use; a staged snapshot keeps these.
MONITOR_COLUMNS: dict[str, tuple[str, ...]] = {
    "batch_config": (
        "batch_config_sk",
        "batch_config_nm",
        "batch_config_sts_sk",
        "batch_config_trgt_app",
        "batch_config_trgt_obj_nm",
        "batch_config_trgt_scrpt",
        "batch_config_alert_email_list",
        "batch_config_excp_chk_ind",
    ),
    "batch_config_dtl": ("batch_config_dtl_sk", "batch_config_sk", "batch_config_dtl_src_file_nm"),
    "batch_txn": (
        "batch_txn_sk",
        "batch_config_sk",
        "batch_txn_sts_sk",
        "batch_txn_data_extract_dt",
        "batch_txn_wndw_bgn_dt",
        "batch_txn_wndw_end_dt",
        "batch_txn_expct_file_cnt",
        "batch_txn_recv_file_cnt",
        "batch_txn_max_wait_hours",
    ),
    "batch_txn_dtl": ("batch_txn_dtl_sk", "batch_config_dtl_sk", "batch_txn_sk", "batch_config_sk"),
}

# Keys of the alert envelope, in the order they are written.
ENVELOPE_FIELDS = (
    "uuid",
    "eventMessage",
    "eventMajor",
    "eventMinor",
    "exceptionFlag",
    "exceptionType",
    "exceptionName",
    "exceptionArgument",
    "entity",
    "version",
    "subEntity",
    "retryCount",
    "extractStartTimeStamp",
    "eventTimeStamp",
    "extractEndTimeStamp",
    "btch_dtl",
)

# Default value of each envelope key; a key a builder does not set keeps it.
# "None" is four letters of text, not JSON null; subEntity is an empty object.
ENVELOPE_DEFAULTS = {
    "uuid": "None",
    "eventMessage": "None",
    "eventMajor": "BATCHING",
    "eventMinor": "None",
    "exceptionFlag": "Y",
    "exceptionType": "None",
    "exceptionName": "None",
    "exceptionArgument": "Target Trigger",
    "entity": "None",
    "version": "None",
    "subEntity": {},
    "retryCount": "None",
    "extractStartTimeStamp": "None",
    "eventTimeStamp": "None",
    "extractEndTimeStamp": "None",
    "btch_dtl": "None",
}
