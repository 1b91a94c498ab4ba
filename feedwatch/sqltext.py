"""Shared pieces of the reference SQL kept beside each query.

The reference SQL states a query's result in the DuckDB dialect over views named
after the tables; tests run it next to the Spark plan and compare the rows.
Templates name their parameters in braces, and :func:`fill_sql` substitutes only
those names, so other braces (struct literals) are left alone.
"""

from __future__ import annotations

from feedwatch.codes import DEFAULT_CODES, DEFAULT_GRACE_DAYS, MonitorCodes
from feedwatch.session import as_of_text


def fill_sql(template: str, as_of=None, grace_days: int = DEFAULT_GRACE_DAYS,
             codes: MonitorCodes = DEFAULT_CODES) -> str:
    values = {
        "{open}": str(codes.batch_open),
        "{active}": str(codes.feed_active),
        "{flag}": codes.check_flag_on.replace("'", "''"),
        "{grace_days}": str(int(grace_days)),
    }
    if as_of is not None:
        values["{as_of}"] = f"TIMESTAMP '{as_of_text(as_of)}'"
    for key, value in values.items():
        template = template.replace(key, value)
    return template


def ts_text(col: str) -> str:
    """A timestamp as alert text: seconds, plus microseconds when not zero, or None."""
    return (
        f"CASE WHEN {col} IS NULL THEN 'None' "
        f"WHEN epoch_us({col}) % 1000000 = 0 THEN strftime({col}, '%Y-%m-%d %H:%M:%S') "
        f"ELSE strftime({col}, '%Y-%m-%d %H:%M:%S.%f') END"
    )


def text_or_none(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'None')"


def name_list(col: str) -> str:
    """A list of names printed as the alert text shows lists."""
    quoted = (
        "CASE WHEN x IS NULL THEN 'None' "
        "WHEN contains(x, '''') AND NOT contains(x, '\"') THEN '\"' || replace(x, '\\', '\\\\') || '\"' "
        "ELSE '''' || replace(replace(x, '\\', '\\\\'), '''', '\\''') || '''' END"
    )
    return f"'[' || array_to_string(list_transform({col}, lambda x: {quoted}), ', ') || ']'"
