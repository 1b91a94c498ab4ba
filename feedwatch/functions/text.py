"""Column expressions that print values the way alert text shows them.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation. Timestamps are printed by casting the wall-clock ``TIMESTAMP_NTZ``
value to text, never through ``date_format``, which would apply the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_TEXT = "None"

# Sentences of the two alerts; each ``%s`` takes one value in the order listed in
# the builder below.
OPEN_TEMPLATE = (
    "Feed %s has an open batch waiting for %s file(s) %s (extract time %s); "
    "workflow %s on %s has not started."
)
DELAY_TEMPLATE = (
    "Feed %s last loaded extract %s and its next files were due by %s; "
    "workflow %s on %s has not started."
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_none(c: Column | str) -> Column:
    """The value as text, or ``None`` when it is NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(NONE_TEXT))


def format_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` when the microseconds are not zero;
    ``None`` for NULL.

    Casting a ``TIMESTAMP_NTZ`` to text trims trailing zeros of the fraction, so a
    fraction is padded back to six digits.
    """
    s = _col(c).cast("timestamp_ntz").cast("string")
    return F.coalesce(F.when(F.length(s) > 19, F.rpad(s, 26, "0")).otherwise(s), F.lit(NONE_TEXT))


def event_time_text(c: Column | str) -> Column:
    """A time as ``YYYY-MM-DD HH:MM:SS``; any fraction of a second is dropped."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def quote_name(x: Column) -> Column:
    """One list element printed as a quoted string literal.

    Single quotes enclose it, unless it holds a single quote and no double quote,
    when double quotes do. Backslashes are doubled and the enclosing quote is
    escaped; every other character is kept. NULL prints ``None``.
    """
    doubled = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    use_double = x.contains("'") & ~x.contains('"')
    return (
        F.when(x.isNull(), F.lit(NONE_TEXT))
        .when(use_double, F.concat(F.lit('"'), doubled, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), F.replace(doubled, F.lit("'"), F.lit("\\'")), F.lit("'")))
    )


def format_name_list(names: Column | str) -> Column:
    """An array of names printed as a list, ``['a', 'b']``; an empty array is ``[]``."""
    quoted = F.transform(F.coalesce(_col(names), F.array().cast("array<string>")), quote_name)
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def open_message(
    feed: Column | str,
    missing_count: Column | str,
    missing_files: Column | str,
    extract_dt: Column | str,
    workflow: Column | str,
    application: Column | str,
    template: str = OPEN_TEMPLATE,
) -> Column:
    """The open-batch sentence: feed, number and list of missing files, extract time,
    workflow and target application. NULL values print ``None``."""
    return F.format_string(
        template,
        text_or_none(feed),
        text_or_none(missing_count),
        format_name_list(missing_files),
        format_timestamp(extract_dt),
        text_or_none(workflow),
        text_or_none(application),
    )


def delay_message(
    feed: Column | str,
    extract_dt: Column | str,
    sla: Column | str,
    workflow: Column | str,
    application: Column | str,
    template: str = DELAY_TEMPLATE,
) -> Column:
    """The delayed-batch sentence: feed, last extract time, deadline, workflow and
    target application. NULL values print ``None``."""
    return F.format_string(
        template,
        text_or_none(feed),
        format_timestamp(extract_dt),
        format_timestamp(sla),
        text_or_none(workflow),
        text_or_none(application),
    )
