"""The sixteen-field alert envelope, its JSON text and alert identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwatch.codes import BUSINESS_EXCEPTION
from feedwatch.functions.text import event_time_text
from feedwatch.schemas import ENVELOPE_DEFAULTS, ENVELOPE_FIELDS
from feedwatch.session import as_of_literal

EMPTY_MAP = "map<string,string>"


def random_id() -> Column:
    """A random version-4 UUID per row, in canonical lower-case text."""
    return F.expr("uuid()")


def stable_id(*parts: Column) -> Column:
    """A repeatable identifier of the given values, shaped like a UUID.

    The values are serialised together as one JSON array, so no two different
    tuples share the text, then hashed with SHA-256; 128 bits of the hash are kept.
    """
    digest = F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def envelope(**values: Column) -> Column:
    """The envelope as a struct in wire order; keys not given keep their default."""
    fields = []
    for name in ENVELOPE_FIELDS:
        if name in values:
            value = values[name]
        elif name == "subEntity":
            value = F.create_map().cast(EMPTY_MAP)
        else:
            value = F.lit(ENVELOPE_DEFAULTS[name])
        if name == "subEntity":
            value = value.cast(EMPTY_MAP)
        else:
            value = value.cast("string")
        fields.append(value.alias(name))
    return F.struct(*fields)


def business_envelope(
    message: Column,
    feed_name: Column,
    extract_text: Column,
    application: Column,
    as_of,
    alert_id: Column | None = None,
) -> Column:
    """An open- or delayed-batch alert as a business exception.

    ``entity`` carries the target application. The feed name and application stay
    NULL when unknown, and are then written as JSON null.
    """
    return envelope(
        uuid=alert_id if alert_id is not None else random_id(),
        eventMessage=message,
        eventMinor=feed_name,
        exceptionType=F.lit(BUSINESS_EXCEPTION),
        exceptionName=message,
        entity=application,
        extractStartTimeStamp=extract_text,
        eventTimeStamp=event_time_text(as_of_literal(as_of)),
    )


def envelope_json(env: Column) -> Column:
    """Compact UTF-8 JSON of an envelope; NULL fields are written as null, not dropped."""
    return F.to_json(env, {"ignoreNullFields": "false"})
