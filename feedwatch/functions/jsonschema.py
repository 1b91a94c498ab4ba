"""JSON Schema validation of a text column, compiled into Spark column expressions.

A schema (a Python dict) is translated once on the driver into one boolean
expression per rule over the parsed ``VARIANT`` value, so validation runs as
built-in expressions on the executors with no Python per row. The supported
keywords are ``type``, ``required``, ``properties``, ``additionalProperties``,
``enum``, ``const``, ``minimum``, ``maximum``, ``exclusiveMinimum``,
``exclusiveMaximum``, ``minLength``, ``maxLength``, ``pattern``, ``items``,
``minItems``, ``maxItems``, ``allOf``, ``anyOf``, ``oneOf`` and ``not``; annotations
(``title``, ``description``, ``$schema``, ...) are ignored, and any other keyword
raises at plan time rather than being skipped silently. ``format`` is an
annotation, as in the default validator behaviour.

Numbers follow current JSON Schema: ``1.0`` is an integer, ``1.5`` is not, and
strings, booleans and null are never numbers.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ANNOTATIONS = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "format",
               "readOnly", "writeOnly", "deprecated"}
KEYWORDS = {"type", "required", "properties", "additionalProperties", "enum", "const", "minimum", "maximum",
            "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "pattern", "items", "minItems",
            "maxItems", "allOf", "anyOf", "oneOf", "not"}

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


class UnsupportedSchema(ValueError):
    """The schema uses a keyword this validator does not implement."""


def parse_document(text: Column) -> Column:
    """Parse JSON text into a VARIANT, NULL unless it is exactly one JSON value.

    ``try_parse_json`` stops after the first value and accepts text after it, so the
    text is parsed wrapped in brackets: a single value gives an array with an
    element 0 and no element 1, while a second value either breaks the array or
    becomes element 1. Text that closes the brackets itself would hide what follows it,
    so the text must also parse as the value of an object.
    """
    member = F.try_parse_json(F.concat(F.lit('{"v": '), text, F.lit("\n}")))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    return F.when(member.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull(), first)


def kind_of(s: Column) -> Column:
    """The JSON type name for a variant type string, NULL for a missing value."""
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _num(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def is_integer(s: Column, d: Column) -> Column:
    """Whether a number is integral, from its variant type string ``s`` and its value
    as a double ``d``: an integer type, a decimal of scale 0, or a floating value
    without fraction."""
    return (
        s.isin(*INT_TYPES)
        | (s.startswith("DECIMAL") & s.endswith(",0)"))
        | (s.isin("DOUBLE", "FLOAT") & (d % 1 == 0))
    )


def count_field(doc: Column, key: str) -> Column:
    """The top-level ``key`` of a parsed document (see :func:`parse_document`) as a
    BIGINT when it is a non-negative JSON integer (``1.0`` included), else NULL:
    strings, fractions, negative numbers, absent keys and documents that are not
    objects give NULL."""
    v = F.variant_get(doc, _path(key), "variant")
    s = F.schema_of_variant(v)
    d = _num(v)
    usable = (kind_of(s) == "number") & is_integer(s, d) & (d >= 0)
    return F.when(usable, F.try_variant_get(v, "$", "bigint"))


def text_field(doc: Column, key: str) -> Column:
    """The top-level ``key`` of a parsed document as text when it is a JSON string,
    else NULL (other types, absent keys, documents that are not objects)."""
    v = F.variant_get(doc, _path(key), "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


class Value:
    """A JSON value under test: the variant and the derived columns rules read. Any
    derived column not given is computed from the variant."""

    def __init__(self, v: Column, s: Column | None = None, k: Column | None = None,
                 d: Column | None = None, x: Column | None = None):
        self.v = v
        self.s = s if s is not None else F.schema_of_variant(v)
        self.k = k if k is not None else kind_of(self.s)
        self.d = d if d is not None else _num(v)
        self.x = x if x is not None else F.try_variant_get(v, "$", "string")


def _type_ok(value: Value, name: str) -> Column:
    if name == "integer":
        return (value.k == "number") & is_integer(value.s, value.d)
    if name in ("object", "array", "string", "boolean", "null", "number"):
        return value.k == name
    raise UnsupportedSchema(f"unknown type {name!r}")


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _java_pattern(pattern: str) -> str:
    # In JSON Schema (ECMA-262) '$' matches only at the very end; in Java it also
    # matches before a final line break, so a trailing '$' becomes '\z'.
    if pattern.endswith("$") and not pattern.endswith("\\$"):
        return pattern[:-1] + "\\z"
    return pattern


Rule = tuple[str, Column]


def _value(v: Column) -> Value:
    return Value(v)


def compile_rules(schema, value: Value, where: str = "$", props: dict[str, Value] | None = None) -> list[Rule]:
    """Rules of ``schema`` for ``value``, a (variant, type string) pair: a list of
    (description, passes) pairs.

    ``passes`` is never NULL for a present value; rules on a property pass when the
    property is absent (``required`` tests presence). ``props`` may supply the
    property values already computed, so they are not extracted again per rule.
    """
    if schema is True or schema == {}:
        return []
    if schema is False:
        return [(f"{where}: no value is allowed", F.lit(False))]
    unknown = set(schema) - KEYWORDS - ANNOTATIONS
    if unknown:
        raise UnsupportedSchema(f"unsupported keywords at {where}: {sorted(unknown)}")
    v, k = value.v, value.k
    rules: list[Rule] = []

    def add(desc: str, ok: Column) -> None:
        rules.append((f"{where}: {desc}", F.coalesce(ok, F.lit(False))))

    def when_kind(name: str, ok: Column) -> Column:
        return F.when(k == name, ok).otherwise(F.lit(True))

    if "type" in schema:
        types = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        ok = F.lit(False)
        for t in types:
            ok = ok | _type_ok(value, t)
        add(f"must be of type {'/'.join(types)}", ok)
    if "enum" in schema:
        texts = [json.dumps(x, separators=(",", ":")) for x in schema["enum"]]
        add("must be one of the enumerated values", F.to_json(v).isin(*texts))
    if "const" in schema:
        add("must equal the constant", F.to_json(v) == json.dumps(schema["const"], separators=(",", ":")))
    for key, op, desc in (
        ("minimum", lambda d, b: d >= b, "at least"),
        ("maximum", lambda d, b: d <= b, "at most"),
        ("exclusiveMinimum", lambda d, b: d > b, "more than"),
        ("exclusiveMaximum", lambda d, b: d < b, "less than"),
    ):
        if key in schema:
            add(f"must be {desc} {schema[key]}", when_kind("number", op(value.d, F.lit(float(schema[key])))))
    text = value.x
    if "minLength" in schema:
        add(f"must have at least {schema['minLength']} characters",
            when_kind("string", F.char_length(text) >= schema["minLength"]))
    if "maxLength" in schema:
        add(f"must have at most {schema['maxLength']} characters",
            when_kind("string", F.char_length(text) <= schema["maxLength"]))
    if "pattern" in schema:
        add(f"must match {schema['pattern']}",
            when_kind("string", text.rlike(_java_pattern(schema["pattern"]))))
    declared = schema.get("properties", {})
    children = {name: (props or {}).get(name) or _value(F.variant_get(v, _path(name), "variant"))
                for name in set(declared) | set(schema.get("required", []))}
    for name in schema.get("required", []):
        add(f"requires property {name}", when_kind("object", children[name].v.isNotNull()))
    for name, sub in declared.items():
        child = children[name]
        for desc, ok in compile_rules(sub, child, f"{where}.{name}"):
            rules.append((desc, F.when((k == "object") & child.v.isNotNull(), ok).otherwise(F.lit(True))))
    extra = schema.get("additionalProperties", True)
    if extra is not True:
        obj = F.try_variant_get(v, "$", "map<string,variant>")
        names = list(declared)
        others = F.filter(F.map_keys(obj), lambda key: ~key.isin(*names) if names else F.lit(True))
        if extra is False:
            add("allows no other properties", when_kind("object", F.size(others) == 0))
        else:
            sub_ok = _all_rules(extra, f"{where}.*")
            add("other properties must match their schema",
                when_kind("object", F.forall(others, lambda key: sub_ok(F.element_at(obj, key)))))
    arr = F.try_variant_get(v, "$", "array<variant>")
    if "items" in schema:
        item_ok = _all_rules(schema["items"], f"{where}[]")
        add("items must match their schema", when_kind("array", F.forall(arr, item_ok)))
    if "minItems" in schema:
        add(f"must have at least {schema['minItems']} items", when_kind("array", F.size(arr) >= schema["minItems"]))
    if "maxItems" in schema:
        add(f"must have at most {schema['maxItems']} items", when_kind("array", F.size(arr) <= schema["maxItems"]))
    for sub in schema.get("allOf", []):
        rules.extend(compile_rules(sub, value, where, props))
    if "anyOf" in schema:
        ok = F.lit(False)
        for sub in schema["anyOf"]:
            ok = ok | _all_rules(sub, where)(v)
        add("must match at least one schema of anyOf", ok)
    if "oneOf" in schema:
        hits = F.lit(0)
        for sub in schema["oneOf"]:
            hits = hits + _all_rules(sub, where)(v).cast("int")
        add("must match exactly one schema of oneOf", hits == 1)
    if "not" in schema:
        add("must not match the schema of not", ~_all_rules(schema["not"], where)(v))
    return rules


def _all_rules(schema, where: str) -> Callable[[Column], Column]:
    def ok(v: Column) -> Column:
        result = F.lit(True)
        for _, passes in compile_rules(schema, _value(v), where):
            result = result & passes
        return result

    return ok


def _combine(rules: list[Rule], doc: Column) -> tuple[Column, Column]:
    error = F.when(doc.isNull(), F.lit("not a single well-formed JSON document"))
    for desc, passes in rules:
        error = error.when(~passes, F.lit(desc))
    return error.isNull(), error


def validate(text: Column, schema: dict) -> tuple[Column, Column]:
    """``(is_valid, error)`` columns for JSON text, as plain expressions.

    Valid exactly when the text is one well-formed JSON value satisfying every
    rule; ``error`` names the first failed rule and is NULL for valid documents.
    Prefer :func:`validate_frame` on large tables: it parses each document once.
    """
    doc = parse_document(text)
    return _combine(compile_rules(schema, _value(doc)), doc)


def validate_frame(df: DataFrame, text_col: str, schema: dict, valid_col: str = "is_valid",
                   error_col: str = "error") -> DataFrame:
    """``df`` with ``valid_col`` and ``error_col`` for the JSON text in ``text_col``.

    The document, its type and each top-level property's value and type are
    computed once, in their own projections, and every rule reads those columns;
    this keeps the per-row work to one parse however many rules the schema has.
    """
    names = list(dict.fromkeys(list(schema.get("properties", {})) + list(schema.get("required", []))))
    staged = df.withColumn("__doc", parse_document(F.col(text_col)))
    staged = staged.select(
        "*",
        F.schema_of_variant(F.col("__doc")).alias("__doc_t"),
        *[F.variant_get(F.col("__doc"), _path(n), "variant").alias(f"__p{i}") for i, n in enumerate(names)],
    )
    staged = staged.select(
        "*",
        kind_of(F.col("__doc_t")).alias("__doc_k"),
        *[F.schema_of_variant(F.col(f"__p{i}")).alias(f"__t{i}") for i in range(len(names))],
        *[_num(F.col(f"__p{i}")).alias(f"__d{i}") for i in range(len(names))],
        *[F.try_variant_get(F.col(f"__p{i}"), "$", "string").alias(f"__x{i}") for i in range(len(names))],
    )
    staged = staged.select("*", *[kind_of(F.col(f"__t{i}")).alias(f"__k{i}") for i in range(len(names))])
    props = {
        n: Value(F.col(f"__p{i}"), F.col(f"__t{i}"), F.col(f"__k{i}"), F.col(f"__d{i}"), F.col(f"__x{i}"))
        for i, n in enumerate(names)
    }
    doc = Value(F.col("__doc"), F.col("__doc_t"), F.col("__doc_k"), F.lit(None).cast("double"),
                F.lit(None).cast("string"))
    ok, error = _combine(compile_rules(schema, doc, props=props), F.col("__doc"))
    helpers = ["__doc", "__doc_t", "__doc_k"] + [
        f"__{p}{i}" for p in "ptdxk" for i in range(len(names))
    ]
    return staged.select("*", ok.alias(valid_col), error.alias(error_col)).drop(*helpers)


# The JSON payload every receipt carries: the file's name, record count, size in
# bytes and MD5 checksum are required; other keys may hold anything.
RECEIPT_PAYLOAD_SCHEMA = {
    "type": "object",
    "required": ["file_name", "record_count", "file_size_bytes", "checksum_md5"],
    "properties": {
        "file_name": {"type": "string", "minLength": 1},
        "record_count": {"type": "integer", "minimum": 0},
        "file_size_bytes": {"type": "integer", "minimum": 0},
        "checksum_md5": {"type": "string", "pattern": "^[0-9a-f]{32}$"},
    },
}


# Reference SQL for the receipt payload rule in the DuckDB dialect, stated with
# DuckDB's own JSON functions; the tests compare it with the compiled columns.
RECEIPT_PAYLOAD_VALID_SQL = """
WITH p AS (SELECT batch_txn_dtl_sk, batch_txn_json_dtl AS j,
                  coalesce(json_valid(batch_txn_json_dtl), false) AS ok FROM batch_txn_dtl),
q AS (SELECT batch_txn_dtl_sk, ok,
             CASE WHEN ok THEN json_type(j) END AS t,
             CASE WHEN ok THEN json_type(j, '$.file_name') END AS fn_t,
             CASE WHEN ok THEN json_extract_string(j, '$.file_name') END AS fn,
             CASE WHEN ok THEN json_type(j, '$.record_count') END AS rc_t,
             CASE WHEN ok THEN json_extract(j, '$.record_count') END AS rc,
             CASE WHEN ok THEN json_type(j, '$.file_size_bytes') END AS fs_t,
             CASE WHEN ok THEN json_extract(j, '$.file_size_bytes') END AS fs,
             CASE WHEN ok THEN json_type(j, '$.checksum_md5') END AS ck_t,
             CASE WHEN ok THEN json_extract_string(j, '$.checksum_md5') END AS ck
      FROM p)
SELECT batch_txn_dtl_sk,
       coalesce(ok AND t = 'OBJECT'
         AND fn_t = 'VARCHAR' AND length(fn) >= 1
         AND rc_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(rc AS DOUBLE) = floor(CAST(rc AS DOUBLE))
             AND CAST(rc AS DOUBLE) >= 0
         AND fs_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(fs AS DOUBLE) = floor(CAST(fs AS DOUBLE))
             AND CAST(fs AS DOUBLE) >= 0
         AND ck_t = 'VARCHAR' AND regexp_full_match(ck, '[0-9a-f]{32}'), false) AS is_valid
FROM q
"""
