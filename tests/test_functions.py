"""Scalar expressions: list and time text, deadlines, JSON Schema validation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.functions import text as TX
from feedwatch.functions.jsonschema import UnsupportedSchema, validate, validate_frame
from feedwatch.operators.lateness import sla_column


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


@pytest.mark.parametrize(
    "names, text",
    [
        ([], "[]"),
        (["a.csv", None], "['a.csv', None]"),
        (["it's.csv"], '["it\'s.csv"]'),
        (["a\\b"], "['a\\\\b']"),
        (["both'\"q"], "['both\\'\"q']"),
        ([" lead", "ünï"], "[' lead', 'ünï']"),
    ],
)
def test_format_name_list(spark, names, text):
    schema = T.StructType([T.StructField("n", T.ArrayType(T.StringType()))])
    assert one(spark, TX.format_name_list("n"), [(names,)], schema) == [text]


def test_format_name_list_matches_python_repr(spark):
    names = ["a", "b'c", 'd"e', "f'g\"h", "back\\slash", "tab\tkept"]
    schema = T.StructType([T.StructField("n", T.ArrayType(T.StringType()))])
    got = one(spark, TX.format_name_list("n"), [(names[:5],)], schema)[0]
    assert got == repr(names[:5])


@pytest.mark.parametrize(
    "value, text",
    [
        (datetime(2024, 1, 1), "2024-01-01 00:00:00"),
        (datetime(2024, 1, 1, 0, 0, 0, 120000), "2024-01-01 00:00:00.120000"),
        (datetime(2024, 1, 1, 0, 0, 0, 1), "2024-01-01 00:00:00.000001"),
        (None, "None"),
    ],
)
def test_format_timestamp(spark, value, text):
    schema = T.StructType([T.StructField("t", T.TimestampNTZType())])
    assert one(spark, TX.format_timestamp("t"), [(value,)], schema) == [text]


def test_times_ignore_session_zone(spark):
    schema = T.StructType([T.StructField("t", T.TimestampNTZType())])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; the stored wall clock prints.
        rows = [(datetime(2024, 3, 10, 2, 30),)]
        assert one(spark, TX.format_timestamp("t"), rows, schema) == ["2024-03-10 02:30:00"]
        assert one(spark, TX.event_time_text("t"), [(datetime(2024, 3, 10, 2, 30, 5, 999999),)], schema) == [
            "2024-03-10 02:30:05"
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sla_with_fractional_hours(spark):
    schema = T.StructType([T.StructField("batch_txn_wndw_end_dt", T.TimestampNTZType()),
                           T.StructField("batch_txn_max_wait_hours", T.DoubleType())])
    got = one(spark, sla_column(), [(datetime(2024, 1, 1), 1.5), (datetime(2024, 1, 1), None)], schema)
    assert got == [datetime(2024, 1, 1, 1, 30), None]


K_SCHEMA = {"type": "object", "required": ["k"], "properties": {"k": {"type": "integer"}}}


@pytest.mark.parametrize(
    "doc, ok",
    [
        ('{"k":1}', True),
        ('{"k":1.0}', True),
        ('{"k":1e3}', True),
        ('  {"k": -3}  ', True),
        ('{"k":"1"}', False),
        ('{"k":1.5}', False),
        ('{"k":true}', False),
        ('{"k":null}', False),
        ("{}", False),
        ("{bad", False),
        ('{"k":1} trailing', False),
        ('{"k":1}{"k":2}', False),
        ('{"k":1},{"k":2}', False),
        ("[1]", False),
        (None, False),
    ],
)
def test_integer_rule(spark, doc, ok):
    df = spark.createDataFrame([(doc,)], "j string")
    valid, error = validate(F.col("j"), K_SCHEMA)
    row = df.select(valid.alias("v"), error.alias("e")).first()
    assert row["v"] is ok
    assert (row["e"] is None) is ok
    framed = validate_frame(df, "j", K_SCHEMA).first()
    assert framed["is_valid"] is ok and (framed["error"] is None) is ok


def test_other_keywords(spark):
    schema = {
        "type": "object",
        "properties": {
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^[a-z]+$"},
            "n": {"type": "number", "minimum": 0, "exclusiveMaximum": 10},
            "e": {"enum": ["x", 1]},
            "c": {"const": True},
            "arr": {"type": "array", "items": {"type": "integer"}, "minItems": 1},
            "any": {"anyOf": [{"type": "string"}, {"type": "null"}]},
            "one": {"oneOf": [{"type": "integer"}, {"type": "number"}]},
            "no": {"not": {"type": "string"}},
        },
        "additionalProperties": False,
    }
    cases = [
        ('{"s":"ab","n":5,"e":"x","c":true,"arr":[1,2],"any":null,"one":1.5,"no":1}', True),
        ('{"s":"a"}', False),
        ('{"s":"abcd"}', False),
        ('{"s":"AB"}', False),
        ('{"s":"ab\\n"}', False),
        ('{"n":10}', False),
        ('{"n":-1}', False),
        ('{"e":"y"}', False),
        ('{"c":false}', False),
        ('{"arr":[]}', False),
        ('{"arr":[1.5]}', False),
        ('{"any":1}', False),
        ('{"one":1}', False),
        ('{"no":"s"}', False),
        ('{"extra":1}', False),
    ]
    df = spark.createDataFrame(cases, "j string, want boolean")
    out = validate_frame(df, "j", schema).collect()
    assert [(r["j"], r["is_valid"]) for r in out] == [(j, w) for j, w in cases]


def test_unknown_keyword_raises():
    with pytest.raises(UnsupportedSchema):
        validate(F.col("j"), {"type": "object", "dependentRequired": {}})


def test_recommended_settings_keep_given_values(spark):
    from feedwatch.session import RECOMMENDED_CONF, apply_recommended

    given = spark.sparkContext.getConf()
    apply_recommended(spark)
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            assert spark.conf.get(key) == value
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_exception_envelope_fields(spark):
    """Every field of the envelopes of made-up exception messages."""
    from feedwatch import schemas
    from feedwatch.plans.exceptions import exception_envelope

    feeds = spark.createDataFrame([(7, "orders", "T_ORDERS")], "batch_config_sk long, batch_config_nm string, batch_config_trgt_obj_nm string")
    made = [(1, 7, "CTRL", "2026-06-01T00:00:00Z", "System Error", "disk full"), (2, None, "CTRL", None, None, None), (3, 8, "CTRL", "N/A", "Queue Error", "x"),
            (4, 7, "ctrl", "a", "b", "c"), (5, 7, None, "a", "b", "c"), (5, 7, None, "a", "b", "c")]
    fields = {"event_sk": 0, "batch_config_sk": 1, "target": 2, "extracttimestamp": 3, "exception_type": 4, "event_message": 5}
    rows = [tuple(m[fields[f.name]] if f.name in fields else None for f in schemas.EXCEPTION_EVENTS.fields) for m in made]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.EXCEPTION_EVENTS.fields)
    found = [(r["event_sk"], r["env"].asDict()) for r in exception_envelope(spark.createDataFrame(rows, schema), feeds, "2026-07-01 12:30:00").collect()]
    assert sorted(k for k, _ in found) == [1, 2, 3, 4, 5, 5]
    envelopes = dict(found)
    ids = [env.pop("uuid") for _, env in found[:]]
    assert len({i for i in ids if i != "None"}) == 3 and ids.count("None") == 3
    told = ("eventMinor", "entity", "exceptionType", "eventMessage", "exceptionName", "extractStartTimeStamp", "eventTimeStamp")
    want = {1: ("orders", "T_ORDERS", "System Error", "disk full", "disk full", "2026-06-01T00:00:00Z", "2026-07-01 12:30:00"),
            2: (None, None, None, None, None, None, "2026-07-01 12:30:00"), 3: (None, None, "Queue Error", "x", "x", "N/A", "2026-07-01 12:30:00"),
            4: ("None",) * 7, 5: ("None",) * 7}
    assert {k: tuple(env[name] for name in told) for k, env in envelopes.items()} == want
    rest = {name: value for name, value in schemas.ENVELOPE_DEFAULTS.items() if name not in (*told, "uuid", "subEntity")}
    assert all({name: env[name] for name in rest} == rest and env["subEntity"] == {} for env in envelopes.values())
