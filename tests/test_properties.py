"""The checks on random small tables against plain-Python versions of their rules.

Tables are generated with few feeds and keys, so repeats, NULL keys, ties,
unexpected and duplicate receipts occur often. The rows are made up.
"""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedwatch.operators import completeness as C
from feedwatch.operators import lateness as L
from feedwatch.plans import alerts as AL
from fixtures import batch, edge_tables, entry, feed, receipt

AS_OF = datetime(2024, 6, 1)
CUTOFF = AS_OF - timedelta(days=65)
OPEN, DONE = 100011, 100012

feeds_st = st.lists(st.tuples(st.integers(1, 4), st.booleans(), st.sampled_from(["Y", "N", None, "y"])),
                    max_size=4, unique_by=lambda t: t[0])
manifest_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(1, 4),
                                 st.sampled_from(["a", "b", None, "c'd"])), max_size=10)
batches_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.integers(1, 4),
                                st.sampled_from([OPEN, DONE]), st.integers(0, 200),
                                st.one_of(st.none(), st.integers(0, 48))), max_size=10)
receipts_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(1, 8), st.integers(1, 4)),
                       max_size=14)


def build(spark, feeds, manifest, batches, receipts):
    day0 = datetime(2024, 1, 1)
    return edge_tables(
        spark,
        feeds=[feed(f, active=a, flag=g) for f, a, g in feeds],
        manifest=[entry(k, f, n) for k, f, n in manifest],
        batches=[batch(k, f, s, day0 + timedelta(days=d), wait=w) for k, f, s, d, w in batches],
        receipts=[receipt(i, k, b, f) for i, (k, b, f) in enumerate(receipts)],
    )


def brute_missing(manifest, batches, receipts):
    open_keys = {k for k, f, s, d, w in batches if s == OPEN}
    open_feeds = {f for k, f, s, d, w in batches if s == OPEN}
    got = {(f, k) for k, b, f in receipts if b in open_keys and k is not None}
    return Counter((f, k, n) for k, f, n in manifest if f in open_feeds and (k is None or (f, k) not in got))


def brute_delayed(feeds, batches):
    monitored = {f for f, a, g in feeds if a and g == "Y"}
    day0 = datetime(2024, 1, 1)
    out = Counter()
    for f in monitored:
        rows = [b for b in batches if b[1] == f]
        if not rows:
            continue
        if any(b[0] is None for b in rows):
            latest = [b for b in rows if b[0] is None]
        else:
            top = max(b[0] for b in rows)
            latest = [b for b in rows if b[0] == top]
        for k, _, s, d, w in latest:
            if w is not None and day0 + timedelta(days=d, hours=w) < CUTOFF:
                out[f] += 1
    return out


def brute_rank(batches):
    out = Counter()
    for k, f, *_ in batches:
        earlier = sum(1 for k2, f2, *_ in batches if f2 == f and (
            (k2 is None and k is not None) or (k2 is not None and k is not None and k2 > k)))
        out[(f, k, 1 + earlier)] += 1
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(feeds_st, manifest_st, batches_st, receipts_st)
def test_missing_files_match_rule(spark, feeds, manifest, batches, receipts):
    t = build(spark, feeds, manifest, batches, receipts)
    got = C.missing_files(t.batch_config_dtl, t.batch_txn_dtl, C.open_batches(t.batch_txn)).collect()
    assert Counter(tuple(r) for r in got) == brute_missing(manifest, batches, receipts)


@SETTINGS
@given(feeds_st, manifest_st, batches_st, receipts_st)
def test_alert_counts_match_rule(spark, feeds, manifest, batches, receipts):
    t = build(spark, feeds, manifest, batches, receipts)
    rows = AL.union_alerts(t, AS_OF).collect()
    missing = brute_missing(manifest, batches, receipts)
    open_feeds = {f for k, f, s, d, w in batches if s == OPEN} & {f for _, f, _ in manifest}
    opened = {r["batch_config_sk"]: r["message"] for r in rows if r["alert_kind"] == "open"}
    assert set(opened) == open_feeds
    for f in open_feeds:
        n = sum(c for (ff, _, _), c in missing.items() if ff == f)
        assert f" waiting for {n} file(s) " in opened[f]
    delayed = Counter(r["batch_config_sk"] for r in rows if r["alert_kind"] == "delayed")
    assert delayed == brute_delayed(feeds, batches)


@SETTINGS
@given(batches_st)
def test_rank_matches_rule(spark, batches):
    t = build(spark, [], [], batches, [])
    got = L.rank_batches(t.batch_txn, block=3).select("batch_config_sk", "batch_txn_sk", "batch_rank").collect()
    assert Counter(tuple(r) for r in got) == brute_rank(batches)


@SETTINGS
@given(feeds_st, manifest_st, batches_st, receipts_st, st.integers(1, 5))
def test_row_order_and_partitioning_change_nothing(spark, feeds, manifest, batches, receipts, parts):
    t = build(spark, feeds, manifest, batches, receipts)
    shuffled = type(t)(*[df.repartition(parts).sortWithinPartitions(df.columns[-1]) for _, df in t.items()])
    a = AL.union_alerts(t, AS_OF).select("alert_kind", "batch_config_sk", "message").collect()
    b = AL.union_alerts(shuffled, AS_OF).select("alert_kind", "batch_config_sk", "message").collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


@pytest.mark.parametrize("later_days", [1, 30])
def test_later_run_never_clears_a_delay(spark, later_days):
    t = edge_tables(spark)
    now = {r["batch_config_sk"] for r in L.delayed_batches(t.batch_config, t.batch_txn, AS_OF).collect()}
    later = {r["batch_config_sk"] for r in L.delayed_batches(
        t.batch_config, t.batch_txn, AS_OF + timedelta(days=later_days)).collect()}
    assert now <= later


# Times on a few days with repeats, so points and probes share times and days.
times_st = st.one_of(st.none(), st.builds(lambda d, h: datetime(2024, 1, 1) + timedelta(days=d, hours=h),
                                          st.integers(0, 3), st.sampled_from([0, 6, 23])))


@SETTINGS
@given(st.lists(st.tuples(times_st, st.integers(0, 3)), max_size=12), st.lists(times_st, max_size=6),
       st.booleans())
def test_sum_before_matches_plain_counts(spark, points, probes, inclusive):
    from pyspark.sql import types as T

    from feedwatch.operators.running import sum_before

    p = spark.createDataFrame(points, T.StructType([T.StructField("t", T.TimestampNTZType()),
                                                    T.StructField("w", T.IntegerType())]))
    q = spark.createDataFrame([(i, t) for i, t in enumerate(probes)],
                              T.StructType([T.StructField("id", T.IntegerType()),
                                            T.StructField("t", T.TimestampNTZType())]))
    got = {r["id"]: r["w"] for r in sum_before(p, q, ["w"], inclusive=inclusive).collect()}
    want = {}
    for i, t in enumerate(probes):
        if t is None:
            want[i] = None
        else:
            want[i] = sum(w for pt, w in points if pt is not None and (pt <= t if inclusive else pt < t))
    assert got == want


def brute_open_batch_missing(manifest, batches, receipts):
    """Per open batch key: manifest rows of each of its feeds that no receipt of that
    batch and feed matched, summed over the key's feeds."""
    pairs = {(k, f) for k, f, s, d, w in batches if s == OPEN and k is not None}
    out = Counter()
    for k, f in pairs:
        got = {e for e, b, rf in receipts if b == k and rf == f and e is not None}
        out[k] += sum(1 for e, mf, n in manifest if mf == f and (e is None or e not in got))
    return out


@SETTINGS
@given(feeds_st, manifest_st, batches_st, receipts_st)
def test_open_batch_age_missing_match_rule(spark, feeds, manifest, batches, receipts):
    from feedwatch.operators import audit as A

    t = build(spark, feeds, manifest, batches, receipts)
    got = A.open_batch_age(t.batch_config_dtl, t.batch_txn_dtl, t.batch_txn, AS_OF).collect()
    want = brute_open_batch_missing(manifest, batches, receipts)
    assert Counter({r["batch_txn_sk"]: r["missing_files"] for r in got if r["missing_files"]}) == +want
    keys = {(k, f) for k, f, s, d, w in batches if s == OPEN and k is not None}
    assert sorted((r["batch_txn_sk"], r["batch_config_sk"]) for r in got) == sorted(keys)
