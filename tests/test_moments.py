"""Delays judged by the batches as they stood at each tick, against batches rebuilt tick by
tick in plain Python. All rows are made up for the tests."""

import random
from datetime import datetime, timedelta

from compare import bag, diff
from feedwatch.operators import moments as M

START = datetime(2026, 1, 1)
COLUMNS = "change_sk long, change_op string, change_ts timestamp_ntz, batch_txn_sk long, batch_config_sk long, batch_txn_wndw_end_dt timestamp_ntz, batch_txn_max_wait_hours int"


def rebuilt(changes, ticks, monitored, grace):
    """Delays found by rebuilding all batches at every tick."""
    times, delays, standing, slas = sorted(set(ticks)), [], {}, {}
    for tick in [*times, None]:
        batches = {}
        for key, op, at, batch, feed, end, wait in sorted(set(changes), key=lambda c: c[0]):
            if tick and at <= tick:
                batches[batch] = None if op == "D" else (feed, end, wait)
        latest = {}
        for batch, row in sorted(batches.items()):
            if row:
                latest[row[0]] = row[1] + timedelta(hours=row[2]) if row[2] is not None else None
        late = {f: sla for f, sla in latest.items() if f in monitored and sla and tick and sla < tick - timedelta(days=grace)}
        for feed in set(standing) - set(late):
            delays.append((feed, *standing.pop(feed), tick))
        for feed, sla in late.items():
            standing[feed] = (standing.get(feed, (tick,))[0], tick)
            slas.setdefault((feed, standing[feed][0]), sla)
    return [(f, first, last, cleared, slas[f, first]) for f, first, last, cleared in delays]


def test_delays_appear_and_clear_as_batches_come_and_go(spark):
    rng = random.Random(4)
    ticks = [START + timedelta(hours=rng.randrange(24 * 40)) for _ in range(70)]
    changes, key = [], 0
    for batch in range(120):
        feed, opened = rng.randrange(9), rng.randrange(24 * 40)
        for n in range(rng.randrange(1, 5)):
            key += 1
            op = "I" if n == 0 else "D" if rng.random() < 0.2 else "U"
            # Commit times may fall behind those of earlier changes.
            at = START + timedelta(hours=opened + n * rng.randrange(-5, 60))
            wait = None if rng.random() < 0.05 else rng.randrange(120)
            changes.append((key, op, at, batch, feed, START + timedelta(hours=opened - rng.randrange(20)), wait))
    changes += changes[:20]
    rng.shuffle(changes)
    feeds = spark.createDataFrame([(f, 100003 if f else 100004, "Y") for f in range(8)], "batch_config_sk long, batch_config_sts_sk int, batch_config_excp_chk_ind string")
    tick_rows = spark.createDataFrame([(t,) for t in [*ticks, *ticks[:3], None]], "tick_ts timestamp_ntz")
    got = bag(M.delay_history(feeds, spark.createDataFrame(changes, COLUMNS), tick_rows, grace_days=0).collect())
    want = bag(rebuilt(changes, ticks, set(range(1, 8)), 0))
    assert got == want, diff(got, want)
    assert sum(r[3] is not None for r in want) > 10 and any(r[3] is None for r in want)


def test_no_ticks_or_no_changes_give_no_delays(spark):
    feeds = spark.createDataFrame([(1, 100003, "Y")], "batch_config_sk long, batch_config_sts_sk int, batch_config_excp_chk_ind string")
    ticks = spark.createDataFrame([(START,)], "tick_ts timestamp_ntz")
    changes = spark.createDataFrame([(1, "I", START, 1, 1, START - timedelta(days=99), 0)], schema=COLUMNS)
    assert M.delay_history(feeds, changes, ticks).count() == 1
    assert M.delay_history(feeds, changes.limit(0), ticks).count() == M.delay_history(feeds, changes, ticks.limit(0)).count() == 0
