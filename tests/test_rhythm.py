"""Reports on the rhythm of feeds and on recurring exceptions, on rows made up for the tests
and against plain Python."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from compare import bag, norm
from conftest import data_dir
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.operators import rhythm as R
from feedwatch.operators.components import linked_groups
from feedwatch.operators.running import medians
from feedwatch.operators.templates import exception_templates
from feedwatch.sources.tables import read_table

START = datetime(2026, 1, 1)


def at(hours):
    return START + timedelta(hours=hours)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_medians_whatever_the_block(spark, block):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, None]), rng.choice([0, 0, 5, -3, rng.randint(-50, 50)])) for _ in range(301)] + [(3, 9), (4, None), (5, 1), (5, 4)]
    values = defaultdict(list)
    for feed, value in rows:
        values[feed].append(value)
    got = medians(spark.createDataFrame(rows, "feed long, value long"), ["feed"], "value", block)
    assert {r["feed"]: r["median"] for r in got.collect()} == {feed: statistics.median(v) for feed, v in values.items() if v != [None]}


def test_silent_feeds_by_their_own_rhythm(spark):
    feeds = spark.createDataFrame([(k, 100003, "Y") for k in (1, 2, 3, 5)] + [(4, 100003, "N")], "batch_config_sk long, batch_config_sts_sk int, batch_config_excp_chk_ind string")
    # Feed 1 loads daily, one of them twice; 2 weekly; 3 once; 4 is not monitored; 5 only misses its next load.
    ends = [(1, 0), (1, 24), (1, 24), (1, 48), (1, 500), (2, 0), (2, 168), (3, 0), (4, 0), (4, 1), (5, 0), (5, 50)]
    batches = spark.createDataFrame([(f, at(h)) for f, h in ends], "batch_config_sk long, batch_txn_wndw_end_dt timestamp_ntz")
    got = bag(R.silent_feeds(feeds, batches, at(100)).collect())
    assert got == bag([(1, at(48), 24.0, 52.0, 2), (5, at(50), 50.0, 50.0, 1)])
    assert R.silent_feeds(feeds, batches.limit(0), at(100)).count() == 0


def delayed(spark, hours_by_day):
    """A batch for each day with three receipts, one of them very late and one repeated."""
    batches = [(feed * 1000 + day, at(24 * day)) for feed, hours in hours_by_day.items() for day in range(len(hours))]
    receipts = [(batch * 10 + i, batch, feed, at(24 * day + late)) for feed, hours in hours_by_day.items() for day, hour in enumerate(hours)
                for batch in [feed * 1000 + day] for i, late in [(0, hour), (0, hour), (1, hour), (2, hour + 90)]]
    return (spark.createDataFrame(batches, "batch_txn_sk long, batch_txn_wndw_end_dt timestamp_ntz"),
            spark.createDataFrame(receipts, "batch_txn_dtl_sk long, batch_txn_sk long, batch_config_sk long, crt_dttm timestamp_ntz"))


def test_planted_shifts_are_found(spark):
    days = {1: [1] * 9 + [5] * 12, 2: [5] * 9 + [1] * 12, 3: [2] * 14, 4: [2] * 13, 5: [1, 3] * 12}
    got = {r[0]: norm(r)[1:] for r in R.arrival_delay_shift(*delayed(spark, days)).collect()}
    assert got[1] == (at(9 * 24).date(), 1.0, 5.0, 1.0, True)
    assert got[2] == (at(9 * 24).date(), 5.0, 1.0, 1.0, False)
    assert got[3] == (at(7 * 24).date(), 2.0, 2.0, 0.0, False)
    assert 4 not in got and not got[5][-1] and got[5][3] < 0.1


def missed(spark, late, apart=1):
    """Changes that open a batch for each feed and late day, never completed; days lie ``apart`` days from each other."""
    rows = [(feed * 100 + day, "I", at(0), feed * 100 + day, feed, 100011, at(24 * day * apart), 1) for feed, days in late.items() for day in days]
    schema = ("change_sk long, change_op string, change_ts timestamp_ntz, batch_txn_sk long, batch_config_sk long, batch_txn_sts_sk int, "
              "batch_txn_wndw_end_dt timestamp_ntz, batch_txn_max_wait_hours int")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("min_days, min_share, apart", [(2, 0.5, 1), (3, 0.5, 1), (3, 0.3, 1), (4, 0.9, 1), (3, 0.5, 9), (3, 0.5, 64)])
def test_feeds_late_together_equal_all_pairs(spark, min_days, min_share, apart):
    rng = random.Random(7)
    # Groups of feeds with a common cause and days of their own; one day hits every feed.
    causes = [rng.sample(range(60), rng.randint(3, 20)) for _ in range(6)]
    late = {feed: {30} | {d for d in causes[feed % 6] if rng.random() < 0.8} | set(rng.sample(range(60), feed % 5)) for feed in range(50)}
    want = []
    for a in late:
        for b in range(a + 1, 50):
            both, either = len(late[a] & late[b]), len(late[a] | late[b])
            if both >= min_days and both / either >= min_share:
                want.append((a, b, len(late[a]), len(late[b]), both, both / either))
    got = R.feeds_late_together(missed(spark, late, apart), at(24 * 90 * apart), min_days, min_share)
    assert bag(got.collect()) == bag(want) and want


def shuffled_rows(plan):
    """Rows that the exchanges of an executed plan have written."""
    written, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    own = written.get().value() if written.isDefined() and "Exchange" in plan.nodeName() else 0
    return own + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_pairs_of_late_feeds_are_not_shuffled(spark):
    moved = {}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for feeds in (60, 120):
            got = R.feeds_late_together(missed(spark, {feed: [1, 2, 3, 4] for feed in range(feeds)}), at(24 * 90))
            assert len(got.collect()) == feeds * (feeds - 1) // 2
            moved[feeds] = shuffled_rows(got._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < moved[120] <= 2.1 * moved[60]


def test_groups_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    root = {}
    for node in {n for link in links for n in link if link[0] != link[1]}:
        reached, new = {node}, {node}
        while new:
            new = {b for a, b in links + [(b, a) for a, b in links] if a in new} - reached
            reached |= new
        root[node] = min(reached)
    names = [(f"{a:03}", f"{b:03}") for a, b in links]
    assert {int(r["node"]): int(r["root"]) for r in linked_groups(spark.createDataFrame(names, "a string, b string")).collect()} == root
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_templates(events):
    """Templates by comparing every two wordings."""
    seen = {e["event_sk"]: e for e in events if e["event_message"] and e["event_message"].strip(" \t\n\r")}
    wording = lambda e: tuple("<*>" if any(c in "0123456789" for c in w) else w for w in e["event_message"].replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w)
    groups = []
    for words in {wording(e) for e in seen.values()}:
        near = [g for g in groups if any(len(o) == len(words) >= 3 and sum(x != y for x, y in zip(o, words)) == 1 for o in g)]
        groups = [g for g in groups if g not in near] + [[words, *[o for g in near for o in g]]]
    template = {words: " ".join(w[0] if len(set(w)) == 1 else "<*>" for w in zip(*g)) for g in groups for words in g}
    rows = defaultdict(list)
    for e in seen.values():
        rows[template[wording(e)]].append(e)
    return [(t, len(es), len({e["batch_config_sk"] for e in es} - {None}), min(e["event_ts"] for e in es), max(e["event_ts"] for e in es)) for t, es in rows.items()]


def test_templates_of_messages_that_differ_in_a_word(spark):
    # Made-up messages. The first three form a chain whose ends differ in two places.
    texts = ["load of claims failed", "load of members failed", "load of members stopped", "disk full", "disk gone", "retry 3 of 5", "retry 4\tof  12", "a b c", "a b c d",
             "", " \n", None, "load <*> claims failed", "ключ x потерян", "ключ y потерян", "Disk full", "word " * 3000 + "end", "word " * 3000 + "stop", "x y z w"]
    rows = [(i, i % 3 or None, "CTRL", None, None, text, at(i), at(i)) for i, text in enumerate(texts)]
    events = spark.createDataFrame(rows + rows[:9], schemas.EXCEPTION_EVENTS)
    got = exception_templates(events).collect()
    assert bag(got) == bag(plain_templates(events.collect()))
    assert {"load <*> <*> <*>", "disk full", "disk gone", "retry <*> of <*>", "ключ <*> потерян"} <= {r["template"] for r in got}
    assert exception_templates(events.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_templates_of_the_given_messages(spark, scale):
    events = read_table(spark, data_dir(scale), "exception_events")
    want = bag(plain_templates(events.collect()))
    assert bag(exception_templates(events.repartition(5, F.rand(3))).collect()) == want
