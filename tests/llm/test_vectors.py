"""The vector operators on small tables with odd rows, against brute force."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwatch.llm import clusters, hardnegatives, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, score int, cluster int"


def made_rows(count, width=64, seed=1):
    """Vectors around a few centres, with copies, ties and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        label = rng.randrange(4)
        rows.append((i, [float(np.float32(c + rng.gauss(0, 0.1))) for c in centres[label]], label))
    rows += [(count + i, rows[7][1], i % 4) for i in range(40)]
    rows += [(9000, None, 1), (9001, [math.nan] * width, 1), (9050, [math.inf] + [0.0] * (width - 1), 1), (9100, [None] + [0.1] * (width - 1), 1)]
    rows += [(None, [0.5] * width, 1), (9150, [0.0] * width, 2), (9200, [0.3] * width, None), (9250, [1e30] * width, 2), (9300, [-0.1] * width, 3)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0, 0, 0) for r in rows], SCHEMA).repartition(3)


def whole(rows, width=None):
    """Ids, whole-number vectors and labels of the rows that take part."""
    for i, v, label in rows:
        if i is not None and v is not None and all(c is not None and abs(c) < 1e9 for c in v) and width in (None, len(v)):
            yield i, [math.floor(256 * float(np.float32(c))) for c in v], label


def product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=False))


@pytest.mark.parametrize("extra", [[], [(9400, [0.5, 0.5], 1), (9450, [], 1), (9500, [0.1] * 70, 2)]])
def test_search_equals_brute_force(spark, extra):
    rows = made_rows(300) + extra
    taking = list(whole(rows))
    want = []
    for q, x, _ in taking:
        if q % 50 == 0:
            found = sorted((-product(x, y), i) for i, y, _ in taking if i != q)[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(found, 1)]
    got = topk.highest_scores(table(spark, rows), F.col("vec_id") % 50 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_of_few_rows_and_none(spark):
    rows = [(0, [0.5, 0.25], 1), (1, [0.5, 0.5], 1), (2, [-0.5, -0.5], 1)]
    got = topk.highest_scores(table(spark, rows), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 24576), (0, 2, 2, -24576)]
    assert topk.highest_scores(table(spark, []), F.col("vec_id") == 0).count() == 0


def test_answers_in_several_blocks_are_the_same(spark, monkeypatch):
    rows = table(spark, made_rows(400))
    whole_answer = sorted(topk.highest_scores(rows, F.col("vec_id") % 10 == 0).collect())
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 64 * 15)
    assert sorted(topk.highest_scores(rows, F.col("vec_id") % 10 == 0).collect()) == whole_answer


def test_only_competitive_vectors_are_looked_up():
    """Of sparse vectors, those without any essential term are never reached."""
    rng = np.random.default_rng(3)
    values = np.where(rng.random((500, 40)) < 0.1, rng.integers(1, 100, (500, 40)), 0)
    shard = topk.Shard(np.arange(500), values)
    query = np.where(rng.random(40) < 0.3, 10, 0)
    scores = values @ query
    for needed in (topk.ANY_SCORE, 500, 1500, 10**6):
        ids, found = shard.search(-1, query, needed, 5)
        assert ids.tolist() == [i for i in np.lexsort((np.arange(500), -scores))[:5] if scores[i] >= needed]
        assert found.tolist() == scores[ids].tolist()


@pytest.mark.parametrize("width", [1, 8, 13, 64])
@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_table_lookups_give_inner_products(width, kind):
    rng = np.random.default_rng(width)
    values, anchors = rng.integers(-999, 999, (50, width)), rng.integers(-999, 999, (9, width))
    found = hardnegatives.scores(hardnegatives.bit_planes(values), hardnegatives.subset_sums(anchors.astype(kind)))
    assert (found == values @ anchors.T).all()


def test_hard_negatives_equal_brute_force(spark):
    rows = made_rows(500)
    taking = [r for r in whole(rows) if r[2] is not None]
    want = []
    for a, x, label in taking:
        if a % 50:
            continue
        scored = sorted((-product(x, y), i, other) for i, y, other in taking if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            want += [(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(fitting, 1)]
    got = hardnegatives.hard_negatives(table(spark, rows), F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    assert hardnegatives.hard_negatives(table(spark, []), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize(("width", "bits"), [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(width, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * width), -1).reshape(-1, width)
    keys = [k.tobytes() for k in clusters.hilbert_keys(cells, bits)]
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for _ in range(50):
        values = rng.integers(-9, 9, (6, 3)) + rng.integers(-40, 40, 3)
        centroids = rng.integers(-50, 50, (12, 3))
        near = clusters.possible(values.min(0), values.max(0), centroids)
        distances = ((values[:, None] - centroids) ** 2).sum(2)
        assert set(distances.argmin(1)) <= set(near)
        ruled_out += 12 - len(near)
    assert ruled_out > 100


def plain_clusters(taking, count, rounds):
    centroids = [x for i, x, _ in sorted(taking, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:count]]
    nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, x, _ in taking:
            members.setdefault(nearest(x)[1], []).append(x)
        for n, xs in members.items():
            centroids[n] = [sum(c) // len(xs) for c in zip(*xs, strict=True)]
    found = [(i, *nearest(x)[::-1]) for i, x, _ in taking]
    inertia = {n: sum(d for _, m, d in found if m == n) for _, n, _ in found}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, d, inertia[n], sum(inertia.values()), digests[n]) for i, n, d in found]


@pytest.mark.parametrize("count", [0, 3, 300])
def test_clusters_equal_plain_python(spark, count):
    rows = [*made_rows(count), (9400, [0.5, 0.5], 1)] if count > 7 else made_rows(8)[:count]
    taking = list(whole(rows, 64))
    got = clusters.cluster_vectors(table(spark, rows))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_clusters(taking, 40, 5))
