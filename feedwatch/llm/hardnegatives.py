"""Hard negatives for contrastive training: vectors of another label that are nearly as
close to an anchor as its positives.

Scores are inner products found by table lookups (the method of the Four Russians). For
every eight dimensions, an anchor's table holds the sums of all 256 subsets of its
components. A candidate's components are packed into bit planes, one byte for eight
dimensions, which index the tables; the sums of each plane are shifted by its weight and
added up to the full exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.vectors import Queries, answer_in_blocks, best, integer_vectors, pieces, sent

ANCHORS_AT_ONCE = 128  # their tables of 64 dimensions fit the processor's cache

NEGATIVES = "anchor_id long, positive_rank int, positive_id long, positive_score long, negative_id long, negative_score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables by group of eight dimensions, subset (a byte) and anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        tables[:, 2**bit : 2 ** (bit + 1)] = tables[:, : 2**bit] + padded[bit::8, None]
    return tables


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and vector; the last plane holds the signs
    (two's complement)."""
    planes = int(np.abs(values).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(((values >> plane) & 1).astype(np.uint8), axis=1, bitorder="little").T for plane in range(planes)])


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products by vector and anchor. Sums may overflow on the way, but not a total
    that its type can hold."""
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for plane, groups in enumerate(planes):
        part = np.zeros_like(total)
        for table, subsets in zip(tables, groups, strict=True):
            part += table[subsets]
        part <<= plane
        if plane < len(planes) - 1:
            total += part
        else:
            total -= part
    return total


def _scored(values: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its scores with all ``values``."""
    longest = [np.sqrt((v.astype(float) ** 2).sum(1).max(initial=0)) for v in (values, anchors)]
    planes, kind = bit_planes(values), np.int32 if longest[0] * longest[1] < 2**31 - 1 else np.int64
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        found = scores(planes, subset_sums(anchors[start : start + ANCHORS_AT_ONCE].astype(kind)))
        yield from enumerate(found.T.astype(np.int64), start)


def _positives(vectors: DataFrame, anchors: Queries, count: int) -> pa.Table:
    """The best ``count`` other vectors of each anchor's label."""
    shared = sent(vectors, anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        for piece, values in pieces(batches, asked.values.shape[1]):
            ids, labels = np.asarray(piece.column("id")), np.asarray(piece.column("label"))
            for label in np.intersect1d(labels, asked.labels):
                own, same = np.flatnonzero(asked.labels == label), np.flatnonzero(labels == label)
                for place, found in _scored(values[same], asked.values[own]):
                    anchor = asked.ids[own[place]]
                    others = np.flatnonzero(ids[same] != anchor)
                    top = others[best(found[others], ids[same][others], count)]
                    yield pa.record_batch({"anchor_id": np.full(len(top), anchor), "positive_id": ids[same][top], "positive_score": found[top]})

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = vectors.mapInArrow(search, "anchor_id long, positive_id long, positive_score long")
    return found.withColumn("positive_rank", F.row_number().over(order)).filter(F.col("positive_rank") <= count).toArrow()


def _negatives(vectors: DataFrame, anchors: Queries, positives: pa.Table, count: int, percent: tuple[int, int]) -> DataFrame:
    """The best ``count`` vectors of other labels for each anchor and positive."""
    shared = sent(vectors, (anchors, positives.sort_by("anchor_id").to_pandas()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, pairs = shared.value
        starts, ends = (np.searchsorted(pairs["anchor_id"], asked.ids, side) for side in ("left", "right"))
        least, most = -(-percent[0] * pairs["positive_score"].to_numpy() // 100), percent[1] * pairs["positive_score"].to_numpy() // 100
        for piece, values in pieces(batches, asked.values.shape[1]):
            ids, labels = np.asarray(piece.column("id")), np.asarray(piece.column("label"))
            rows, negatives, found_scores = [], [], []
            for place, found in _scored(values, asked.values):
                if starts[place] == ends[place]:
                    continue
                own = slice(starts[place], ends[place])
                near = np.flatnonzero((found >= least[own].min()) & (found <= most[own].max()) & (labels != asked.labels[place]))
                for row in range(starts[place], ends[place]):
                    within = near[(found[near] >= least[row]) & (found[near] <= most[row])]
                    top = within[best(found[within], ids[within], count)]
                    rows.append(np.full(len(top), row))
                    negatives.append(ids[top])
                    found_scores.append(found[top])
            if rows:
                columns = pa.RecordBatch.from_pandas(pairs.iloc[np.concatenate(rows)][["anchor_id", "positive_rank", "positive_id", "positive_score"]], preserve_index=False)
                yield columns.append_column("negative_id", pa.array(np.concatenate(negatives))).append_column("negative_score", pa.array(np.concatenate(found_scores)))

    order = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    return vectors.mapInArrow(search, NEGATIVES).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best other rows of the same label, the
    ``negatives`` best rows of another label that score between ``percent`` of the
    positive's score: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Negatives that score higher are left out, since they are likely to be unlabelled
    positives. Anchors are the rows for which ``is_anchor`` holds; all rows are searched for
    both kinds. Components are first turned into whole numbers ``floor(256 * x)``, so scores
    are exact; ties go to the smaller id. Fewer rows come back where fewer fit, and none for
    a positive with a negative score. Shorter vectors count as if they ended in zeros. Rows
    take no part if their id, label, vector or a component is null, a component is not
    finite, or the vector is longer than 2 ** 18. Of anchors with the same id one is asked;
    of other rows with the same id each is found by itself. Other columns are not read.
    """
    label = vectors[label_column].cast("long")
    rows = integer_vectors(vectors.filter(label.isNotNull()), id_column, vector_column, {"label": label})
    anchors = integer_vectors(vectors.filter(label.isNotNull() & is_anchor), id_column, vector_column, {"label": label})
    found = answer_in_blocks(anchors, lambda asked: _negatives(rows, asked, _positives(rows, asked, positives), negatives, percent))
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
