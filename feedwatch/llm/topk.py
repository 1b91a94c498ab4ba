"""Exact search for the vectors with the highest inner products, by the MaxScore method.

Every dimension gives two terms: one weighs how far a vector's component lies above the
lowest in its shard, the other how far it lies below the highest. A query uses the first
where its own component is positive and the second where it is negative, so that all
parts of a score are positive and a term's largest weight bounds what it can add.

The terms that together can't lift a vector to the score needed are not essential. Only
the posting lists of the others are traversed; for the vectors found there, the remaining
terms are looked up one by one while the vector can still reach that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed
from feedwatch.llm.vectors import Queries, answer_in_blocks, best, integer_vectors, pieces, sent

FOUND = "query_id long, vec_id long, score long"
ANY_SCORE = -(2**62)


class Shard:
    """Posting lists of some vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.ends = np.stack([values.min(0), values.max(0)])
        self.spans = self.ends[1] - self.ends[0]
        # By sign of the query's component (0 positive, 1 negative) and dimension.
        self.weights = np.stack([(values - self.ends[0]).T, (self.ends[1] - values).T])
        self.postings = [[np.flatnonzero(weights) for weights in side] for side in self.weights]

    def search(self, query_id: int, query: np.ndarray, needed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best vectors that score at least ``needed``,
        without those of the query's own id."""
        side, factor = (query < 0).astype(int), np.abs(query)
        least = int((query * self.ends[side, np.arange(len(query))]).sum())
        terms = np.argsort(factor * self.spans, kind="stable")
        bounds = np.cumsum((factor * self.spans)[terms])
        essential = int(np.searchsorted(bounds, needed - least))
        partial = np.full(len(self.ids), least)
        if needed > least:
            reached = np.zeros(len(self.ids), bool)
        else:
            reached = np.ones(len(self.ids), bool)
        for term in terms[essential:]:
            listed = self.postings[side[term]][term]
            partial[listed] += factor[term] * self.weights[side[term], term, listed]
            reached[listed] = True
        found = np.flatnonzero(reached & (self.ids != query_id))
        partial = partial[found]
        for place in range(essential - 1, -1, -1):
            if len(found) > count:  # what the best have for certain is needed of all
                needed = max(needed, int(np.partition(partial, -count)[-count]))
            competitive = partial + bounds[place] >= needed
            found, partial = found[competitive], partial[competitive]
            term = terms[place]
            partial = partial + factor[term] * self.weights[side[term], term, found]
        found, partial = found[partial >= needed], partial[partial >= needed]
        places = best(partial, self.ids[found], count)
        return self.ids[found[places]], partial[places]


def _search(vectors: DataFrame, queries: Queries, needed: np.ndarray, count: int) -> DataFrame:
    """The best ``count`` vectors of each query, merged over all shards."""
    shared = sent(vectors, (queries, needed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, least = shared.value
        least = least.copy()
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(asked.ids)
        for piece, values in pieces(batches, asked.values.shape[1]):
            shard = Shard(np.asarray(piece.column("id")), values)
            for q, (query_id, query) in enumerate(zip(asked.ids, asked.values, strict=True)):
                ids, scores = (np.concatenate(both) for both in zip(found[q], shard.search(query_id, query, least[q], count), strict=True))
                places = best(scores, ids, count)
                found[q] = ids[places], scores[places]
                if len(places) == count:
                    least[q] = max(least[q], scores[places[-1]])
        if found:
            ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
            yield pa.record_batch({"query_id": np.repeat(asked.ids, [len(i) for i, _ in found]), "vec_id": ids, "score": scores})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def highest_scores(vectors: DataFrame, is_query: Column, count: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the highest inner products with each query (all, if there
    are fewer): ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; every row is searched
    but those with the query's own id. Components are first turned into whole numbers
    ``floor(256 * x)``, so scores are exact; ties go to the smaller id. Shorter vectors
    count as if they ended in zeros. Rows take no part if their id, their vector or a
    component is null, a component is not finite, or a component is so large that scores
    would not be exact (a vector longer than 2 ** 18). Of queries with the same id one is
    asked; of other rows with the same id each is found by itself. Other columns are not read.
    """
    rows = integer_vectors(vectors, id_column, vector_column)
    queries = checkpointed(integer_vectors(vectors.filter(is_query), id_column, vector_column))

    def answer(asked: Queries) -> DataFrame:
        # Queries are vectors too: what each finds among them is needed of all others.
        nothing = np.full(len(asked.ids), ANY_SCORE)
        last = _search(queries, asked, nothing, count).filter(F.col("rank") == count).select("query_id", "score").toArrow()
        needed = dict(zip(last["query_id"].to_pylist(), last["score"].to_pylist(), strict=True))
        return _search(rows, asked, np.array([needed.get(i, ANY_SCORE) for i in asked.ids.tolist()], np.int64), count)

    return answer_in_blocks(queries, answer).select("query_id", "rank", "vec_id", "score")
