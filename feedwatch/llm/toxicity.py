"""Toxicity by a support vector machine over subsequences of letters.

Two strings are alike in the kernel when they share subsequences of three letters, each
counting less for every letter it skips, so an insult with inserted characters or
separators ("i.d.i.o.t", "stuppid") stays close to its plain form, and so does one with
another ending. How toxic a text is follows from its most toxic string and from how many
come near it.

The machine is trained on strings from labelled sentences, in the space spanned by
landmark strings (Nyström). Its decision is linear in the subsequences, so it is kept as
one weight per subsequence and scores a string without comparing it with the landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed, hashed_sample, text_slices, texts_of

# The bounded sample to learn from: labelled documents, insults and ordinary strings
# found in them, landmarks.
SAMPLE_DOCUMENTS, INSULTS, ORDINARY, LANDMARKS = 12_000, 2_000, 60_000, 160
# Ordinary strings that training begins with, and those it adds in each of its rounds
# because they look most like insults.
FIRST, HARDEST, ROUNDS = 4_000, 1_500, 3

LETTERS = 29  # 0: none, 1-26: a-z, 27: other letters, 28: the edge of a string
EDGE, WINDOW, REACH, DECAY = 28, 14, 5, 0.5
# The places of every subsequence of three within REACH letters more than the first.
PLACES = np.array([(i, j, k) for i in range(WINDOW) for j in range(i + 1, WINDOW) for k in range(j + 1, min(i + REACH, WINDOW))])
WEIGHTS = (DECAY ** (PLACES[:, 2] - PLACES[:, 0] - 2)).astype(np.float32)
SCALES = np.array([1 / np.sqrt(max(1e-9, float((WEIGHTS[PLACES[:, 2] < length] ** 2).sum()))) if length > 2 else 0 for length in range(WINDOW + 1)], np.float32)

REMEMBERED_STRINGS = 500_000
letters_of = re.compile(r"[^\W\d_]+").findall


# Beginnings of words that are counted besides whole words: an insult has many endings.
STEMS = (4, 6)


class Model(NamedTuple):
    """What training learned: a weight per subsequence, and how a text's
    :meth:`Scorer.features` become a probability."""

    weights: np.ndarray
    bias: float
    curve: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


def windows(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each string between edges, cut into overlapping windows, and each
    string's first window. Strings hold letters only."""
    codes = np.frombuffer(("\n" + "\n".join(strings) + "\n").encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(codes == 10)
    codes = np.where((codes >= 97) & (codes <= 122), codes - 96, np.where(codes == 10, EDGE, 27)).astype(np.int32)
    sizes = edges[1:] - edges[:-1] + 1
    counts = np.maximum(1, -(-(sizes - WINDOW // 2) // (WINDOW // 2)))
    firsts = np.cumsum(counts) - counts
    skipped = (np.arange(counts.sum()) - np.repeat(firsts, counts)) * (WINDOW // 2)
    at = (np.repeat(edges[:-1], counts) + skipped)[:, None] + np.arange(WINDOW)
    inside = at <= np.repeat(edges[1:], counts)[:, None]
    return np.where(inside, codes[np.minimum(at, len(codes) - 1)], 0), firsts


def subsequences(cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the numbers of its subsequences (0 where there is none) and the
    factor that makes windows of different lengths comparable."""
    ahead, third = (cut[:, PLACES[:, 0]] * LETTERS + cut[:, PLACES[:, 1]]) * LETTERS, cut[:, PLACES[:, 2]]
    lengths = (cut > 0).sum(axis=1)
    return np.where(third > 0, ahead + third, 0), SCALES[lengths]


def embedded(cut: np.ndarray) -> np.ndarray:
    """Windows as vectors whose products are the kernel."""
    found, scale = subsequences(cut)
    vectors = np.zeros((len(cut), LETTERS**3), np.float32)
    np.add.at(vectors, (np.arange(len(cut))[:, None], found), WEIGHTS * scale[:, None])
    vectors[:, 0] = 0
    return vectors


def decisions(strings: list[str], model: Model) -> list[float]:
    """The decision value of each string: that of its highest window."""
    if not strings:
        return []
    cut, firsts = windows(strings)
    values = np.zeros(len(cut), np.float32)
    for start in range(0, len(cut), 4096):
        found, scale = subsequences(cut[start : start + 4096])
        values[start : start + 4096] = (model.weights[found] @ WEIGHTS) * scale + model.bias
    return np.maximum.reduceat(values, firsts).tolist()


def strings_of(text: str) -> list[str]:
    """A text's strings: its parts between white space, and runs of single characters
    ("i d i o t") joined."""
    parts = text.lower().split()
    single = (np.fromiter(map(len, parts), np.int64, len(parts)) == 1).tobytes()
    at = single.find(b"\1\1\1")
    while at >= 0:
        end = single.find(b"\0", at)
        end = len(parts) if end < 0 else end
        parts.append("".join(parts[at:end]))
        at = single.find(b"\1\1\1", end)
    return parts


class Scorer:
    """Scores texts, remembering the strings it has met."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text the highest decision value of its strings, the sum of all that are
        over the border, both limited, the logarithm of how many strings there are, and 1."""
        if len(self.known) > REMEMBERED_STRINGS:
            self.known.clear()
        parts = [set(strings_of(text)) for text in texts]
        new = list(set().union(*parts) - self.known.keys())
        letters = ["".join(letters_of(s)) for s in new]
        distinct = list(set(letters))
        values = dict(zip(distinct, decisions(distinct, self.model), strict=True))
        self.known.update(zip(new, map(values.__getitem__, letters), strict=True))
        found = np.empty((len(texts), 4))
        for row, own in zip(found, parts, strict=True):
            own_values = np.fromiter(map(self.known.__getitem__, own), float, len(own))
            over = own_values[own_values > 0]
            row[:] = max(own_values.max(initial=-2.0), -2.0), min(np.minimum(over, 1.0).sum(), 5.0), np.log1p(len(own)), 1.0
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.model.curve), -500, 500)))


def support_vectors(features: np.ndarray, toxic: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss (Newton steps);
    the last feature is constant."""
    signs, weights = np.where(toxic, 1.0, -1.0), np.zeros(features.shape[1])
    keep = np.eye(features.shape[1]) * 1e-2
    for _ in range(rounds):
        inside = signs * (features @ weights) < 1
        own = features[inside] * cost[inside, None]
        new = np.linalg.solve(own.T @ features[inside] + keep, own.T @ signs[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = (new + weights) / 2 if _ > 10 else new
    return weights


def fit_strings(insults: list[str], ordinary: list[str]) -> Model:
    """A machine that tells insults, also with a character inserted, from ordinary
    strings. How its values become probabilities is not set yet."""
    variants = [w[:i] + extra + w[i:] for w in insults for i in range(1, len(w)) for extra in ("x", w[i])]
    strings = [*insults, *variants, *ordinary]
    cut, firsts = windows(strings)
    counts = np.diff(np.append(firsts, len(cut)))
    toxic = np.repeat(np.arange(len(strings)) < len(insults) + len(variants), counts)
    step = max(1, (~toxic).sum() // LANDMARKS)
    landmarks = embedded(np.concatenate((cut[: min(len(insults), LANDMARKS)], cut[~toxic][::step])))
    values, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-4
    root = axes[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([embedded(cut[i : i + 256]) @ landmarks.T for i in range(0, len(cut), 256)])
    features = np.column_stack((kernel @ root, np.ones(len(cut))))
    cost = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(cut)
    found = support_vectors(features, toxic, cost)
    weights = (landmarks.T @ (root @ found[:-1])).astype(np.float32)
    weights[0] = 0
    return Model(weights, float(found[-1]))


def fit_hard(insults: list[str], ordinary: list[str]) -> Model:
    """:func:`fit_strings` on the most frequent of the ordinary strings and on those that
    earlier rounds took for insults. ``ordinary`` is sorted by falling frequency."""
    chosen = ordinary[:FIRST]
    for _ in range(ROUNDS):
        model = fit_strings(insults, chosen)
        order = np.argsort(-np.array(decisions(ordinary, model)), kind="stable")[:HARDEST]
        chosen = list(dict.fromkeys([*chosen, *(ordinary[i] for i in order)]))
    return fit_strings(insults, chosen)


def fit_probability(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """A logistic curve through features and labels. The first two never speak against
    toxicity: one for which that would fit better is left out."""
    used = np.ones(features.shape[1], bool)
    while True:
        found, own = np.zeros(used.sum()), features[:, used]
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(own @ found, -30, 30)))
            slope = own.T @ (toxic - chance) - 1e-2 * found
            found = found + np.linalg.solve((own.T * (chance * (1 - chance) + 1e-6)) @ own + 1e-2 * np.eye(len(found)), slope).clip(-2, 2)
        curve = np.zeros(len(used))
        curve[used] = found
        if (curve[:2] >= 0).all():
            return tuple(curve.tolist())
        used[:2] &= curve[:2] >= 0


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learn from the labels of documents.

    Up to ``SAMPLE_DOCUMENTS`` labels, picked by a hash of the id, are joined with their
    texts. A word is taken for an insult when it, or its beginning, occurs in toxic documents
    more often than in clean ones, beyond chance: so are insults with many endings, in a
    language with few labels. Near copies of a document count once: they share the
    smallest hash of their sentences' word triples. Rows without id, text or label are passed
    over; other columns are not read. When nothing stands out, texts differ only by length.
    """
    labelled = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic")).filter("id IS NOT NULL AND toxic IS NOT NULL")
    picked = hashed_sample(labelled, SAMPLE_DOCUMENTS, "id", "toxic")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).filter("text IS NOT NULL")
    sample = texts.join(F.broadcast(picked), "id").select("text", "toxic")  # at most SAMPLE_DOCUMENTS small rows

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            seen = set()
            for text, toxic in zip(texts_of(part, "text"), part.column("toxic").to_pylist(), strict=True):
                own = letters_of(text.lower())
                family = min(map(hash_of, map(" ".join, zip(own, own[1:], own[2:]))), default=0)
                distinct = set(own)
                distinct |= {f"{word[:length]}*" for word in distinct for length in STEMS if len(word) >= length}
                seen.update((word, family, toxic) for word in distinct)
            columns = list(zip(*seen, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.int64(), pa.int32()), strict=True)], names=["string", "family", "toxic"])

    counts = checkpointed(sample.mapInArrow(words, "string string, family long, toxic int").distinct().groupBy("string").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    top = lambda column, most, test: [r["string"] for r in counts.filter(F.col(column) > 0).filter(test).orderBy(F.desc(column), "string").limit(most).collect()]
    total = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    share = (total[0] or 0) / max(1, (total[0] or 0) + (total[1] or 0))
    telling = top("toxic", INSULTS, (F.length("string") > 2) & stands_out(F.col("toxic"), F.col("clean"), share, total[2]))
    beginnings = [F.concat(F.left("string", F.lit(length)), F.lit("*")) for length in STEMS]
    is_insult = reduce(or_, [text.isin(telling) for text in (F.col("string"), *beginnings)])
    is_word = ~F.endswith("string", F.lit("*")) & (F.length("string") > 2)
    insults, ordinary = top("toxic", INSULTS, is_word & is_insult), top("clean", ORDINARY, ~F.endswith("string", F.lit("*")) & ~is_insult)
    model = fit_hard(insults, ordinary) if insults and ordinary else Model(np.zeros(LETTERS**3, np.float32), 0.0)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(scorer.features(texts_of(part, "text")).tolist(), pa.list_(pa.float64())), part.column("toxic")], names=["features", "toxic"])

    rows = sample.mapInArrow(featured, "features array<double>, toxic int").collect()
    if not rows:
        return model._replace(curve=(0.0, 0.0, 0.0, -30.0))
    return model._replace(curve=fit_probability(np.array([r[0] for r in rows]), np.array([r[1] > 0 for r in rows], float)))


def hash_of(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def stands_out(toxic: Column, clean: Column, share: float, strings: int) -> Column:
    """Whether a string is at least five times likelier in toxic text, and that by more
    than chance would give any of so many strings."""
    if not 0 < share < 1:
        return F.lit(False)
    total = toxic + clean
    surprise = toxic * F.log(toxic / total / share) + F.when(clean > 0, clean * F.log(clean / total / (1 - share))).otherwise(0.0)
    return (toxic * (1 - share) >= 5 * clean * share) & (surprise > float(np.log(strings)) + 5)


_SCORERS: dict[bytes, Scorer] = {}


def _scorer(model: Model) -> Scorer:
    key = model.weights.tobytes()[:65536] + repr(model[1:]).encode()
    return _SCORERS.setdefault(key, Scorer(model)) if key not in _SCORERS else _SCORERS[key]


def toxicity_scores(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", extra: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the ``extra`` columns, ``score`` (0 to 1) and ``predicted`` (1 from 0.5
    on), one row per row of ``docs``. Null and empty texts score as texts without insults.
    Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(shared.value)
        for part in text_slices(batches, "text"):
            scores = scorer.scores(texts_of(part, "text"))
            kept = [name for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], names=[*kept, "score", "predicted"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), *[column.alias(name) for name, column in (extra or {}).items()], docs[text_column].alias("text"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(run, f"{kinds}, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores under 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(shared.value)
        for part in text_slices(batches, text_column):
            yield part.filter(pa.array(scorer.scores(texts_of(part, text_column)) < 0.5))

    return docs.mapInArrow(run, docs.schema)
