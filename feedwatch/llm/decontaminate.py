"""Benchmark passages in documents, by pigeonhole edit matching.

A test item of n characters may occur with up to ``k = error_rate * n`` edits. Cut into
k + 1 pieces, at least one piece of such an occurrence is unchanged. An Aho-Corasick
automaton finds the exact pieces in every text, and Myers' bit-parallel algorithm
measures the edit distance of the item around each hit.

Texts are compared as their words in lower case, joined by single spaces, so case,
punctuation and line breaks don't hide a passage. The spaces around an item belong to it:
an item too short for any edit is found as whole words only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import text_slices, texts_of

ERROR_RATE = 0.06
# Characters of test items that are searched for in one pass over the documents.
BLOCK_CHARS = 1_000_000

words_of = re.compile(r"\w+").findall


def plain(text: str) -> str:
    return " ".join(words_of(text.lower()))


def letter_places(pattern: str) -> dict[str, int]:
    """For each letter of ``pattern``, the bits of its places."""
    places: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << i
    return places


def edit_distance_within(places: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The smallest edit distance between a pattern, given by its letters' places and its
    length, and any part of ``text``; and where the first such part ends (Myers 1999, with
    one big integer for a column)."""
    full, top = (1 << length) - 1, 1 << length - 1
    rises, falls, score = full, 0, length
    best, end = score, 0
    for i, letter in enumerate(text, 1):
        equal = places.get(letter, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(horizontal | rises)), rises & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best, end = score, i
        up, down = up << 1, down << 1
        rises, falls = (down | ~(vertical | up)) & full, up & vertical & full
    return best, end


class Matcher:
    """Finds a block of test items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.budgets, pieces = items, [int(len(text) * error_rate) for _, text in items], {}
        patterns = [f" {text} " for _, text in items]
        for number, (pattern, budget) in enumerate(zip(patterns, self.budgets, strict=True)):
            cuts = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(pattern[start:stop], []).append((number, stop))
        self.places = [letter_places(pattern) for pattern in patterns]
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def found(self, text: str) -> dict[int, tuple[int, int]]:
        """Per item in the text (by its number): the edit distance and the end of the
        closest occurrence in the plain text."""
        text, found, tried = f" {plain(text)} ", {}, set()
        for end, uses in self.automaton.iter(text):
            for number, stop in uses:
                start = end + 1 - stop  # of the whole item, if nothing was inserted
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                length, budget = len(self.items[number][1]) + 2, self.budgets[number]
                begin = max(0, start - budget)
                distance, at = edit_distance_within(self.places[number], length, text[begin : start + length + budget])
                if distance <= budget and distance < found.get(number, (budget + 1,))[0]:
                    found[number] = distance, max(0, begin + at - 2)  # without the spaces
        return found


def _matchers(benchmark: DataFrame, id_column: str, text_column: str, error_rate: float, least_chars: int) -> Iterator:
    """For each block of test items that have a word and at least ``least_chars``
    characters, a function that gives a worker its matcher."""
    items = benchmark.select(benchmark[id_column].cast("long").alias("item_id"), benchmark[text_column].alias("text")).filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = [(r["item_id"], plain(r["text"])) for r in rows]
        shared = benchmark.sparkSession.sparkContext.broadcast([x for x in texts if len(x[1]) >= max(1, least_chars)])
        built: list[Matcher] = []

        def matcher(shared=shared, built=built) -> Matcher:
            if not built:
                built.append(Matcher(shared.value, error_rate))
            return built[0]

        if shared.value:
            yield matcher


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``distance`` (in edits)
    and ``match_end`` (in the plain text), one row for each document and item.

    Test items are read in blocks of bounded size, each searched for in all texts. Null
    and empty texts match nothing, and neither do items without a word. Of rows that repeat
    an id the closest match counts; null ids are kept as null. Other columns are not read.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    schema = "doc_id long, item_id long, distance int, match_end long"
    hits = docs.sparkSession.createDataFrame([], schema)
    for matcher in _matchers(benchmark, item_column, item_text_column, error_rate, 0):

        def run(batches: Iterator[pa.RecordBatch], matcher=matcher) -> Iterator[pa.RecordBatch]:
            own = matcher()
            for part in text_slices(batches, "text"):
                found = [(doc, own.items[number][0], *hit) for doc, text in zip(part.column("doc_id").to_pylist(), texts_of(part, "text"), strict=True) for number, hit in own.found(text).items()]
                columns = list(zip(*found, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)], names=["doc_id", "item_id", "distance", "match_end"])

        hits = hits.union(rows.mapInArrow(run, schema))
    closest = F.min(F.struct("distance", "match_end")).alias("closest")
    return hits.groupBy("doc_id", "item_id").agg(closest).select("doc_id", "item_id", "closest.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", error_rate: float = ERROR_RATE, least_chars: int = 0) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold none of the test items. A corpus whose
    benchmark has items that also occur by chance, such as single words, can leave those
    under ``least_chars`` characters out."""
    for matcher in _matchers(benchmark, item_column, item_text_column, error_rate, least_chars):

        def run(batches: Iterator[pa.RecordBatch], matcher=matcher) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, text_column):
                yield part.filter(pa.array([not matcher().found(text) for text in texts_of(part, text_column)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
