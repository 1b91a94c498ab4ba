"""Language identification by cross-parsing entropy.

A suffix automaton per language holds labelled text of that language. Reading a text
through it cuts the text into phrases, each the longest match with the language's text
from where the last one ended. A phrase costs as many bits as it takes to name a place in
that text, so languages with little and with much labelled text compare fairly. The
language that needs the fewest bits wins.

All automata are one transition table, and a worker reads many stretches of text through
all languages at once, one character of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.batches import text_slices, texts_of

# The bounded sample of labelled text that a language is learned from.
EXCERPTS, EXCERPT_CHARS, SAMPLE_CHARS = 80, 300, 24_000
UNKNOWN = "und"
STRETCH = 256  # characters after which a new phrase begins in any case


def letter_classes() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.bool_, 0x110000)


_LETTERS: list[np.ndarray] = []


def code_points(text: str) -> np.ndarray:
    """The text's letters in lower case, with one space for anything between them."""
    if not _LETTERS:
        _LETTERS.append(letter_classes())
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_LETTERS[0][codes], codes, 32)
    if len(codes) > 1:
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    return codes


def suffix_automaton(text: list[int], alphabet: int) -> np.ndarray:
    """Transitions (state, character) of the automaton of all parts of ``text``; -1 where
    no part goes on."""
    steps: list[dict[int, int]] = [{}]
    lengths, links, last = [0], [-1], 0
    for letter in text:
        state = len(steps)
        steps.append({}), lengths.append(lengths[last] + 1), links.append(0)
        at, last = last, state
        while at >= 0 and letter not in steps[at]:
            steps[at][letter] = state
            at = links[at]
        if at < 0:
            continue
        target = steps[at][letter]
        if lengths[at] + 1 != lengths[target]:
            copy = len(steps)
            steps.append(dict(steps[target])), lengths.append(lengths[at] + 1), links.append(links[target])
            while at >= 0 and steps[at].get(letter) == target:
                steps[at][letter] = copy
                at = links[at]
            links[target] = copy
            target = copy
        links[state] = target
    table = np.full((len(steps), alphabet), -1, np.int64)
    for state, row in enumerate(steps):
        table[state, list(row)] = list(row.values())
    return table


class CrossParser:
    """Counts the phrases of texts in every learned language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [code_points(samples[language]) for language in self.languages]
        letters = np.unique(np.concatenate([np.array([32], np.uint32), *texts]))
        self.alphabet = len(letters) + 1  # 0: letters that no sample has
        self.classes = np.zeros(0x110000, np.int32)
        self.classes[letters] = np.arange(1, self.alphabet)
        tables, offset, self.starts = [], 0, []
        for text in texts:
            table = suffix_automaton(self.classes[text].tolist(), self.alphabet)
            # A last state that nothing goes on from: where a text begins, and where it is
            # after a letter that the language doesn't have.
            table = np.concatenate((table, np.full((1, self.alphabet), -1)))
            # A step that breaks the phrase starts the next one with the same character;
            # it is stored as the complement of the state it leads to.
            fresh = np.where(table[0] >= 0, table[0], len(table) - 1) + offset
            tables.append(np.where(table >= 0, table + offset, ~fresh))
            offset += len(table)
            self.starts.append(offset - 1)
        # States are kept as the place of their row, which saves a product for each step.
        table = np.concatenate(tables)
        self.table = np.where(table >= 0, table * self.alphabet, ~(~table * self.alphabet)).astype(np.int32).ravel()
        # At least the bits of a letter, or a sample of a few letters would win every text.
        self.phrase_bits = np.log2([max(32, len(text)) for text in texts])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """The number of phrases per text and language. Texts are code points."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), stretches)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        lengths = np.minimum(sizes[owner] - number * STRETCH, STRETCH)
        begins = (np.cumsum(sizes) - sizes)[owner] + number * STRETCH
        order = np.argsort(-lengths, kind="stable")
        lengths, begins = lengths[order], begins[order]
        classes = self.classes[np.concatenate([*texts, np.zeros(1, np.uint32)])]
        states = np.repeat(np.array(self.starts, np.int32)[:, None] * self.alphabet, len(order), axis=1).astype(np.int32)
        counts = np.zeros(states.shape, np.int32)
        active = np.searchsorted(-lengths, -np.arange(STRETCH), side="left")
        for step in range(STRETCH):
            left = int(active[step])  # the stretches that have another character
            if not left:
                break
            found = self.table[states[:, :left] + classes[begins[:left] + step]]
            broken = found >> 31
            counts[:, :left] -= broken
            states[:, :left] = found ^ broken
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(total, owner[order], counts.T)
        return total

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure that is, from 0 to 1: the share of the
        winner when each language is weighted by the length of the text's code in it."""
        codes = [code_points(text) for text in texts]
        phrases = self.phrases(codes)
        bits = phrases * self.phrase_bits
        best = np.lexsort((phrases, bits), axis=1)[:, 0] if len(texts) else np.zeros(0, np.int64)
        weights = np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)) if len(texts) else bits
        score = weights[np.arange(len(texts)), best] / weights.sum(axis=1)
        known = np.array([bool((code != 32).any()) for code in codes], np.bool_)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def language_samples(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, str]:
    """Text of each language to learn from: up to ``EXCERPTS`` different excerpts of
    its texts, picked by a hash. Rows without text or language are passed over."""
    rows = labelled.select(labelled[language_column].alias("language"), F.substring(labelled[text_column], 1, EXCERPT_CHARS).alias("excerpt")).filter("language IS NOT NULL AND excerpt IS NOT NULL").distinct()
    picked = rows.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("excerpt"), "excerpt"))).filter(F.col("place") <= EXCERPTS)
    samples = {r["language"]: " ".join(r["excerpts"]) for r in picked.groupBy("language").agg(F.sort_array(F.collect_list("excerpt")).alias("excerpts")).collect()}
    return {language: text[:SAMPLE_CHARS] for language, text in samples.items()}


_PARSERS: dict[int, CrossParser] = {}


def predict_languages(docs: DataFrame, samples: dict[str, str], id_column: str = "doc_id", text_column: str = "text", extra: dict[str, Column] | None = None) -> DataFrame:
    """The language of every text: ``doc_id``, the ``extra`` columns, ``lang_pred`` and
    ``score``, one row per row of ``docs``. Null texts and texts without a letter are
    ``und`` with score 0, as is every text when nothing was learned."""
    extra = extra or {}
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    key = hash(tuple(sorted(samples.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _PARSERS and shared.value:
            _PARSERS[key] = CrossParser(shared.value)
        for part in text_slices(batches, "text"):
            texts = texts_of(part, "text")
            languages, scores = _PARSERS[key].predict(texts) if shared.value else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            kept = [name for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), *[column.alias(name) for name, column in extra.items()], docs[text_column].alias("text"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(run, f"{kinds}, lang_pred string, score double")
