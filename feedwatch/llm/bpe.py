"""Byte-level BPE encoding and decoding with a pair occurrence index.

A block of texts is cut into pieces by the tokenizer's split pattern and every
distinct piece is encoded once. All pieces of the block lie in one symbol array; an
index maps each adjacent pair that the vocabulary can merge to all its positions.
Active merges are applied in ascending rank, each to all its positions at once, and
only the lists of the pairs next to a merge are updated. Because a merge's parts always
have lower ranks than the merge itself, this gives the same tokens as merging each piece
alone.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from feedwatch.llm.batches import text_slices, texts_of

# The split pattern of byte-level BPE tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces remembered by a worker before it starts afresh.
REMEMBERED_PIECES = 600_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges, token bytes and special tokens of a byte-level BPE vocabulary file."""

    def __init__(self, text: str):
        """``text`` is the content of a ``tokenizers`` JSON file. Raises ValueError for
        other kinds of tokenizers and for merges that use later merges' results."""
        spec = json.loads(text)
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes: dict[int, bytes] = {i: bytes(map(letters.__getitem__, w)) for w, i in vocab.items() if w not in self.special}
        self.bytes |= {i: w.encode() for w, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        made = set(self.byte_ids.tolist())
        left, right, merged = [], [], []
        for rule in spec["model"]["merges"]:
            a, b = rule.split(" ") if isinstance(rule, str) else rule
            if vocab[a] not in made or vocab[b] not in made or vocab[a + b] in made:
                raise ValueError(f"merge {a + b!r} is out of order")
            made.add(vocab[a + b])
            left.append(vocab[a]), right.append(vocab[b]), merged.append(vocab[a + b])
        self.left, self.right, self.merged = (np.array(x, np.int64) for x in (left, right, merged))
        keys = self.left << 32 | self.right
        self.by_pair = np.argsort(keys)
        self.pairs = keys[self.by_pair]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.by_pair[at], -1)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after another, and each piece's number of tokens."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    size = len(symbols)
    if not size:
        return symbols, lengths
    ends = np.cumsum(lengths)
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    after[ends[lengths > 0] - 1] = -1
    before[(ends - lengths)[lengths > 0]] = -1

    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(at: np.ndarray) -> None:
        """Enter the pairs that begin at these positions into the occurrence index."""
        ranks = vocabulary.ranks(symbols[at], symbols[after[at]])
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
        for rank, start, stop in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True):
            if rank not in places:
                places[rank] = []
                heapq.heappush(active, rank)
            places[rank].append(at[start:stop])

    index(np.flatnonzero(after >= 0))
    while active:
        rank = heapq.heappop(active)
        found = places.pop(rank)
        at = np.sort(np.concatenate(found) if len(found) > 1 else found[0])
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[np.concatenate(([True], at[1:] != at[:-1])) & (symbols[at] == left) & (after[at] >= 0)]
        at = at[symbols[after[at]] == right]
        if not len(at):
            continue
        if left == right:  # of overlapping pairs in a row, every second one merges
            number = np.arange(len(at))
            begins = np.concatenate(([True], after[at[:-1]] != at[1:]))
            at = at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
        gone = after[at]
        following = after[gone]
        symbols[at], symbols[gone] = vocabulary.merged[rank], -1
        after[at] = following
        inner = following >= 0
        before[following[inner]] = at[inner]
        previous = before[at]
        index(np.concatenate((previous[previous >= 0], at[inner])))
    left_over = symbols >= 0
    counts = np.add.reduceat(np.append(left_over, False).astype(np.int64), np.minimum(ends - lengths, size)) * (lengths > 0)
    return symbols[left_over], counts


class Numbers(dict):
    """Numbers new keys in the order of their first use."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes blocks of texts, remembering the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.tokens, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        if self.special is None or not any(s in text for s in self.vocabulary.special):
            return self.split(text)
        return list(chain.from_iterable([part] if i % 2 else self.split(part) for i, part in enumerate(self.special.split(text))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        old, number = len(self.known), self.known.__getitem__
        cut = [np.array(list(map(number, self.pieces(text))), np.int64) for text in texts]
        self._learn(list(islice(self.known, old, None)))
        return [self._gather(pieces) for pieces in cut]

    def _learn(self, new: list[str]) -> None:
        if not new:
            return
        special = self.vocabulary.special
        ids, counts = merge_pieces([b"" if piece in special else piece.encode() for piece in new], self.vocabulary)
        for i, piece in enumerate(new) if special else ():
            if piece in special:
                ids = np.insert(ids, int(counts[:i].sum()), special[piece])
                counts[i] = 1
        self.starts = np.concatenate((self.starts, len(self.tokens) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.tokens = np.concatenate((self.tokens, ids.astype(np.int32)))

    def _gather(self, pieces: np.ndarray) -> np.ndarray:
        counts = self.counts[pieces]
        offsets = self.starts[pieces] - np.cumsum(counts) + counts
        return self.tokens[np.repeat(offsets, counts) + np.arange(counts.sum())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are not UTF-8
        become replacement characters."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_ENCODERS: dict[str, Encoder] = {}


def encoder_of(spec: str) -> Encoder:
    """The worker's encoder for a vocabulary (the content of its file)."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(Vocabulary(spec))
    return _ENCODERS[key]


def read_vocabulary(path: str | None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, digests: bool = False) -> DataFrame:
    """Encode every text and decode it again, one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (array of int) and ``decoded``; with
    ``digests``, the SHA-256 of the ids as little-endian unsigned 32-bit integers and of
    the decoded text instead of those themselves. A null text is encoded as the empty
    one, which has no tokens; a null id stays null; repeated rows and other columns
    change nothing. ``tokenizer`` is the path of a vocabulary file, by default in the
    folder ``TOKENIZER_DIR``; its content travels to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for part in text_slices(batches, "text"):
            ids = encoder.encode(texts_of(part, "text"))
            decoded = map(encoder.decode, ids)
            counts = pa.array([len(x) for x in ids], pa.int64())
            if digests:
                values = [pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                          pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())]
            else:
                values = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, *values], names=names)

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_tokens long, {kinds}")
