"""Near duplicates by SimHash fingerprints and Golay codes.

The 64 bits of a fingerprint are cut into three segments of at most 23 bits. When two
fingerprints differ in at most four bits, some two of their segments differ in at most
two bits each. The binary Golay code has a code word within three bits of every 23-bit
word; two words that differ in at most two bits always have a code word in common among
those within four bits of each (one or six). So each pair of segments gives keys, one
per combination of nearby code words; fingerprints that share a key are compared, and
those within the allowed distance are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed, text_slices, texts_of
from feedwatch.llm.components import connected_components

SEED = 42
MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, number of bits
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the [23, 12] Golay code

# A key that more than one in HOT_SHARE sampled keys carries is cut into blocks.
HOT_SHARE = 4096
SAMPLE = 16


def remainders(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words by the generator: zero for code words."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def nearby_table() -> np.ndarray:
    """For each remainder, the changes of at most four bits that lead to a code word,
    filled up with -1: one change, or six where the nearest takes three bits."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        changes = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for change, rest in zip(changes.tolist(), remainders(changes).tolist(), strict=True):
            table[rest, used[rest]] = change
            used[rest] += 1
    return table


_TABLES: list[np.ndarray] = []


def nearby_codes(words: np.ndarray) -> np.ndarray:
    """The indices of the code words within four bits of each 23-bit word, -1 beyond them."""
    if not _TABLES:
        _TABLES.append(nearby_table())
        _TABLES.append(remainders(np.arange(1 << 23, dtype=np.int32)).astype(np.int16))
    changes = _TABLES[0][_TABLES[1][words]]
    return np.where(changes >= 0, (words[:, None] ^ changes) >> 11, -1)


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key of every fingerprint (unsigned 64-bit), and the fingerprint's row."""
    codes = [nearby_codes((fingerprints >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64)) for first, size in SEGMENTS]
    keys, rows = [], []
    for number, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        left, right = codes[i][:, :, None], codes[j][:, None, :]
        found = (left >= 0) & (right >= 0)
        keys.append((number << 24 | left << 12 | right)[found])
        rows.append(np.nonzero(found)[0])
    return np.concatenate(keys), np.concatenate(rows)


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text: of the XXH64 hashes of its shingles of so many words, a bit
    is set if more than half of them have it."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    hash_of, join = xxhash.xxh64_digest, b" ".join
    hashes = b"".join([hash_of(join(parts[i : i + words]), SEED) for i in range(max(1, len(parts) - words + 1))])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row. Words are runs of characters
    other than ASCII white space, with A-Z in lower case; a text with fewer words than a
    shingle is one shingle, and one without words (or null) has the fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = np.array([fingerprint(text, words) for text in texts_of(part, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def spanning_links(values: np.ndarray, most: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect the same fingerprints as all links within the distance would,
    but at most one for each fingerprint."""
    left, right, rest = [], [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= most
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), value))
                right.append(found)
                reached.extend(found)
    return left, right


def link_cells(batches: Iterator[pa.RecordBatch], most: int, short: int = 64) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each cell, from rows sorted by cell."""
    cell_rest, value_rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        sizes = np.diff(np.append(starts, len(cells)))
        for start, size in zip(starts[sizes > short].tolist(), sizes[sizes > short].tolist(), strict=True):
            a, b = spanning_links(np.unique(values[start : start + size]), most)
            left += a
            right += b
        few = np.repeat(sizes <= short, sizes)
        cells, values = cells[few], values[few]
        at = np.arange(len(cells))
        for step in range(1, short):  # neighbours so many rows apart in one cell
            at = at[at + step < len(cells)]
            at = at[cells[at] == cells[at + step]]
            if not len(at):
                break
            differ = np.bitwise_count(values[at] ^ values[at + step])
            near = at[(differ <= most) & (differ > 0)]
            left.append(values[near])
            right.append(values[near + step])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (left, right))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        cells = np.concatenate((cell_rest, batch.column("cell").to_numpy(zero_copy_only=False)))
        values = np.concatenate((value_rest, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
        if not len(cells):
            continue
        ended = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
        if ended:
            yield links(cells[:ended], values[:ended])
        cell_rest, value_rest = cells[ended:], values[ended:]
    if len(cell_rest):
        yield links(cell_rest, value_rest)


def near_links(values: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that join
    exactly those that links between all pairs within ``most`` (at most 4) bits would.

    Keys that very many fingerprints share are found on a sample (which decides only how
    the work is cut up) and cut into blocks; every two blocks are compared in a cell of
    their own. No cell gives more links than it has rows, apart from small ones.
    """
    if not 0 <= most <= MAX_DISTANCE:
        raise ValueError("the keys find fingerprints that differ in at most 4 bits")

    def key_rows(batches: Iterator[pa.RecordBatch], blocks: dict[int, int]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                found = batch.column(0).slice(start, 8192).to_numpy(zero_copy_only=False).view(np.uint64)
                keys, rows = keys_of(found)
                out_cells, out_values = [], []
                if blocks:
                    hot = np.isin(keys, hot_keys)
                    for key, value in zip(keys[hot].tolist(), found[rows[hot]], strict=True):
                        count = blocks[key]
                        own = int(value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % count
                        others = np.arange(count)
                        out_cells.append(key << 24 | np.minimum(own, others) << 12 | np.maximum(own, others))
                        out_values.append(np.full(count, value))
                    keys, rows = keys[~hot], rows[~hot]
                cells = np.concatenate([keys << 24, *out_cells])
                picked = np.concatenate([found[rows], *out_values])
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(picked.view(np.int64))], names=["cell", "fingerprint"])

    schema = "cell long, fingerprint long"
    sample = values.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLE)) == 0).mapInArrow(lambda batches: key_rows(batches, {}), schema)
    counts = checkpointed(sample.groupBy("cell").count().filter("count > 8"))
    total = sample.count()
    # At most HOT_SHARE keys have more than this share of the sample.
    blocks = {r["cell"] >> 24: min(4095, 1 + r["count"] * HOT_SHARE // total) for r in counts.filter(F.col("count") * HOT_SHARE > total).collect()}
    hot_keys = np.array(sorted(blocks), np.int64)
    cells = values.mapInArrow(lambda batches: key_rows(batches, blocks), schema)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: link_cells(batches, most), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, most: int = MAX_DISTANCE) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id of the group, one row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``most`` bits. Null and
    empty texts have the fingerprint zero and are linked like any others. Null ids do not
    count as smallest; repeated rows are in the same group. Other columns are not read.
    """
    marked = checkpointed(fingerprints(docs, id_column, text_column, words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct.select("fingerprint"), most))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, most: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group in :func:`near_duplicates`
    (rows that repeat an id all stay, and so do rows without an id)."""
    dropped = near_duplicates(docs, id_column, text_column, words, most).filter("doc_id <> component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
