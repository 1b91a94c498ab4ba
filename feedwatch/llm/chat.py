"""Chat training text in windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation at turns. Every window begins with the
conversation's system turn, repeats the last turns before its own as far as a small
budget allows, and trains on each assistant turn once: repeated ones are masked.

Template: ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line break for each
turn. Control strings inside roles and texts get a backslash after their first character,
which reading back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import text_slices
from feedwatch.llm.bpe import encoder_of, read_vocabulary

BUDGET, HISTORY = 1024, 256  # tokens of a window, and of the turns it repeats
TURN, END = "<|turn|>", "<|end|>"
# Strings that this template or other chat templates give a meaning, after a first
# character and any number of backslashes.
CONTROL = re.compile(r"(<|\[)(\\*)(?=\||s>|/s>|<SYS>>|</SYS>>|/?INST\])")
ESCAPED = re.compile(r"(<|\[)\\(\\*)(?=\||s>|/s>|<SYS>>|</SYS>>|/?INST\])")
PARTS = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)

WINDOWS = "conv_id long, window long, text string, repeated int, loss array<struct<start:long,end:long>>, n_tokens long"
WINDOW_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.int64()]


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def windows_of(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[list, int]]:
    """Windows of a conversation's turns (role, text, tokens), each with its number of
    repeated turns. Only the turns of one window are held at a time."""
    system, before, own, used, cut = [], [], [], 0, False
    for number, turn in enumerate(turns):
        if number == 0 and turn[0] == "system":
            system, used = [turn], turn[2]
            continue
        if own and used + turn[2] > budget:
            yield [*system, *before, *own], len(system) * cut + len(before)
            cut, recent, room = True, [*before, *own], budget - turn[2] - sum(x[2] for x in system)
            kept = sum(total <= min(history, room) for total in accumulate(x[2] for x in reversed(recent)))
            before, own = recent[len(recent) - kept :], []
            used = sum(x[2] for x in [*system, *before])
        own.append(turn)
        used += turn[2]
    if own or (system and not cut):
        yield [*system, *before, *own], len(system) * cut + len(before)


def formatted(turns: list[tuple[str, str, int]], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """The text of a window and the spans of it to train on."""
    parts, length, loss = [], 0, []
    for number, (role, text, _) in enumerate(turns):
        head, body = f"{TURN}{escape_role(role)}\n", escape(text)
        if role == "assistant" and number >= repeated and body:
            loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
        parts += head, body, END, "\n"
        length += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def chat_windows(conversations: DataFrame, tokenizer: str | None = None, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per window: ``conv_id``, ``window`` (from 0), ``text``, ``repeated``
    (how many of its first turns earlier windows hold), ``loss`` (spans of characters to
    train on) and ``n_tokens``. A conversation's windows are together and in order.

    Turns go by their number; rows that share one are all kept, sorted by role and text.
    Null roles and texts count as empty; a null conversation id is a conversation of its
    own. A turn over the budget gets a window to itself, with the system turn. Tokens are
    counted wherever the turns are; then a conversation is streamed through one task, which
    holds a window at a time.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for part in text_slices(batches, "text"):
            roles, texts = (part.column(name).to_pylist() for name in ("role", "text"))
            lengths = encoder.encode([f"{TURN}{escape_role(r)}\n{escape(t)}{END}\n" for r, t in zip(roles, texts, strict=True)])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(map(len, lengths), pa.int64())], names=[*part.schema.names, "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in text_slices(batches, "text") for row in zip(*(part.column(name).to_pylist() for name in ("conv_id", "role", "text", "tokens")), strict=True))
        out, size = [], 0
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            for number, (turns, repeated) in enumerate(windows_of((row[1:] for row in own), budget, history)):
                text, loss = formatted(turns, repeated)
                out.append((conversation, number, text, repeated, loss, sum(turn[2] for turn in turns)))
                size += len(text)
                if size > 4_000_000:
                    yield _batch(out, WINDOW_TYPES, WINDOWS)
                    out, size = [], 0
        yield _batch(out, WINDOW_TYPES, WINDOWS)

    empty = lambda name: F.coalesce(conversations[name], F.lit("")).alias(name)
    turns = conversations.select(conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].cast("long").alias("turn"), empty("role"), empty("text"))
    counted = turns.mapInArrow(count, "conv_id long, turn long, role string, text string, tokens long")
    return counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, WINDOWS)


def _batch(rows: list[tuple], types: list[pa.DataType], schema: str) -> pa.RecordBatch:
    names = re.findall(r"(?:^|, )(\w+) ", schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names=names)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGEST_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What :func:`chat_windows` wrote, read back from the formatted text: per
    conversation the number and digest of its turns (role and text on lines of their own),
    the length and digest of the text to train on, and the length of all its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in text_slices(batches, "text") for row in zip(*(part.column(i).to_pylist() for i in range(5)), strict=True))
        out = []
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for _, _, text, repeated, spans in own:
                for role, body in PARTS.findall(text)[repeated:]:
                    turns.update(f"{unescape_role(role)}\n{unescape(body)}\n".encode())
                    counts[0] += 1
                for span in spans:
                    trained = unescape(text[span["start"] : span["end"]])
                    loss.update(trained.encode())
                    counts[1] += len(trained)
                counts[2] += len(text)
            out.append((conversation, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))
            if len(out) >= 10_000:
                yield _batch(out, DIGEST_TYPES, DIGESTS)
                out = []
        yield _batch(out, DIGEST_TYPES, DIGESTS)

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return sorted_windows.select("conv_id", "window", "text", "repeated", "loss").mapInArrow(run, DIGESTS)
