"""Chat transcripts rebuilt from event logs and rendered as training text.

A log holds what a chat service records: whole messages, streamed deltas, edits
and regenerations. Logs are partitioned by conversation and sorted by sequence
number; each task folds one conversation after the other into its final
messages and renders them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import column_slices

TURN_START, TURN_END = "<|turn|>", "<|end|>\n"

# Control strings of this template and of other common ones, split after their first character.
_ESCAPED = re.compile(r"([<\[])\\(?=\\*(?:\||/?s>|/?INST\]|</?SYS>>))")

Message = tuple[str, str]


def escape(text: str) -> str:
    """The text with a backslash inside every control string; ``unescape`` restores it."""
    return re.sub(r"([<\[])(?=\\*(?:\||/?s>|/?INST\]|</?SYS>>))", r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold(events: Iterable[tuple]) -> list[Message]:
    """Final (role, text) messages of one conversation's events in order.

    ``message`` adds a whole message. ``delta`` extends the last message if
    another delta of its role began it, else begins one. ``edit`` replaces the
    text of message number ``target`` (from 0; the last if null) and drops what
    followed it, as the conversation went on from there. ``regenerate`` drops the
    last message, if it is the assistant's, for the answer that follows. An event
    that points at no message changes nothing. A null kind is a message; null
    roles and texts are empty.
    """
    messages: list[list] = []
    for kind, role, text, target in events:
        role, text = role or "", text or ""
        if kind in (None, "message"):
            messages.append([role, [text], False])
        elif kind == "delta":
            if not messages or not messages[-1][2] or messages[-1][0] != role:
                messages.append([role, [], True])
            messages[-1][1].append(text)
        elif kind == "edit":
            at = len(messages) - 1 if target is None else target
            if 0 <= at < len(messages):
                del messages[at + 1:]
                messages[at][1:] = [[text], False]
        elif kind == "regenerate":
            if messages and messages[-1][0] == "assistant":
                messages.pop()
        else:
            raise ValueError(f"unknown event kind {kind!r}")
    return [(role, "".join(parts)) for role, parts, _ in messages]


def render(messages: list[Message]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans (start, end) of it that the loss covers."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        head = TURN_START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END]
        at += len(head) + len(body) + len(TURN_END)
    return "".join(parts), loss


def read_back(formatted: str) -> list[Message]:
    """The messages that a formatted text was rendered from."""
    messages = []
    for turn in formatted.split(TURN_START)[1:]:
        role, _, text = turn.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        messages.append((unescape(role), unescape(text.removesuffix(TURN_END))))
    return messages


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss`` spans of every conversation.

    ``events`` has conv_id, seq, kind, role, text and target (see ``fold``).
    Events of one sequence number are ordered by their other columns, and those
    without one come last. Rows with a null conv_id form one conversation.
    Other columns are ignored; no events give no rows. A task holds one
    conversation at a time, which has to fit into a row anyway.
    """
    columns = ["kind", "role", "text", "target"]
    ordered = (events.select("conv_id", "seq", *columns).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("seq").asc_nulls_last(), *columns))
    schema = "conv_id bigint, formatted string, loss array<struct<start: int, end: int>>"
    loss_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for columns in column_slices(batches) for row in zip(*columns))
        ids, texts, spans, held = [], [], [], 0
        for conv_id, log in groupby(rows, lambda r: r[0]):
            text, loss = render(fold(r[2:] for r in log))
            ids.append(conv_id)
            texts.append(text)
            spans.append([{"start": a, "end": b} for a, b in loss])
            held += len(text)
            if held > 8_000_000:
                yield _batch(ids, texts, spans)
                ids, texts, spans, held = [], [], [], 0
        if ids:
            yield _batch(ids, texts, spans)

    def _batch(ids, texts, spans):
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, loss_type)],
            names=["conv_id", "formatted", "loss"])

    return ordered.mapInArrow(run, schema)
