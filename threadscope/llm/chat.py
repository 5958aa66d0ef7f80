"""Formatting of conversations for training, and reading them back.

A template declares which role may follow which, and how a turn is marked.  The
turns of a conversation run through that state machine in order and come out as
text segments, each with a flag that tells whether the model learns from it.
Conversations are streamed turn by turn, so their length is not bounded by memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Control strings open with "<|".  A text that holds "<|", or "<" and "|" with
# backslashes between them, gets one more backslash there, so no text can hold a
# control string and every text can be read back.
OPENER = re.compile(r"<(\\*)\|")
ESCAPED_OPENER = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return OPENER.sub(lambda m: f"<\\{m[1]}|", text)


def unescape(text: str) -> str:
    return ESCAPED_OPENER.sub(lambda m: f"<{m[1]}|", text)


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which role may follow which ("" is the start), and
    which roles' texts the model learns from."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(OPENER.match(s) for s in (self.turn, self.text, self.end)):
            raise ValueError("control strings must begin with '<|'")

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as (text, learned) pairs."""
        head, body = f"{self.turn}{escape(role)}{self.text}", escape(text)
        if role in self.learned:
            return [(head, False), (body, True), (self.end, False)]
        return [(head + body + self.end, False)]


SEGMENT_SCHEMA = "conv_id long, segment long, text string, learned boolean, in_order boolean"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, in_order boolean")


def _record(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Text segments of all conversations (conv_id, turn, role, text).

    ``in_order`` is false from the first turn that may not follow the one before
    it; such conversations are formatted all the same.  Turns are ordered by
    number, null first, then role and text; repeated rows are turns of their own.
    Null roles and texts are empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, number, in_order = None, "", 0, True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                role, text = role or "", text or ""
                if conv_id != conversation:
                    conversation, state, number, in_order = conv_id, "", 0, True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                for piece, learned in template.segments(role, text):
                    rows.append((conv_id, number, piece, learned, in_order))
                    number += 1
            yield _record(rows, ["conv_id", "segment", "text", "learned", "in_order"],
                          [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()])

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, SEGMENT_SCHEMA)


class _Reader:
    """Reads the formatted text of one conversation back, segment by segment."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.pending = ""
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True

    def add(self, text: str, learned: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order = in_order
        if learned:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        self.pending += text
        *done, self.pending = self.pending.split(self.template.end)
        for turn in done:
            role, body = turn.removeprefix(self.template.turn).split(self.template.text)
            self.turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
            self.n_turns += 1

    def row(self, conv_id: int) -> tuple:
        return (conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.in_order)


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Turn counts and digests of each conversation, from its segments alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, reader = None, None
        names = [f.split()[0] for f in DIGEST_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        for batch in batches:
            rows = []
            for conv_id, *segment in zip(*(batch[c].to_pylist()
                                           for c in ("conv_id", "text", "learned", "in_order"))):
                if reader is None or conv_id != conversation:
                    if reader is not None:
                        rows.append(reader.row(conversation))
                    conversation, reader = conv_id, _Reader(template)
                reader.add(*segment)
            yield _record(rows, names, types)
        if reader is not None:
            yield _record([reader.row(conversation)], names, types)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(run, DIGEST_SCHEMA)
