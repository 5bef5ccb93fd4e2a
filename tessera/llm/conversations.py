"""Conversations as chat text with attachments, a loss mask, and an exact way back.

A message is a list of typed content parts. A visitor walks them in order: text is escaped and written, while an image,
audio or document part becomes a placeholder, adds an attachment reference and counts the tokens it will expand to.
Marks that steer the model are written only by the template; the same strings inside a text are escaped, so that a text
can't open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, SEPARATOR, END = "<|turn|>", "<|text|>", "<|end|>"
ESCAPE = "\\"
# Every control string of the chat templates in common use, such as <|end|>, </s> or [INST], has two of these.
_MARKS = re.compile(r"[<>|\[\]\\]")
_ESCAPED = re.compile(re.escape(ESCAPE) + "(.)", re.DOTALL)
_TURN = re.compile(re.escape(BEGIN) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put an escape before every character that control strings are made with, so that none is left in the text."""
    return _MARKS.sub(lambda m: ESCAPE + m[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Flattened:
    """A message's text with placeholders, its attachments as (kind, reference), and the tokens they expand to."""

    text: list[str] = field(default_factory=list)
    attachments: list[tuple[str, str]] = field(default_factory=list)
    expanded_tokens: int = 0


class PartVisitor:
    """Flattens typed content parts in order; one method for each kind of part.

    A part is a mapping with ``type`` and ``text``, or ``ref`` and the size that its token count follows from: ``width``
    and ``height`` in pixels, ``seconds``, or ``pages``. Missing values count as empty or 0, at least one token a part.
    """

    image_patch, tokens_per_second, tokens_per_page = 28, 25, 512

    def __init__(self) -> None:
        self.out = Flattened()

    def visit(self, parts: list[dict]) -> Flattened:
        for part in parts:
            getattr(self, f"visit_{part['type']}")(part)
        return self.out

    def visit_text(self, part: dict) -> None:
        self.out.text.append(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (-(-(part.get(side) or 0) // self.image_patch) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, round((part.get("seconds") or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.out.text.append(f"<|{part['type']}:{len(self.out.attachments)}|>")
        self.out.attachments.append((part["type"], part.get("ref") or ""))
        self.out.expanded_tokens += max(1, tokens)


def format_turn(role: str | None, text: str) -> str:
    """A turn around an already flattened text. A null role is an empty one."""
    return f"{BEGIN}{escape(role or '')}{SEPARATOR}{text}{END}"


def read_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text as written, and where it starts and ends, of every turn of a formatted conversation."""
    for turn in _TURN.finditer(formatted):
        yield unescape(turn[1]), turn[2], turn.start(2), turn.end(2)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, ``attachments`` and ``expanded_tokens`` to rows of ``role`` and ``parts``.

    ``parts`` is an array of structs as :class:`PartVisitor` takes them; a null array is an empty message.
    """
    kind = "formatted string, attachments array<struct<type:string,ref:string>>, expanded_tokens long"

    @F.pandas_udf(kind)
    def flat(role: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = []
        for who, message in zip(role, parts, strict=True):
            found = PartVisitor().visit([] if message is None else list(message))
            attached = [{"type": t, "ref": r} for t, r in found.attachments]
            rows.append((format_turn(who, "".join(found.text)), attached, found.expanded_tokens))
        return pd.DataFrame(rows, columns=["formatted", "attachments", "expanded_tokens"])

    return turns.withColumn("_flat", flat("role", "parts")).select("*", "_flat.*").drop("_flat", "parts")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted turns, each conversation's together and in order: ``conv_id``, ``formatted``, ``attachments``, ``expanded_tokens``.

    A conversation's text is that of its rows joined. It stays in rows, so that no conversation is too long for a task.
    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``. Turns come in the order of ``turn``, nulls first, and
    equal ones in the order of their formatted text; repeated rows all stay, and rows without ``conv_id`` are one
    conversation. A placeholder's number counts within its turn.
    """
    one = format_turns(turns.select("conv_id", "turn", "role", "parts"))
    ordered = one.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted", "attachments")
    return ordered.select("conv_id", "formatted", "attachments", "expanded_tokens")


def loss_spans(formatted: str) -> list[tuple[int, int]]:
    """The spans of a formatted conversation that a model learns to write: the texts of the assistant's turns."""
    return [(start, end) for role, _, start, end in read_turns(formatted) if role == LEARNED_ROLE]


class ReadBack:
    """What one conversation says when read back from its formatted turns, kept as running digests and counts."""

    columns = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "expanded_tokens long"
    )

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = self.expanded_tokens = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, expanded_tokens: int) -> None:
        for role, written, _, _ in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{unescape(written)}\n".encode())
        for start, end in loss_spans(formatted):
            learned = unescape(formatted[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        self.formatted_chars += len(formatted)
        self.expanded_tokens += expanded_tokens

    def row(self) -> tuple:
        loss = (self.loss_chars, self.loss.hexdigest())
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), *loss, self.formatted_chars, self.expanded_tokens)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation of :func:`format_conversations`, with the columns of :class:`ReadBack`."""
    names = [column.split()[0] for column in ReadBack.columns.split(", ")]
    kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, tokens in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = ReadBack(conv_id)
                current.add(text, tokens)
            yield _batch(done, schema)
        if current:
            yield _batch([current.row()], schema)

    return formatted.select("conv_id", "formatted", "expanded_tokens").mapInArrow(digests, ReadBack.columns)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns of plain ``text`` as turns of one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def chat_format(turns: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their formatted text. ``turns`` has a plain ``text`` each."""
    return read_back(format_conversations(text_parts(turns)))
