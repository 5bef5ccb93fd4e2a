"""Record layouts held as data and compiled into one ``select``.

A layout is an ordered list of output columns. Each is either a fixed-width
slice of the payload with a named conversion, an existing column (context, join
result), or a constant. :func:`project` cuts the fields out of the payload in one
projection and converts them in a second, so each is cut only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

from tessera.functions.codes import masked_credit, office_code
from tessera.functions.dates import date_or_default, strict_date
from tessera.functions.numbers import base62_amount, base62_text, digit_text, implied_decimal
from tessera.functions.text import clean_text, text_field

# Width of a fixed-width payload.
PAYLOAD_WIDTH = 348


@dataclass(frozen=True)
class Field:
    """One output column of a layout.

    ``kind`` is ``slice`` (``pos``/``length`` of the payload, 1-based), ``column``
    (``source`` names an existing column) or ``const`` (``value`` of ``dtype``).
    ``conv`` names the conversion of the raw text; ``args`` are its parameters.
    """

    name: str
    kind: str = "slice"
    pos: int = 0
    length: int = 0
    conv: str = "text"
    args: tuple = field(default_factory=tuple)
    source: str = ""
    value: Any = None
    dtype: DataType | None = None


def sl(name: str, pos: int, length: int, conv: str = "text", *args: Any) -> Field:
    return Field(name, "slice", pos, length, conv, tuple(args))


def amount(name: str, pos: int, length: int, scale: int) -> Field:
    """Digits-or-zero with ``scale`` implied decimals, as ``decimal(length, scale)``."""
    return Field(name, "slice", pos, length, "amount", (length, scale))


def ctx(name: str, source: str, conv: str = "value") -> Field:
    return Field(name, "column", conv=conv, source=source)


def const(name: str, value: Any, dtype: DataType) -> Field:
    return Field(name, "const", value=value, dtype=dtype)


def _amount(c: Column, precision: int, scale: int) -> Column:
    return implied_decimal(c, precision, scale)


# Named conversions a layout may use. Each maps the raw text to the output value.
CONVERSIONS: dict[str, Callable[..., Column]] = {
    "raw": lambda c: c,
    "text": text_field,
    "clean": lambda c: text_field(clean_text(c)),
    "amount": _amount,
    "date": strict_date,
    "date_or_1900": date_or_default,
    "office": lambda c: text_field(office_code(c)),
    "masked_credit": lambda c: text_field(masked_credit(c)),
    "base62": base62_amount,
    "value": lambda c: c,
}


def cut_fields(df: DataFrame, fields: Sequence[Field], payload: str = "payload") -> DataFrame:
    """Add the raw text of every slice of ``fields``, in the column that :func:`cut_name` names.

    Characters of a text are found by stepping through it from its start. In a payload of ASCII only they are its bytes,
    so there a field is taken straight from its place; this matters for layouts of sixty fields.
    """
    p, data = F.col(payload), F.col("_bytes")
    places = dict.fromkeys((f.pos, f.length) for f in fields if f.kind == "slice")
    marked = df.withColumn("_bytes", F.when(F.octet_length(p) == F.length(p), p.cast("binary")))
    return marked.withColumns(
        {
            cut_name(pos, length): F.coalesce(F.substring(data, pos, length).cast("string"), F.substring(p, pos, length))
            for pos, length in places
        }
    )


def cut_name(pos: int, length: int) -> str:
    return f"_cut_{pos}_{length}"


def field_column(f: Field) -> Column:
    """The value of a layout's column over rows of :func:`cut_fields`."""
    if f.kind == "const":
        if isinstance(f.dtype, DecimalType):
            return F.lit(Decimal(f.value)).cast(f.dtype).alias(f.name)
        return F.lit(f.value).cast(f.dtype).alias(f.name)
    if f.kind == "column":
        return CONVERSIONS[f.conv](F.col(f.source), *f.args).alias(f.name)
    return CONVERSIONS[f.conv](F.col(cut_name(f.pos, f.length)), *f.args).alias(f.name)


def project(df: DataFrame, layout: Sequence[Field], keep: Sequence[str] = (), payload: str = "payload") -> DataFrame:
    """Compile ``layout`` into one ``select`` over the cut lines of ``df``, followed by ``keep`` columns."""
    return cut_fields(df, layout, payload).select(*[field_column(f) for f in layout], *keep)


def raw_slices(df: DataFrame, layout: Sequence[Field], keep: Sequence[str] = (), payload: str = "payload") -> DataFrame:
    """Slice every fixed-width field of ``layout`` as raw, untrimmed text."""
    p = F.col(payload)
    return df.select(
        *keep,
        *[F.substring(p, f.pos, f.length).alias(f.name) for f in layout if f.kind == "slice"],
    )


# How the values of each conversion are written, so that reading them gives the same values. Missing ones are blank.
WRITERS: dict[str, Callable[..., Column]] = {
    "amount": lambda c, length, scale: digit_text(c, length, scale),
    "date": lambda c: F.date_format(c, "yyyyMMdd"),
    "date_or_1900": lambda c: F.date_format(c, "yyyyMMdd"),
    "base62": base62_text,
}


def fixed_width(pieces: Sequence[tuple[int, int, Column]], width: int = PAYLOAD_WIDTH) -> Column:
    """One line of ``width`` characters from texts at ``(position, length)``; nulls and gaps are blank."""
    parts, reached = [], 1
    for pos, length, text in sorted(pieces, key=lambda piece: piece[0]):
        parts += [F.lit(" " * (pos - reached)), F.rpad(F.coalesce(text, F.lit("")), length, " ")]
        reached = pos + length
    return F.concat(*parts, F.lit(" " * (width + 1 - reached)))


def written_fields(layout: Sequence[Field]) -> list[tuple[int, int, Column]]:
    """The pieces of a table's payload, for :func:`fixed_width`: the reverse of :func:`project`.

    Of fields that overlap, text that was kept as it stood goes before cleaned text, and longer before shorter fields.
    """
    pieces: list[tuple[int, int, Column]] = []
    for f in sorted((f for f in layout if f.kind == "slice"), key=lambda f: (f.conv == "clean", -f.length)):
        if all(f.pos + f.length <= pos or pos + length <= f.pos for pos, length, _ in pieces):
            pieces.append((f.pos, f.length, WRITERS.get(f.conv, lambda c: c)(F.col(f.name), *f.args)))
    return pieces


def check_layout(layout: Sequence[Field], width: int = PAYLOAD_WIDTH) -> list[str]:
    """Problems of a layout: fields past ``width``, unknown conversions, repeated names."""
    problems = []
    names = [f.name for f in layout]
    for n in sorted({n for n in names if names.count(n) > 1}):
        problems.append(f"column {n} appears more than once")
    for f in layout:
        if f.kind == "slice":
            if f.pos < 1 or f.length < 1 or f.pos + f.length - 1 > width:
                problems.append(f"{f.name} ({f.pos},{f.length}) lies outside 1..{width}")
        if f.conv not in CONVERSIONS:
            problems.append(f"{f.name} uses unknown conversion {f.conv}")
    return problems


INT = IntegerType()
