"""Secrets in texts, by known forms and by the randomness of long strings. Built from Spark's own functions only.

Known forms are credentials assigned to a telling name, access key ids and long hexadecimal runs. Besides, a window
slides over every long run of hexadecimal, base32, base36 or base64 characters, and a run counts as a secret if the Shannon entropy of
some window reaches the bound of its character class. The entropy follows from character counts that are updated by
the one character that enters and the one that leaves. What is on the allow-list is taken out of a run first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class KnownForm:
    """``pattern`` finds matches from left to right; those without a match for ``needed`` are dropped.

    Texts in which ``hint`` finds nothing hold no secret of this form.
    """

    kind: str
    pattern: str
    needed: str
    hint: str


@dataclass(frozen=True)
class CharacterClass:
    """Runs that are secrets once a window's entropy reaches ``min_bits`` per character, if ``needed`` matches."""

    kind: str
    pattern: str
    min_bits: float
    needed: str


WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"


def _alone(characters: str) -> str:
    """Runs of at least a window that no other letter or digit touches."""
    return rf"(?<![A-Za-z0-9])[{characters}]{{{WINDOW},}}(?![A-Za-z0-9])"


KNOWN_FORMS = [
    KnownForm("assign", _NAME + r"([A-Za-z0-9+/_.=-]+)", "^" + _NAME + r"[A-Za-z0-9+/_.=-]{8}", _NAME + r"[A-Za-z0-9+/_.=-]{8}"),
    KnownForm("access", r"AKIA[A-Z0-9]{12,}", "", r"AKIA[A-Z0-9]{12}"),
    KnownForm("hex", r"[0-9a-f]{32,}", "", r"[0-9a-f]{32}"),
]
# Of random windows, one in 200 or fewer stay below their class's bound. Words reach the bounds too, so a run must also
# have digits between letters, or small and capital letters in turns. A path may have those in a name or two; with a
# slash, a run must have a random part of a window's length, or two changes that names like "Main2Activity" don't have.
_MIXED = r"(?:[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z][a-z][A-Z])"
_UNLIKE_NAMES = r"(?:[A-Z][a-z][A-Z]|[0-9][A-Za-z]{1,2}[0-9]|[a-z][0-9]+[a-z])"
CHARACTER_CLASSES = [
    CharacterClass("random_hex", _alone("0-9a-fA-F"), 2.8, r"^(?=.*[0-9])(?=.*[a-fA-F])"),
    CharacterClass("random_base36", _alone("a-z0-9"), 3.3, r"^(?=.*[g-z]).*[a-z][0-9]+[a-z]"),
    CharacterClass("random_base32", _alone("A-Z0-9"), 3.25, r"^(?=.*[G-Z]).*[A-Z][0-9]+[A-Z]"),
    CharacterClass(
        "random_base64",
        rf"[A-Za-z0-9+/_-]{{{WINDOW},}}",
        3.55,
        rf"^(?=.*[a-z])(?=.*[A-Z])(?:(?:.*/)?(?=[^/]{{{WINDOW}}})[^/]*{_MIXED}|(?:.*?{_UNLIKE_NAMES}){{2}})",
    ),
]
# Strings that are no secrets, with their lengths: UUIDs, character tables, and placeholders.
ALLOWED = {
    r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}": 36,
    r"(?i)abcdefgh|01234567|changeme": 8,
    r"(?i)example": 7,
    r"(?i)placeholder": 11,
    r"(?i)x{6}": 6,
}
MARK = "[secret]"


def _found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (code points) and ``match``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(F.coalesce(end, start).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.filter(walked, lambda s: s["match"].isNotNull())


def highest_entropy(run: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` neighbouring characters of ``run``."""
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")
    )

    def slide(state: Column, at: Column) -> Column:
        enters = F.instr(F.lit(alphabet), F.substr(run, at, F.lit(1)))
        leaves = F.when(at > window, F.instr(F.lit(alphabet), F.substr(run, at - window, F.lit(1)))).otherwise(-1)
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        changed = F.when(enters == leaves, 0.0).otherwise(
            F.get(weight, more + 1) - F.get(weight, more) + F.coalesce(F.get(weight, less - 1) - F.get(weight, less), F.lit(0.0))
        )
        counts = F.transform(
            state["counts"], lambda c, i: c + F.when(i == enters, 1).otherwise(0) - F.when(i == leaves, 1).otherwise(0)
        )
        total = state["sum"] + changed
        bits = F.when(at >= window, math.log2(window) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, slide, lambda s: s["best"])


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda m: m["match"].rlike(pattern)


def _runs_of(text: Column, rank: int, kind: CharacterClass) -> Column:
    """Runs of one class whose entropy is worth measuring."""
    rest = text
    for pattern, length in ALLOWED.items():
        rest = F.regexp_replace(rest, pattern, " " * length)
    runs = F.transform(
        F.filter(_found(rest, kind.pattern), lambda m: m["match"].rlike(kind.needed)),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind.kind).alias("kind"),
            m["match"].alias("run"),
            F.lit(kind.min_bits).alias("min_bits"),
        ),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,run:string,min_bits:double>>")
    return F.when(text.rlike(kind.pattern), runs).otherwise(none)


def _random_runs(text: Column) -> Column:
    """Spans of the runs that look random. All classes share one walk over their runs, which keeps the plan small."""
    runs = F.concat(*[_runs_of(text, rank, kind) for rank, kind in enumerate(CHARACTER_CLASSES, len(KNOWN_FORMS))])
    random = F.filter(runs, lambda m: highest_entropy(m["run"], ALPHABET) >= m["min_bits"])
    return F.transform(random, lambda m: F.struct(*[m[c].alias(c) for c in ("start", "rank", "end", "kind")]))


def secret_spans(text: Column) -> Column:
    """All secrets of a text: an array of ``start``, ``rank``, ``end``, ``kind``, in order of start and kind.

    Positions are code points, the end exclusive. Spans of different kinds may overlap. A null or empty text has none.
    """
    text, found = F.coalesce(text, F.lit("")), []

    def spans(kind: str, rank: int, matches: Column, any_match: str) -> Column:
        rows = F.transform(
            matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
        )
        return F.when(text.rlike(any_match), rows).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))

    for rank, form in enumerate(KNOWN_FORMS):
        found.append(spans(form.kind, rank, F.filter(_found(text, form.pattern), _matches(form.needed)), form.hint))
    return F.array_sort(F.concat(*found, _random_runs(text)))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (see :func:`secret_spans`) of every row, whatever other columns there are."""
    return documents.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def without_secrets(text: Column, spans: Column) -> Column:
    """The text with every secret, and all that overlaps it, replaced by one mark."""

    def copy(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(MARK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, copy, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and a digest of the known forms, and the list of all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, form.kind))).cast("long").alias(f"n_{form.kind}") for form in KNOWN_FORMS
    ]
    known = F.filter("spans", lambda s: s["rank"] < len(KNOWN_FORMS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def mask_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their secrets replaced by a mark; ``n_chars`` follows the new text.

    Documents without secrets, null texts included, stay exactly as they are.
    """
    scanned = documents.withColumn("_spans", secret_spans(F.col("text")))
    clean = F.when(F.size("_spans") > 0, without_secrets(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    changed = scanned.withColumn("_clean", clean)
    columns = {"text": F.col("_clean"), "n_chars": F.when(F.size("_spans") > 0, F.length("_clean").cast("long")).otherwise(F.col("n_chars"))}
    return changed.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns])
