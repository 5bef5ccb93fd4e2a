"""Stretches of a text that repeat with a period, found while its words are read one after the other.

For every power of two there is at most one catcher. Whenever half a block of that length is complete, the last whole
block is looked up among the words just before it. If it occurs there, a catcher starts: it knows the distance to the
nearest occurrence, which is the smallest period of the words between, and every further word either carries its
comparison on, completing new squares of the same run, or ends the run. A run of four periods always holds a whole
block of its catcher's length, so none is missed.

Only stretches whose words all came shortly before are read in this way, as every run is in one from its second period on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run repeats at least so many times and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
# Smallest block that is looked up; its catcher also takes the shorter periods.
LEAST_BLOCK = 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"

Run = tuple[int, int, int]


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs as (first word, number of words, smallest period), by start, then period.

    A run is as long as its period allows: no neighbouring word continues it.
    """
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    runs = [(a + start, length, period) for a, b in repetitive_stretches(ids) for start, length, period in _caught(ids[a:b])]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Where runs can be, as disjoint stretches (first word, word after the last) that each hold their runs whole.

    From its second period on, every word of a run occurs at most one period earlier. For periods up to each power of
    two, a stretch of such words must be long enough for a run, and begins one period earlier.
    """
    order = np.argsort(ids, kind="stable")
    again = np.diff(ids[order]) == 0
    back = np.full(len(ids), len(ids))  # how far back each word occurs last
    back[order[1:][again]] = np.diff(order)[again]
    found, period = [], 1
    while LEAST_REPEATS * (shortest := period // 2 + 1) <= len(ids):
        least = max(LEAST_WORDS - shortest, (LEAST_REPEATS - 1) * shortest)
        breaks = np.concatenate([[-1], np.flatnonzero(back > period), [len(ids)]])
        for k in np.flatnonzero(np.diff(breaks) > least).tolist():
            found.append((max(0, int(breaks[k]) + 1 - period), int(breaks[k + 1])))
        period *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a < merged[-1][1]:
            a, b = merged[-1][0], max(b, merged.pop()[1])
        merged.append((a, b))
    return merged


def _caught(numbers: np.ndarray) -> list[Run]:
    """All runs of a stretch of numbered words, in any order."""
    ids, written = numbers.tolist(), numbers.astype(">u4").tobytes()
    runs: list[Run] = []
    catchers: dict[int, tuple[int, int]] = {}

    def end_run(block: int, end: int) -> None:
        period, first = catchers.pop(block)
        if end - first + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
            runs.append((first - period, end - first + period, period))

    for end in range(1, len(ids) + 1):
        if catchers:
            for block, (period, _) in list(catchers.items()):
                if ids[end - 1] != ids[end - 1 - period]:
                    end_run(block, end - 1)
        block = LEAST_BLOCK
        while end % (block >> 1) == 0 and block < end:
            if block not in catchers:
                period = nearest_copy(written, end, block)
                if period > block >> 1 or period and block == LEAST_BLOCK:
                    first = end - block
                    while first > period and ids[first - 1] == ids[first - 1 - period]:
                        first -= 1
                    catchers[block] = (period, first)
            block <<= 1
    for block in list(catchers):
        end_run(block, len(ids))
    return runs


def nearest_copy(written: bytes, end: int, block: int) -> int:
    """How many words before itself the ``block`` words up to ``end`` occur last, if at most ``block``; else 0.

    ``written`` has four bytes a word. Occurrences so close together are evenly spaced, so the first two tell.
    """
    sought = written[4 * (end - block) : 4 * end]
    first = _whole_word(written, sought, max(0, 4 * (end - 2 * block)), 4 * end)
    return 0 if first == end - block else _whole_word(written, sought, 4 * first + 4, 4 * end) - first


def _whole_word(written: bytes, sought: bytes, start: int, end: int) -> int:
    """The word at which ``sought``, which ends at ``end``, begins for the first time from ``start`` on."""
    at = written.find(sought, start, end)
    while at & 3:
        at = written.find(sought, at + 1, end)
    return at >> 2


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The text with each run cut down to its first period, words joined by one space."""
    if not runs:
        return b" ".join(words)
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(w for w, keep in zip(words, kept, strict=True) if keep)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document its number of words ``n_words``, its ``runs`` and its ``collapsed`` text.

    Words are what stands between ASCII white space, compared exactly. A null text has no words, no runs and an empty
    collapsed text; so has one of white space alone. Repeated rows and rows without ``doc_id`` each give a row.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                of_text = find_runs(words)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in of_text])
                texts.append(collapse(words, of_text).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        found, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the run that repeats most often, and digests of all runs and of the collapsed text.

    Of runs with the same exact number of repeats the first counts, then the one with the smaller period.
    """
    strongest = F.reduce(
        "runs",
        F.lit(None).cast(RUN),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    written = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return periodic_runs(documents).withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
