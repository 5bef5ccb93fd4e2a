"""Linking records of one person whose identifying texts are misspelt, with weights learned from the data.

Two records are compared if a half of their registry key and a half of their tax id agree. One typing error in each leaves
one half of either intact, so no such pair is missed, and few others are compared. Each field then agrees, differs by one
or two edits, or by more. How often each happens to different people is counted on random pairs; how often to the same
person is learned from the compared pairs by expectation maximisation. Both need only the counts of 64 patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

# Fields that identify a person.
IDENTITY = ["rfc_trabajador", "cve_curp", "nom_trabajador"]
# Characters at either end of a field of which one typing error leaves one end as it was: half of its width.
HALVES = {"cve_curp": 9, "rfc_trabajador": 6}
# Agreement of a field: equal, one edit apart, two, or more.
LEVELS = 4
MIN_PROBABILITY = 0.5
_STEPS = 500
_SETTLED = 1e-9


def latest_identities(details: DataFrame) -> DataFrame:
    """Each worker number with the identity on its latest line; numbers whose latest line lacks a field are left out.

    ``details`` are worker details with the ``id`` of their line.
    """
    latest = F.max_by(F.struct(*IDENTITY), F.struct("fecha_carga", "source_file", "id"))
    people = details.filter(F.col("cve_nss").isNotNull()).groupBy(F.col("cve_nss").alias("worker_number")).agg(latest.alias("_l"))
    return people.select("worker_number", "_l.*").dropna()


def _keys(df: DataFrame, name: str) -> DataFrame:
    """Four rows per record, one for each pair of halves."""
    ends = [[F.left(F.col(c), F.lit(n)), F.right(F.col(c), F.lit(n))] for c, n in HALVES.items()]
    keys = [F.struct(F.lit(2 * i + j).alias("ends"), a.alias("first"), b.alias("second")) for i, a in enumerate(ends[0]) for j, b in enumerate(ends[1])]
    return df.select(F.struct(F.col(df.columns[0]).alias("number"), *IDENTITY).alias(name), F.inline(F.array(*keys)))


def _edits(c: str) -> Column:
    """Edits between a field's two values, up to ``LEVELS - 1``, which stands for all greater numbers."""
    near = F.levenshtein(F.col(f"a.{c}"), F.col(f"b.{c}"), LEVELS - 2)
    return F.when(near < 0, LEVELS - 1).otherwise(near).alias(c)


def _pattern_counts(pairs: DataFrame) -> dict[tuple[int, ...], int]:
    return {tuple(r)[:-1]: r["n"] for r in pairs.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n")).collect()}


def _random_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """About as many pairs as ``b`` has rows, whatever they hold."""
    size = max(b.count(), 1)

    def thrown(df: DataFrame, name: str, seed: int) -> DataFrame:
        place = F.pmod(F.xxhash64(F.lit(seed), df.columns[0]), F.lit(size))
        return df.select(F.struct(*IDENTITY).alias(name), place.alias("place"))

    return thrown(a, "a", 1).join(thrown(b, "b", 2), "place").select(*[_edits(c) for c in IDENTITY])


def _shares(counts: dict[tuple[int, ...], float]) -> list[list[float]]:
    """For each field, the share of pairs at each level; no level has a share of zero."""
    total = sum(counts.values()) + LEVELS / 2
    return [[(sum(n for p, n in counts.items() if p[f] == level) + 0.5) / total for level in range(LEVELS)] for f in range(len(IDENTITY))]


def match_probabilities(compared: dict[tuple[int, ...], int], different: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability of being one person for each pattern of levels among the ``compared`` pairs.

    ``different`` holds the patterns of pairs of different people. Fields are taken to err independently.
    """
    others = _shares(different)
    same = [[0.6, 0.3, 0.07, 0.03] for _ in IDENTITY]
    share, total = 0.5, sum(compared.values())
    found: dict[tuple[int, ...], float] = {}
    for _ in range(_STEPS):
        before = share
        for pattern in compared:
            yes, no = share, 1 - share
            for f, level in enumerate(pattern):
                yes, no = yes * same[f][level], no * others[f][level]
            found[pattern] = yes / (yes + no)
        share = (sum(found[p] * n for p, n in compared.items()) + 0.5) / (total + 1)
        same = _shares({p: found[p] * n for p, n in compared.items()})
        if abs(share - before) < _SETTLED:
            break
    return found


def link_records(records: DataFrame, known: DataFrame) -> DataFrame:
    """The most probable of ``known`` for each of ``records``: ``number``, ``known_number`` and ``match_probability``.

    Both hold a number, first, and the columns of ``IDENTITY``. A record without a match of ``MIN_PROBABILITY`` has no row,
    nor has one with a null field. Equally probable matches are decided by the fewest edits, then by the smaller number.
    """
    records = records.dropna(subset=IDENTITY)
    # Numbers with one and the same identity, such as a placeholder, are compared once.
    known = known.dropna(subset=IDENTITY).groupBy(*IDENTITY).agg(F.min(known.columns[0]).alias("_number")).select("_number", *IDENTITY)
    candidates = _keys(records, "a").join(_keys(known, "b"), ["ends", "first", "second"]).select("a", "b").distinct()
    pairs = materialize(
        candidates.select(F.col("a.number").alias("number"), F.col("b.number").alias("known_number"), *[_edits(c) for c in IDENTITY]),
        "compared-people",
    )
    chances = match_probabilities(_pattern_counts(pairs), _pattern_counts(_random_pairs(records, known)))
    levels = ", ".join(f"{c} int" for c in IDENTITY)
    table = pairs.sparkSession.createDataFrame([(*p, c) for p, c in chances.items()], f"{levels}, match_probability double")
    likely = pairs.join(F.broadcast(table.filter(F.col("match_probability") >= MIN_PROBABILITY)), IDENTITY)
    edits = sum((F.col(c) for c in IDENTITY[1:]), F.col(IDENTITY[0]))
    best = F.min(F.struct((-F.col("match_probability")).alias("p"), edits.alias("edits"), "known_number"))
    return likely.groupBy("number").agg(best.alias("_b")).select("number", "_b.known_number", (-F.col("_b.p")).alias("match_probability"))
