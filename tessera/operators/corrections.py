"""What a corrected delivery of a feed file changes, record by record and field by field.

Lines are renumbered when one is added or left out, so line numbers and ids can't pair the two deliveries. Records are
paired by content instead: first those that are equal, then those with the same key (employer and folio, or worker), and
last those that are equal but for the key, which is how a corrected key shows. Every record is paired at most once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.layout import Field
from tessera.operators.repeating import FIRST_SLOT, SLOT_COUNT, SLOT_FIELDS, SLOT_WIDTH
from tessera.session import materialize

# Where each record type holds the values that tell its records apart, as (position, length).
KEYS = {
    ("00", "01", "09", "10", "11"): [(7, 3), (15, 16)],
    ("02", "05", "06"): [(1, 11), (31, 6)],
    ("03",): [(1, 11), (31, 11)],
    ("04",): [(1, 22)],
    ("07", "08"): [(11, 11), (23, 6)],
}
INCIDENT_FIELDS = [("employer_key", 1, 11)] + [
    (f"{name}_{slot + 1}", FIRST_SLOT + SLOT_WIDTH * slot + pos - 1, length)
    for slot in range(SLOT_COUNT)
    for name, (pos, length) in SLOT_FIELDS.items()
]
_RECORD = ["source_file", "record_type"]


def _by_type(piece: Callable[[list[tuple[int, int]]], Column]) -> Column:
    cases = [F.when(F.col("record_type").isin(*types), piece(places)) for types, places in KEYS.items()]
    return F.coalesce(*cases, F.lit(""))


def _key(places: list[tuple[int, int]]) -> Column:
    return F.concat(*[F.substring("payload", pos, length) for pos, length in places])


def _all_but_key(places: list[tuple[int, int]]) -> Column:
    return reduce(lambda text, at: F.overlay(text, F.lit(" " * at[1]), F.lit(at[0]), F.lit(at[1])), places, F.col("payload"))


def _paired(records: DataFrame, equal: Column) -> DataFrame:
    """The n-th old with the n-th new record among those with the same ``equal``; nulls where there is no partner."""
    so_far = Window.partitionBy(*_RECORD, "equal").orderBy("payload", "id").rowsBetween(Window.unboundedPreceding, 0)
    old, new = F.when(~F.col("is_new"), 1), F.when(F.col("is_new"), 1)
    nth = F.when(F.col("is_new"), F.count(new).over(so_far)).otherwise(F.count(old).over(so_far))
    sides = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    values = [F.max(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in sides.items() for c in ("id", "payload")]
    return records.withColumn("equal", equal).withColumn("nth", nth).groupBy(*_RECORD, "equal", "nth").agg(*values).drop("equal", "nth")


def _alone(pairs: DataFrame) -> DataFrame:
    return pairs.filter("old_payload IS NULL OR new_payload IS NULL").select(
        *_RECORD,
        F.coalesce("old_id", "new_id").alias("id"),
        F.coalesce("old_payload", "new_payload").alias("payload"),
        F.col("old_payload").isNull().alias("is_new"),
    )


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records that two deliveries of the same files don't share.

    Both inputs hold ``source_file``, ``id``, ``record_type`` and ``payload``; other columns are ignored, and so is the
    order of records. Returns ``source_file, record_type, change, old_id, new_id, old_payload, new_payload``, where
    ``change`` is ``changed``, ``removed`` or ``added``. Taking the old payloads out of ``before`` and putting the new ones in
    gives ``after``; of repeated records, only the surplus counts. A null payload is read as an empty one.
    """
    sides = [
        side.select(*_RECORD, "id", F.coalesce("payload", F.lit("")).alias("payload"), F.lit(is_new).alias("is_new"))
        for side, is_new in ((before, False), (after, True))
    ]
    different = materialize(_alone(_paired(sides[0].unionByName(sides[1]), F.col("payload"))), "different-records")
    same_key = materialize(_paired(different, _by_type(_key)), "records-by-key")
    both = same_key.filter("old_payload IS NOT NULL AND new_payload IS NOT NULL")
    changes = both.unionByName(_paired(_alone(same_key), _by_type(_all_but_key)))
    change = F.when(F.col("new_payload").isNull(), "removed").when(F.col("old_payload").isNull(), "added").otherwise("changed")
    return changes.select(*_RECORD, change.alias("change"), "old_id", "new_id", "old_payload", "new_payload")


def field_places(layouts: dict[str, tuple[list[str], list[Field] | None]]) -> list[tuple[str, str, int, int]]:
    """Record type, name, position and length of every field; of fields that overlap, the longest only."""
    places = []
    for types, layout in layouts.values():
        fields = INCIDENT_FIELDS if layout is None else [(f.name, f.pos, f.length) for f in layout if f.kind == "slice"]
        kept: list[tuple[str, int, int]] = []
        for name, pos, length in sorted(fields, key=lambda f: -f[2]):
            if all(pos + length <= p or p + n <= pos for _, p, n in kept):
                kept.append((name, pos, length))
        places += [(kind, *f) for kind in types for f in kept]
    return places


def changed_fields(changes: DataFrame, layouts: dict[str, tuple[list[str], list[Field] | None]]) -> DataFrame:
    """One row per field that differs, with its raw old and new text, from :func:`record_changes`.

    Removed and added records have one row with their whole payload and no field, and so have records that differ only
    outside the fields of their layout.
    """
    places = changes.sparkSession.createDataFrame(field_places(layouts), "kind string, field string, pos int, length int")
    old, new = (F.substring(F.col(c), F.col("pos"), F.col("length")) for c in ("old_payload", "new_payload"))
    differs = (F.col("record_type") == F.col("kind")) & (old != new)
    return changes.join(F.broadcast(places), differs, "left").select(
        *_RECORD,
        "change",
        "old_id",
        "new_id",
        "field",
        F.when(F.col("field").isNull(), F.col("old_payload")).otherwise(old).alias("old_value"),
        F.when(F.col("field").isNull(), F.col("new_payload")).otherwise(new).alias("new_value"),
    )
