"""Near-duplicate documents by min-max hashing.

Each document's set of five-word shingles is permuted ``PERMUTATIONS`` times, and both the smallest and the largest
value under each permutation are kept: two signature values for one hash evaluation. Bands of signature values bring
likely pairs together, full shingle sets confirm them, and links are followed transitively.

How it stays whole without comparing all pairs:

* Documents with equal shingle sets collapse into one class before anything else.
* In a band's bucket every member is compared with the smallest one. Links found so far merge most of a bucket, and
  only pairs that lie in different groups even then are compared too, in blocks of bounded size. Every pair that
  shares a bucket is therefore either compared or already known to belong together.
* A pair at the threshold misses all bands with a probability below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, shingle_sets
from tessera.operators.components import connected_components
from tessera.session import discard, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 80
BAND_VALUES = 4
BLOCK_ROWS = 512

_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a non-empty set under each permutation, side by side."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 8192):
        permuted = np.multiply.outer(_FACTORS, shingles[start : start + 8192])
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    return np.stack([low, high], axis=1).reshape(-1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``BAND_VALUES`` signature values; keys of different bands never meet by design."""
    bands = signature.reshape(-1, BAND_VALUES)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, keys = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64).astype(np.int64))
            xors.append(np.bitwise_xor.reduce(mix(shingles)).astype(np.int64))
            keys.append(band_keys(min_max_signature(shingles)).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(xors, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_sum", "set_xor", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.view(np.int64) for x in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])


def _similar(shared: Column, left: Column, right: Column) -> Column:
    return 100 * shared >= SIMILARITY_PERCENT * (left + right - shared)


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the odd rows and the members of one block of a bucket, where their groups differ."""
    members = block[~block["odd"]]
    values = np.concatenate(members["shingles"].to_numpy()) if len(members) else np.empty(0, np.int64)
    sizes = members["shingles"].map(len).to_numpy()
    vocabulary, codes = np.unique(values, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(members) else None
    found = []
    for row in block[block["odd"]].itertuples():
        if not len(members):
            break
        at = np.minimum(np.searchsorted(vocabulary, row.shingles), len(vocabulary) - 1)
        present = np.zeros(len(vocabulary), np.int64)
        present[at[vocabulary[at] == row.shingles]] = 1
        shared = np.add.reduceat(present[codes], starts)
        linked = (100 * shared >= SIMILARITY_PERCENT * (sizes + len(row.shingles) - shared)) & (members["group"] != row.group)
        found.append(pd.DataFrame({"low": row.id, "high": members["id"][linked].groupby(members["group"]).min()}))
    return pd.concat(found) if found else pd.DataFrame({"low": [], "high": []}, dtype="int64")


def _leftover_links(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links inside buckets whose members are in several groups after comparison with the smallest member.

    The largest group of a bucket needs no comparison within itself, so the rows of the other groups ("odd" rows)
    meet all members, both sides in blocks of about ``BLOCK_ROWS`` rows.
    """
    grouped = members.join(groups, members["id"] == groups["node"], "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("group")
    )
    sizes = grouped.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    split = (
        sizes.groupBy("bucket")
        .agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("rows"), F.max("n").alias("most"))
        .where(F.col("rows") > F.col("most"))
        .select(
            "bucket",
            "main",
            F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("member_blocks"),
            F.ceil((F.col("rows") - F.col("most")) / BLOCK_ROWS).cast("int").alias("odd_blocks"),
        )
    )
    rows = grouped.join(split, "bucket")

    def own_block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every_block(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    row = ["bucket", "id", "group"]
    odd = rows.where(F.col("group") != F.col("main")).select(
        *row, F.lit(True).alias("odd"), own_block("odd_blocks").alias("i"), every_block("member_blocks").alias("j")
    )
    met = rows.select(
        *row, F.lit(False).alias("odd"), every_block("odd_blocks").alias("i"), own_block("member_blocks").alias("j")
    )
    blocks = odd.unionByName(met).join(sets, "id")
    return blocks.groupBy("bucket", "i", "j").applyInPandas(_compare_block, "low long, high long").distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``; one row per input row.

    Two documents are linked if their sets of distinct five-word shingles have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks that document. A document of
    fewer than five words has one shingle, its whole word sequence. Null, empty and blank texts have none, and are
    linked with nothing. Rows that repeat a ``doc_id`` are all returned; a null ``doc_id`` has a null component unless
    a document with an id has the same shingles. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"
    prints = materialize(texts.mapInArrow(_fingerprints, schema), "fingerprints")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = prints.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first"))
    of_class = materialize(prints.drop("bands").join(classes, same_set, "left"), "classes")

    firsts = of_class.where(F.col("doc_id") == F.col("first")).select("doc_id").distinct()
    entries = (
        prints.join(firsts, "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    )
    shared = entries.groupBy("bucket").agg(F.min("id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    members = materialize(entries.join(shared.drop("rows"), "bucket").where("id != smallest"), "buckets")

    pairs = members.select(F.col("smallest").alias("low"), F.col("id").alias("high")).distinct()
    wanted = members.select("id").union(members.select("smallest")).distinct()
    sets = materialize(
        texts.join(wanted, texts["doc_id"] == wanted["id"], "left_semi").mapInArrow(_sets, "id long, shingles array<long>"), "sets"
    )
    low = sets.select(F.col("id").alias("low"), F.col("shingles").alias("low_set"))
    high = sets.select(F.col("id").alias("high"), F.col("shingles").alias("high_set"))
    links = materialize(
        pairs.join(high, "high")
        .join(low, "low")
        .where(_similar(F.size(F.array_intersect("low_set", "high_set")), F.size("low_set"), F.size("high_set")))
        .select("low", "high"),
        "links",
    )
    first_groups = connected_components(links, "low", "high")
    groups, more = first_groups, materialize(_leftover_links(members, first_groups, sets), "links")
    if not more.isEmpty():
        found = first_groups.select(F.col("node").alias("low"), F.col("component").alias("high"))
        groups = connected_components(found.unionByName(more), "low", "high")
    result = materialize(
        of_class.join(groups, of_class["first"] == groups["node"], "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
        ),
        "near-duplicates",
    )
    discard(prints, of_class, members, sets, links, more, first_groups, groups)
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Documents without words are duplicates of nothing and stay, as do rows with a null ``doc_id``.
    """
    dropped = near_duplicate_groups(documents).where("component_id IS NOT NULL AND NOT kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")
