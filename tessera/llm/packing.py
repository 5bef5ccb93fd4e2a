"""Training sequences packed from tokenised documents by a grouping genetic algorithm.

Only lengths travel: documents are tokenised once, where they lie, and the pieces' ids, offsets and lengths are dealt
into lots of about ``LOT_PIECES``. Several islands evolve a packing of each lot. A child takes whole well-filled
sequences from one parent, drops the other parent's sequences that hold the same pieces, and best-fits what that
displaces. The islands' best packings then migrate into one last population, whose best packing is kept.
"""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tessera.llm.word_memory import WordMemory
from tessera.session import materialize

CAPACITY = 2048
END_ID = 0
LOT_PIECES = 4096
ISLANDS = 2
POPULATION = 6
GENERATIONS = 10
KNOWN_WORDS = 400_000
KNOWN_PIECES = 200_000
# Texts of visible ASCII and Latin-1 characters, for which lower case and character classes are beyond doubt.
LATIN = re.compile(r"[!-~\xa1-\xac\xae-\xff]*").fullmatch


class WordTokenizer:
    """Token ids of whole texts as little-endian bytes, from a tokenizer that never joins text across white space.

    Words repeat, and so do the pieces that the tokenizer cuts them into, so each is tokenised once and remembered while
    it keeps coming. Words of Latin letters are cut here by the tokenizer's own pattern; all others, and those that may
    hold a special string, go through the tokenizer whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(definition)
        self.tokenizer, self.of_pieces = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.of_pieces.normalizer = normalizers.Sequence([])
        byte_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.of_pieces.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.CharDelimiterSplit(" "), byte_symbols])
        self.cut = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        last = [i for token, i in parts["model"]["vocab"].items() if token.endswith(parts["model"]["end_of_word_suffix"])]
        self.ends_piece = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_piece[last] = True
        self.words = WordMemory(self.encode_words, KNOWN_WORDS)
        self.pieces = WordMemory(self.encode_pieces, KNOWN_PIECES)

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        ids = _ids(self.of_pieces, " ".join(pieces))
        written, start = ids.tobytes(), 0
        for end in (4 * np.flatnonzero(self.ends_piece[ids]) + 4).tolist():
            yield written[start:end]
            start = end

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        texts = [w.decode() for w in words]
        cut = [self.cut(t.lower()) if LATIN(t) and "<|" not in t else None for t in texts]
        encoded = self.pieces.of([piece for pieces in cut if pieces for piece in pieces])
        for text, pieces in zip(texts, cut, strict=True):
            yield _ids(self.tokenizer, text).tobytes() if pieces is None else b"".join(islice(encoded, len(pieces)))

    def encode(self, text: bytes) -> bytes:
        return b"".join(self.words.of(text.split()))


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    return WordTokenizer(definition)


def token_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's tokens, an end id included, in pieces of at most ``CAPACITY``; only longer ones are cut.

    ``tokenizer`` is the definition itself, as JSON. Null and empty texts are one piece, the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = word_tokenizer(shared.value), 0
        end, size = np.array([END_ID], "<u4").tobytes(), 4 * CAPACITY
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = words.encode(text.as_py() or b"") + end
                row += 1
                for k in range(0, len(ids), size):
                    part = ids[k : k + size]
                    rows.append((doc_id, k // size, k // 4, len(part) // 4, zlib.crc32(part), row))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, nth long"
    )


class Packing:
    """Sequences as lists of pieces, with the tokens in each."""

    def __init__(self, sequences: list[list[int]], sizes: list[int]) -> None:
        self.sequences, self.sizes = sequences, sizes
        self.filled = [sum(sizes[i] for i in s) for s in sequences]

    def best_fit(self, pieces: Iterable[int]) -> Packing:
        """Put each piece, in the given order, where it leaves the least room; open a new sequence if none has room."""
        room = sorted((CAPACITY - tokens, k) for k, tokens in enumerate(self.filled))
        for i in pieces:
            at = bisect_left(room, (self.sizes[i], -1))
            left, k = room.pop(at) if at < len(room) else (CAPACITY, len(self.sequences))
            if k == len(self.sequences):
                self.sequences.append([])
                self.filled.append(0)
            self.sequences[k].append(i)
            self.filled[k] += self.sizes[i]
            insort(room, (left - self.sizes[i], k))
        return self

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences are better; among as many, those that gather the room left over in few of them."""
        return -len(self.sequences), sum(tokens * tokens for tokens in self.filled)

    def child(self, other: Packing, chance: random.Random) -> Packing:
        """Half of this packing's well-filled sequences, and of the other packing what goes with them."""
        order = sorted(range(len(self.sequences)), key=self.filled.__getitem__, reverse=True)
        taken = [self.sequences[k] for k in order[: max(1, 2 * len(order) // 3)] if chance.random() < 0.5]
        present = {i for s in taken for i in s}
        kept = [s for s in other.sequences if present.isdisjoint(s)]
        displaced = [i for s in other.sequences if not present.isdisjoint(s) for i in s if i not in present]
        displaced.sort(key=self.sizes.__getitem__, reverse=True)
        return Packing([list(s) for s in taken + kept], self.sizes).best_fit(displaced)


def evolve(sizes: list[int], seeds: list[Packing], chance: random.Random) -> Packing:
    """The best packing after ``GENERATIONS``, or as soon as no packing can have fewer sequences."""
    least = -(-sum(sizes) // CAPACITY)
    population = list(seeds)
    while len(population) < POPULATION and (not population or len(population[0].sequences) > least):
        blur = 0.1 * len(population)
        order = sorted(range(len(sizes)), key=lambda i: sizes[i] * (1 - blur * chance.random()), reverse=True)
        population.append(Packing([], sizes).best_fit(order))
        population.sort(key=Packing.fitness, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0].sequences) <= least:
            break
        children = [p.child(chance.choice(population), chance) for p in population[: POPULATION // 2 + 1]]
        population = sorted(population + children, key=Packing.fitness, reverse=True)[:POPULATION]
    return population[0]


def _island(rows: pd.DataFrame) -> pd.DataFrame:
    """One island's best packing of a lot: ``sequence`` of every piece."""
    rows = rows.sort_values(["doc_id", "piece", "nth"], ignore_index=True)
    chance = random.Random(int(rows["lot"][0]) * ISLANDS + int(rows["island"][0]))
    best = evolve(rows["length"].tolist(), [], chance)
    of_piece = np.empty(len(rows), np.int64)
    for k, pieces in enumerate(best.sequences):
        of_piece[pieces] = k
    return rows.assign(sequence=of_piece)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """The islands' best packings of a lot as parents of the last one: ``sequence_id`` and ``offset`` of every piece."""
    islands = [g.sort_values(["doc_id", "piece", "nth"], ignore_index=True) for _, g in rows.groupby("island")]
    own, lot = islands[0], int(rows["lot"].iloc[0])
    sizes = own["length"].tolist()
    elite = [Packing([list(x) for x in g.groupby("sequence").indices.values()], sizes) for g in islands]
    best = evolve(sizes, sorted(elite, key=Packing.fitness, reverse=True), random.Random(lot))
    sequence, offset = np.empty(len(own), np.int64), np.empty(len(own), np.int64)
    for k, pieces in enumerate(best.sequences):
        sequence[pieces] = (lot << 32) + k
        offset[pieces] = np.cumsum([0] + [sizes[i] for i in pieces[:-1]])
    return own.assign(sequence_id=sequence, offset=offset)[[*_PIECE, "sequence_id", "offset"]]


_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pack(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into few sequences of at most ``CAPACITY`` tokens; one row per piece of a document.

    Adds to :func:`token_pieces` the ``sequence_id`` and the ``offset`` in it, gapless from 0. A piece that fills a
    sequence has one for itself. Repeated rows are packed as often as they come; rows with a null ``doc_id`` too.
    """
    pieces = materialize(token_pieces(documents, tokenizer), "pieces")
    whole = F.col("length") == CAPACITY
    full = pieces.where(whole).select(*_PIECE, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    lots = -(-pieces.where(~whole).count() // LOT_PIECES) or 1
    dealt = pieces.where(~whole).withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece", "nth"), F.lit(lots)))
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    islands = (
        dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        .groupBy("lot", "island")
        .applyInPandas(_island, f"{columns}, nth long, lot long, island int, sequence long")
    )
    packed = islands.groupBy("lot").applyInPandas(_settle, f"{columns}, sequence_id long, offset long")
    return packed.unionByName(full)


def packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences. ``tokenizer_dir`` defaults to the setting ``TOKENIZER_DIR``."""
    return pack_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir, tokenizer_dir)


def pack_documents(spark: SparkSession, documents: DataFrame, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """These documents packed into training sequences."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(documents, file.read())
