"""Benchmark passages inside documents, found by counting shared q-grams and confirmed by alignment.

A passage with at most ``k`` edits still shares ``length + 1 - q * (k + 1)`` q-grams with its benchmark item, all on
neighbouring diagonals (text position minus item position). Shared q-grams are counted per item in diagonal bands that
overlap by half, so that every such passage lies wholly in one of them. Bands that reach the bound are aligned.
Short items have shorter q-grams, so that their bound stays above nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices

GRAM_BYTES = 10
EDIT_SHARE = 0.08
BLOCK_BYTES = 4_000_000
TABLE_BITS = 22
# Pairs of equal q-grams that are held at once while they are counted.
PAIRS_AT_ONCE = 4_000_000
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def even_out(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the capitals from À to Þ in lower case, and every white-space byte as a space."""
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lower = data + np.where(capital, np.uint8(32), np.uint8(0))
    return np.where((lower >= 9) & (lower <= 13), np.uint8(32), lower)


def gram_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes, 16 at most, from each position that has that many."""
    code, width = data.astype(np.uint64), 1
    while 2 * width <= min(size, 8):
        code = code[:-width] << np.uint64(8 * width) | code[width:]
        width *= 2
    places = len(data) - size + 1
    return mix(code[:places] * np.uint64(0x9E3779B97F4A7C15) + code[size - width : size - width + places])


def shortened(data: np.ndarray, offsets: np.ndarray, longest: int) -> np.ndarray:
    """The positions that are left when every run of one repeated byte is cut to ``longest`` bytes.

    Passages of at most that length are all still there. Runs end where a text ends.
    """
    ends = np.union1d(np.flatnonzero(data[1:] != data[:-1]) + 1, offsets[1:])
    starts = np.concatenate([[0], ends[:-1]])
    long = ends - starts > longest
    if not long.any():
        return np.arange(len(data))
    keep = np.ones(len(data), bool)
    for start, end in zip(starts[long] + longest, ends[long], strict=True):
        keep[start:end] = False
    return np.flatnonzero(keep)


def align(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a piece of ``text`` starting in its first ``width`` places; where it ends.

    Only alignments that stay on those ``width`` diagonals count.
    """
    places = np.arange(width)
    padded = np.concatenate([text, np.zeros(max(0, len(item) + width - len(text)), np.uint8)])
    cost = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        step = cost + (padded[i : i + width] != letter)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - places) + places
    ends = np.minimum(np.arange(width) + len(item), len(text))
    best = int(np.argmin(cost))
    return int(cost[best]), int(ends[best])


class ItemIndex:
    """The q-grams of a block of benchmark items, with the bound that each item's passages must reach.

    All items have q-grams of ``gram`` bytes, see :func:`gram_size`.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], gram: int) -> None:
        self.items, self.gram = items, gram
        sizes = np.array([len(t) for _, t in self.items], np.int64)
        self.edits = (sizes * EDIT_SHARE).astype(np.int64)
        self.bound = sizes + 1 - gram * (self.edits + 1)
        self.longest = int((sizes + 2 * self.edits).max()) + gram
        codes = [gram_codes(t, gram) for _, t in self.items]
        flat = np.concatenate(codes)
        order = np.argsort(flat, kind="stable")
        self.codes, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.codes & np.uint64((1 << TABLE_BITS) - 1)] = True

    def bands(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (text, item, first diagonal) for all bands of a slice that hold enough shared q-grams."""
        none = np.empty((0, 3), np.int64)
        if len(data) < self.gram:
            return none
        codes = gram_codes(data, self.gram)
        at = np.flatnonzero(self.known[codes & np.uint64((1 << TABLE_BITS) - 1)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        text = np.searchsorted(offsets, at, "right") - 1
        real = (self.codes[found] == codes[at]) & (at + self.gram <= offsets[text + 1])
        at, found, text = at[real], found[real], text[real]
        if not len(at):
            return none
        low, span = -self.longest - 1, len(data) + self.longest + 3
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        parts = np.searchsorted(np.cumsum(self.count[found]), np.arange(0, self.count[found].sum(), PAIRS_AT_ONCE)[1:])
        for f, a, t in zip(*(np.split(x, parts) for x in (found, at, text)), strict=True):
            times = self.count[f]
            posting = np.repeat(self.first[f] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.item[posting]
            band = (np.repeat(a, times) - self.place[posting]) // (self.edits[item] + 1)
            key = (np.repeat(t, times) * len(self.items) + item) * span + band - low
            new, more = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, more]), len(keys)).astype(np.int64)
        pair, band = np.divmod(keys, span)
        text, item = np.divmod(pair, len(self.items))
        enough = counts >= self.bound[item]
        return np.stack([text, item, (band + low) * (self.edits[item] + 1)], axis=1)[enough]

    def passages(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item id, start, end, edits) of every confirmed passage; positions are bytes of the text."""
        left = shortened(data, offsets, self.longest)
        origin, data, offsets = offsets, data[left], np.searchsorted(left, offsets)
        for text, item, start, end, edits in self._confirmed(data, offsets):
            first, last = left[offsets[text] + np.array([start, end - 1])] - origin[text]
            yield text, item, int(first), int(last) + 1, edits

    def _confirmed(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        done = set()
        for text, item, diagonal in self.bands(data, offsets).tolist():
            (item_id, wanted), edits = self.items[item], int(self.edits[item])
            own = data[offsets[text] : offsets[text + 1]]
            begin = max(0, diagonal - int(offsets[text]) - edits)
            width = 4 * edits + 3
            window = own[begin : begin + len(wanted) + width]
            exact = window.tobytes().find(wanted.tobytes())
            cost, end = (0, exact + len(wanted)) if exact >= 0 else align(wanted, window, width)
            if cost <= edits:
                back = window[max(0, end - len(wanted) - edits) : end][::-1]
                start = end - (len(wanted) if cost == 0 else align(wanted[::-1], np.ascontiguousarray(back), 1 + edits)[1])
                found = (text, item_id, begin + start, begin + end, cost)
                if found not in done and (len(wanted) >= GRAM_BYTES or _alone(own, begin + start, begin + end)):
                    done.add(found)
                    yield found


def _alone(text: np.ndarray, start: int, end: int) -> bool:
    """Whether no letter or digit touches a piece of text."""
    around = [text[i] for i in (start - 1, end) if 0 <= i < len(text)]
    return not _LETTER_OR_DIGIT[around].any()


def gram_size(length: int) -> int:
    """Bytes of the q-grams of an item: as many as leave one whole when its edits are spread evenly."""
    return min(GRAM_BYTES, length // (int(length * EDIT_SHARE) + 1))


def index_items(items: list[tuple[int, bytes]]) -> list[ItemIndex]:
    """The indexes of some benchmark items, one for each size of their q-grams."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item_id, text in items:
        if text.strip():
            by_size.setdefault(gram_size(len(text)), []).append((item_id, even_out(np.frombuffer(text, np.uint8))))
    return [ItemIndex(of_size, gram) for gram, of_size in by_size.items()]


def _find(documents: DataFrame, items: list[tuple[int, bytes]]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = index_items(shared.value)
        for batch in batches:
            ids, row, rows = batch.column("doc_id").to_pylist(), 0, []
            for data, offsets in slices(batch.column("text")):
                plain = even_out(data)
                for text, item, start, end, edits in (found for index in indexes for found in index.passages(plain, offsets)):
                    own = data[offsets[text] : offsets[text + 1]].tobytes()
                    before, until = (len(own[:n].decode(errors="ignore")) for n in (start, end))
                    rows.append((ids[row + text], item, before, until, edits))
                row += len(offsets) - 1
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            names = ["doc_id", "item_id", "start", "end", "edits"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        found, "doc_id long, item_id long, start long, end long, edits long"
    )


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every passage of a document that equals a benchmark item within ``EDIT_SHARE`` edits per character.

    Columns: ``doc_id``, ``item_id``, ``start``, ``end`` (code points, end exclusive) and ``edits``. Case (A-Z,
    À-Þ) and the kind of white space make no difference. Items shorter than ``GRAM_BYTES`` bytes must occur exactly, with no
    letter or digit touching them. Null and blank items match nothing, as do null and empty texts. The items are searched in blocks of about ``BLOCK_BYTES``
    bytes, each in one pass over the documents. Repeated rows are reported each.
    """
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = (
        _find(documents, [(r.item_id, bytes(r.text)) for r in items.where(block == b).distinct().collect()]) for b in range(blocks)
    )
    return reduce(DataFrame.unionByName, parts)


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage. Rows with a null ``doc_id`` stay, as nothing else can name them."""
    found = benchmark_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
