"""Log-probabilities of texts under a hidden Markov language model trained on the corpus.

Latent states pass from word to word, and each state has its own word frequencies. Every word that training texts hold
``OWN_COUNT`` times has a probability of its own in every state, so the model grows with the corpus. Rarer and unknown words
share one probability in each state and divide it by their counts, so that every word has an exact probability.

The texts are coded once, in blocks with a word list each. Words are dealt into shares by their hashes. Training is
Baum-Welch over all whole texts: in a round each share sends its words' expected counts to the blocks that hold them, and
sums what the blocks expect under them. Counts travel as one packed array per block and share, not as a row per word. Only
the states' own figures pass through the driver. Scoring is the forward recursion over whole texts, scaled at every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import hashed_words, slices
from tessera.session import discard, materialize

STATES = 6
ROUNDS = 5
OWN_COUNT = 5
BACKGROUND = 0.02  # share of the whole corpus's word frequencies in those of every state
BLOCK_WORDS = 2_000_000  # a block ends with the text that reaches this
SHARE_ENTRIES = 500_000  # entries of the blocks' word lists that a share of the words has on average
END_WORD = 0  # stands for a text's end among word hashes
_SUMS = [f"s{k}" for k in range(STATES)]
# The share that stands for expected counts of other things than words; moves from each state come first in it.
_SHARED, _START, _RARE = -1, STATES, STATES + 1


@dataclass(frozen=True)
class Model:
    """What all words share: expected counts of first states, of moves between states, of all and of rare words by state.

    ``rare_weight`` is the sum of count plus one over rare words and one unknown word; ``weight`` is that sum over all.
    """

    start_counts: np.ndarray
    move_counts: np.ndarray
    totals: np.ndarray
    rare: np.ndarray
    rare_weight: float
    weight: float

    @property
    def start(self) -> np.ndarray:
        return (self.start_counts + 0.01) / (self.start_counts + 0.01).sum()

    @property
    def move(self) -> np.ndarray:
        return (self.move_counts + 0.01) / (self.move_counts + 0.01).sum(axis=1, keepdims=True)

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Probability by state of words with these expected counts, and of all rare words together in a last row."""
        counts = np.concatenate([sums, self.rare[None]])
        overall = np.append(sums.sum(axis=1) + 1, self.rare_weight) / self.weight
        background = np.where(self.totals > 0, BACKGROUND, 1.0)  # A state without words has no frequencies of its own.
        return (1 - background) * counts / np.where(self.totals > 0, self.totals, 1.0) + background * overall[:, None]


def by_time(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A layout in which all texts' first words come first, then all second words, and so on; longer texts lead.

    Returns the new place of every word of the texts laid end to end, and where each time step begins.
    """
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(sizes), np.int64)
    rank[order] = np.arange(len(sizes))
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")  # texts longer than each time
    steps = np.concatenate([[0], np.cumsum(running)])
    time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return steps[time] + np.repeat(rank, sizes), steps


def forward(chances: np.ndarray, steps: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each word's state probabilities given the text up to it, and its own probability given the text before it."""
    move = model.move.astype(chances.dtype)
    states, scale = np.empty_like(chances), np.empty((len(chances), 1), chances.dtype)
    before = np.broadcast_to(model.start.astype(chances.dtype), (steps[1], STATES))
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
        now = (before[: b - a] @ move if a else before) * chances[a:b]
        scale[a:b] = now.sum(axis=1, keepdims=True)
        before = states[a:b] = now / scale[a:b]
    return states, scale[:, 0]


def expected_counts(chances: np.ndarray, steps: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each word's state probabilities given its whole text, and the expected number of moves between states."""
    move = model.move.astype(chances.dtype)
    states, scale = forward(chances, steps, model)
    chances = chances / scale[:, None]
    after, moves = np.ones_like(states), np.zeros((STATES, STATES))
    bounds = steps.tolist()
    for t in range(len(bounds) - 2, 0, -1):
        a, b, previous = bounds[t], bounds[t + 1], bounds[t - 1]
        ahead = chances[a:b] * after[a:b]
        moves += states[previous : previous + b - a].T @ ahead
        after[previous : previous + b - a] = ahead @ move.T
    return states * after, moves * move


def _packed(values: np.ndarray) -> bytes:
    """Four-byte numbers with all their first bytes first, then all second bytes, and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """What ``_packed`` made of arrays of this kind of number."""
    return [np.ascontiguousarray(b.reshape(4, -1).T).view(kind).ravel() for b in _arrays(column, np.uint8)]


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(plain.as_buffer(), kind) for plain in column]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in their block's word list, and a row with that list and its counts in training texts."""
    for batch in batches:
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        row, waiting, sizes = 0, [], []
        for data, offsets in slices(batch.column("text")):
            words, first = hashed_words(data, offsets)
            waiting.append(np.insert(words.view(np.int64), first[1:], END_WORD))
            sizes.append(np.diff(first) + 1)
            done = row + sum(map(len, sizes))
            if done < len(batch) and sum(map(len, waiting)) < BLOCK_WORDS:
                continue
            size = np.concatenate(sizes)
            words, places, counts = np.unique(np.concatenate(waiting), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # Small numbers for frequent words compress well.
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            places = rank[places]
            trained = np.bincount(places[np.repeat(~held_out[row:done], size)], minlength=len(words))
            ends = np.cumsum(size)
            symbols = [_packed(places[a:b]) for a, b in zip(ends - size, ends, strict=True)]
            block = batch.column("row")[row].as_py()
            columns = {
                "block": pa.array([block] * (len(size) + 1), pa.int64()),
                "doc_id": pa.array([*batch.column("doc_id")[row:done].to_pylist(), None], pa.int64()),
                "held_out": pa.array([*held_out[row:done].tolist(), None], pa.bool_()),
                "symbols": pa.array([*symbols, None], pa.binary()),
                "words": pa.array([None] * len(size) + [words[order]], pa.list_(pa.int64())),
                "counts": pa.array([None] * len(size) + [trained], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)
            row, waiting, sizes = done, [], []


def _dealt(shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Splits every block's word list into one row per share of the words."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(c) for c in ("block", "words", "counts")), strict=True):
                words, counts = words.values.to_numpy(), counts.values.to_numpy()
                share = (words.view(np.uint64) % np.uint64(shares)).astype(np.int32)
                order = np.argsort(share, kind="stable").astype(np.uint32)
                held, first = np.unique(share[order], return_index=True)
                places = np.split(order, first[1:])
                columns = {
                    "share": pa.array(held),
                    "block": pa.array([block.as_py()] * len(held), pa.int64()),
                    "places": pa.array([p.tobytes() for p in places], pa.binary()),
                    "words": pa.array([words[p].tobytes() for p in places], pa.binary()),
                    "counts": pa.array([counts[p].tobytes() for p in places], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return deal


def _numbered(lists: pa.Table) -> pa.Table:
    """Numbers one share's words, those with probabilities of their own first, and leaves out words unseen in training.

    The first row has the words and counts by number. Each block has a row with the places and numbers of its words: own
    ones that its training texts hold, then other own ones, then rare ones.
    """
    words, places, counts = (_arrays(lists.column(c), k) for c, k in (("words", np.int64), ("places", np.uint32), ("counts", np.int64)))
    words, number = np.unique(np.concatenate(words), return_inverse=True)
    n = np.bincount(number, np.concatenate(counts), len(words)).astype(np.int64)
    order = np.argsort(np.where(n >= OWN_COUNT, 0, np.where(n > 0, 1, 2)), kind="stable")
    own, known = int((n >= OWN_COUNT).sum()), int((n > 0).sum())
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    rows = []
    for place, at, count in zip(places, np.split(rank[number], np.cumsum([len(p) for p in places])[:-1]), counts, strict=True):
        learned = (at < own) & (count > 0)
        rest = np.flatnonzero(~learned & (at < known))
        rest = rest[np.argsort(at[rest] >= own, kind="stable")]
        rows.append([x.tobytes() for x in (place[learned], at[learned], place[rest], at[rest])])
    packed = dict(zip(("places", "numbers", "other_places", "other_numbers"), zip(*rows, strict=True), strict=True))
    columns = {
        "share": pa.array([lists.column("share")[0].as_py()] * (len(rows) + 1), pa.int32()),
        "block": pa.array([None, *lists.column("block").to_pylist()], pa.int64()),
        **{name: pa.array([None, *values], pa.binary()) for name, values in packed.items()},
        "own_words": pa.array([words[order[:own]]] + [None] * len(rows), pa.list_(pa.int64())),
        "own": pa.array([n[order[:own]]] + [None] * len(rows), pa.list_(pa.int64())),
        "rare": pa.array([n[order[own:known]]] + [None] * len(rows), pa.list_(pa.int64())),
    }
    return pa.table(columns)


def _look_up(lists: pa.Table, words: pa.Table) -> pa.Table:
    """For every block that holds words of one share, their expected counts by state and, if given, their counts ``n``.

    Rare words come last in a block's list and have no expected counts.
    """
    sums = np.column_stack([pc.list_flatten(words.column(s)).to_numpy() for s in _SUMS]).astype(np.float32)
    n = pc.list_flatten(words.column("n")).to_numpy()
    numbers = _arrays(lists.column("numbers"), np.uint32)
    found = [_packed(sums[at[at < len(sums)]]) for at in numbers]
    counted = len(words) > 0 and words.column("n")[0].is_valid
    counts = [n[at].tobytes() if counted else None for at in numbers]
    return lists.append_column("sums", pa.array(found, pa.binary())).append_column("n", pa.array(counts, pa.binary()))


def looked_up(lists: DataFrame, words: DataFrame) -> DataFrame:
    """Each block's rows of ``lists`` with what ``words`` holds for the words' numbers."""
    words = words.withColumnRenamed("share", "own_share")
    return lists.groupBy("share").cogroup(words.groupBy("own_share")).applyInArrow(
        _look_up, "share int, block long, places binary, numbers binary, sums binary, n binary"
    )


def _block(texts: pa.Table, words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's symbols end to end, its texts' sizes, the place of every symbol in ``words`` (-1: none), expected counts."""
    symbols = _unpacked(texts.column("symbols"), np.uint32)
    everything = np.concatenate(symbols)
    places = np.concatenate([np.empty(0, np.uint32), *_arrays(words.column("places"), np.uint32)])
    row = np.full(max(int(everything.max()), int(places.max(initial=0))) + 1, -1)
    row[places] = np.arange(len(places))
    sums = np.concatenate([np.empty(0, np.float32), *_unpacked(words.column("sums"), np.float32)])
    return everything, np.array([len(s) for s in symbols]), row, sums.reshape(-1, STATES).astype(float)


def _expect(model: Model, texts: pa.Table, words: pa.Table) -> pa.Table:
    """One block's part in a round: expected counts by state of its words, of rare words, moves and first states."""
    schema = pa.schema([("share", pa.int32()), ("numbers", pa.binary()), ("sums", pa.binary())])
    if not len(texts):
        return schema.empty_table()
    symbols, sizes, row, sums = _block(texts, words)
    at, steps = by_time(sizes)
    rows = np.empty(len(at), np.int64)
    rows[at] = row[symbols]
    weight, moves = expected_counts(model.chances(sums).astype(np.float32)[rows], steps, model)
    rows[rows < 0] = len(sums)
    by_word = np.column_stack([np.bincount(rows, weight[:, k], len(sums) + 1) for k in range(STATES)]).astype(np.float32)
    shared = np.concatenate([moves, weight[: steps[1]].sum(axis=0)[None], by_word[-1:]]).astype(np.float32)
    numbers = words.column("numbers").to_pylist()
    parts = np.split(by_word[:-1], np.cumsum([len(x) // 4 for x in numbers]))[: len(numbers)]
    columns = [
        [*words.column("share").to_pylist(), _SHARED],
        [*numbers, np.arange(len(shared), dtype=np.uint32).tobytes()],
        [*map(_packed, parts), _packed(shared)],
    ]
    return pa.table(columns, schema=schema)


def _added(parts: pa.Table) -> pa.Table:
    """The sum of all blocks' expected counts for the words of one share."""
    numbers = _arrays(parts.column("numbers"), np.uint32)
    total = np.zeros((max((1 + int(at.max()) for at in numbers if len(at)), default=0), STATES))
    for at, sums in zip(numbers, _unpacked(parts.column("sums"), np.float32), strict=True):
        total[at] += sums.reshape(-1, STATES)  # A block has each word once.
    columns = {s: pa.array([total[:, k]], pa.list_(pa.float64())) for k, s in enumerate(_SUMS)}
    return pa.table({"share": parts.column("share")[:1], **columns})


def _with(model: Model, work: Callable[[Model, pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda texts, words: work(model, texts, words)


def _total(counts: str, kind: str = "long") -> Column:
    """The sum of all numbers in a column of arrays."""
    return F.coalesce(F.sum(F.aggregate(counts, F.lit(0).cast(kind), lambda total, x: total + x)), F.lit(0).cast(kind))


def _first_shares() -> list[Column]:
    """The words' counts dealt out to the states by the words' hashes alone."""

    def part(word: Column, k: int) -> Column:
        return F.pmod(F.xxhash64(word, F.lit(k)), F.lit(1000)) + 50

    def dealt(k: int) -> Column:
        return F.zip_with("own_words", "own", lambda w, n: n * part(w, k) / sum((part(w, j) for j in range(1, STATES)), part(w, 0)))

    return [dealt(k).alias(s) for k, s in enumerate(_SUMS)]


def train(texts: DataFrame, lists: DataFrame, vocabulary: DataFrame) -> tuple[Model, DataFrame]:
    """Baum-Welch over all texts: what words share, and the table of the words' expected counts by state.

    ``texts`` are the coded texts, ``lists`` the numbers of the blocks' words and ``vocabulary`` the shares' words with
    their counts in all of ``texts``. The first counts by state follow from the words' hashes alone.
    """
    size = F.coalesce(F.sum(F.size("own") + F.size("rare")), F.lit(0))
    own, rare, distinct, rare_words = vocabulary.agg(_total("own"), _total("rare"), size, F.coalesce(F.sum(F.size("rare")), F.lit(0))).first()
    sums = materialize(vocabulary.select("share", *_first_shares()), "word-states")
    fixed = {"rare_weight": float(rare + rare_words + 1), "weight": float(own + rare + distinct + 1)}
    even = np.full(STATES, rare / STATES)
    model = Model(np.ones(STATES), 0.1 + 10 * np.eye(STATES), _totals(sums) + even, even, **fixed)
    for _ in range(ROUNDS):
        words = looked_up(lists, sums.where(F.col("share") != _SHARED).withColumn("n", F.lit(None).cast("array<long>"))).drop("n")
        parts = texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_with(model, _expect), "share int, numbers binary, sums binary")
        states = ", ".join(f"{s} array<double>" for s in _SUMS)
        before, sums = sums, materialize(parts.groupBy("share").applyInArrow(_added, f"share int, {states}"), "word-states")
        discard(before)
        row = sums.where(F.col("share") == _SHARED).first()
        if not row:
            break
        shared = np.array([row[s] for s in _SUMS]).T
        model = Model(shared[_START], shared[:STATES], _totals(sums) + shared[_RARE], shared[_RARE], **fixed)
    return model, sums


def _totals(sums: DataFrame) -> np.ndarray:
    return np.array(sums.where(F.col("share") != _SHARED).agg(*(_total(s, "double") for s in _SUMS)).first(), float)


def _score(model: Model, texts: pa.Table, words: pa.Table) -> pa.Table:
    """Scores of one block's texts; ``words`` are those seen in training, rare ones without expected counts."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
        + [("base_score", pa.float64()), ("score", pa.float64())]
    )
    if not len(texts):
        return schema.empty_table()
    symbols, sizes, row, sums = _block(texts, words)
    counts = _arrays(words.column("n"), np.int64)
    n = np.concatenate([*counts, np.zeros(1, np.int64)])  # The last row stands for unknown words.
    with_sums = pc.binary_length(words.column("sums")).to_numpy() // (4 * STATES)  # Such words lead each list.
    own = np.concatenate([*(np.arange(len(c)) < k for c, k in zip(counts, with_sums, strict=True)), np.zeros(1, bool)])
    known = model.chances(sums)
    chances = np.empty((len(n), STATES))
    chances[own] = known[:-1]
    chances[~own] = known[-1] * ((n[~own] + 1) / model.rare_weight)[:, None]
    at, steps = by_time(sizes)
    rows = row[symbols]
    by_step = np.empty(len(at), np.int64)
    by_step[at] = rows
    _, scale = forward(chances[by_step], steps, model)
    starts = np.cumsum(sizes) - sizes
    known = np.add.reduceat((rows >= 0).astype(np.int64), starts)
    base = np.add.reduceat(np.log10((n + 1) / model.weight)[rows], starts)
    score = np.add.reduceat(np.log10(scale)[at], starts)
    columns = [texts.column("doc_id"), texts.column("held_out"), sizes, known, base, score]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], schema=schema)


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of the texts that are not ``held_out``; one row per input row.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (each word by its count alone, plus one) and ``score`` (the model's), both log10 of
    the text's probability. Null and empty texts consist of their end. A row whose ``held_out`` is null is held out.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col("text").cast("binary"),
    )
    schema = "block long, doc_id long, held_out boolean, symbols binary, words array<long>, counts array<long>"
    coded = materialize(rows.mapInArrow(_coded, schema), "coded-texts")
    texts = coded.where("symbols IS NOT NULL").select("block", "doc_id", "held_out", "symbols")
    lists = coded.where("words IS NOT NULL").select("block", "words", "counts")
    entries = lists.agg(F.sum(F.size("words"))).first()[0] or 0
    dealt = lists.mapInArrow(_dealt(1 + entries // SHARE_ENTRIES), "share int, block long, places binary, words binary, counts binary")
    packed = "places binary, numbers binary, other_places binary, other_numbers binary"
    numbered = dealt.groupBy("share").applyInArrow(_numbered, f"share int, block long, {packed}, own_words array<long>, own array<long>, rare array<long>")
    numbered = materialize(numbered, "word-numbers")
    vocabulary = numbered.where("block IS NULL").select("share", "own_words", "own", "rare")
    lists = numbered.where("block IS NOT NULL")
    tokens = sum(vocabulary.agg(_total("own"), _total("rare")).first())
    model, sums = train(texts.where("NOT held_out"), lists.select("share", "block", "places", "numbers"), vocabulary)
    everything = [F.concat(c, f"other_{c}").alias(c) for c in ("places", "numbers")]
    seen = vocabulary.select("share", F.concat("own", "rare").alias("n")).join(sums, "share", "left")
    known = looked_up(lists.select("share", "block", *everything), seen).drop("share", "numbers")
    scores = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _with(model, _score), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    trained = F.lit(tokens).cast("long").alias("train_tokens")
    result = materialize(scores.select("doc_id", "held_out", "n_tokens", "n_known", trained, "base_score", "score"), "scores")
    discard(numbered, coded, sums)
    return result


def fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, by the checksum of the id as text, is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
