"""How many tokens a text has for a byte-pair tokenizer, counted without making tokens.

The symbols of a word piece form a linked list, and a heap holds its adjacent pairs that the vocabulary can merge. The
pair of lowest rank merges first, the leftmost of several, and its new neighbours enter the heap. What is left when the
heap is empty is as many tokens as there were symbols, less the merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.word_memory import WordMemory

TOKEN_LIMIT = 2048
KNOWN_WORDS = 400_000
KNOWN_PIECES = 200_000

Ranks = dict[tuple[str, str], int]


def merged_length(symbols: list[str], ranks: Ranks) -> int:
    """Tokens that ``symbols`` merge to. ``ranks`` orders the pairs that may merge; the list is used up."""
    left = len(symbols)
    before, after = list(range(-1, left - 1)), list(range(1, left + 1))
    symbols.append("")  # The end, which merges with nothing.
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if ranks.get((symbols[i], symbols[j])) != rank:
            continue  # An earlier merge took one of the two.
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        after[i], after[j] = after[j], j
        if after[i] < len(before):
            before[after[i]] = i
        left -= 1
        for first in (before[i], i):
            if first >= 0 and (new := ranks.get((symbols[first], symbols[after[first]]))) is not None:
                heappush(heap, (new, first))
    return left


class TokenCounter:
    """Counts tokens as the tokenizer of a definition would make them, without begin and end tokens.

    The tokenizer itself only normalises words and cuts them into pieces. It must not join text across white space and
    must have a symbol for every byte. Its special strings inside a text are one token each.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        self.ranks: Ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        tokenizer = Tokenizer.from_str(definition)
        self.normalise, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.words = WordMemory(lambda words: map(self.count_word, words), KNOWN_WORDS)
        self.pieces = WordMemory(lambda pieces: map(self.count_piece, pieces), KNOWN_PIECES)

    def count_piece(self, piece: str) -> int:
        return merged_length([*piece[:-1], piece[-1] + self.word_end], self.ranks)

    def count_word(self, word: bytes) -> int:
        between = self.special.split(word.decode())
        pieces = [piece for part in between if part for piece, _ in self.cut(self.normalise(part))]
        return len(between) - 1 + sum(self.pieces.of(pieces))

    def count(self, text: bytes) -> int:
        return sum(self.words.of(text.split()))


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """The counter of this process, which keeps its words from task to task."""
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens and whether these are more than ``TOKEN_LIMIT``.

    ``definition`` is a tokenizer's JSON. Null and empty texts have no bytes and no tokens. Repeated rows and rows
    without ``doc_id`` each give a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column("text")]
            tokens = np.array([counter.count(text) for text in texts], np.int64)
            columns = [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens), pa.array(tokens > TOKEN_LIMIT)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents. ``tokenizer_dir`` defaults to the setting ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), file.read())
