"""Periodic runs, token counts and whitened vectors against brute force and the tokenizer itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import periodic_runs, token_counts, whitening
from tessera.llm.word_memory import WordMemory

EXTRA = "doc_id long, text string, runs long, x string, n_words string, collapsed int, count long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "n", 2, 3) for i, t in rows], EXTRA)


def runs_by_definition(words):
    """Try every period: maximal stretches that keep it and no smaller one."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = p
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - p]:
                j += 1
            start, length = i - p, j - i + p
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, j)) for q in range(1, p))
            if j > i and length >= max(6, 4 * p) and not smaller:
                found.append((start, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    chance = random.Random(1)
    for _ in range(3000):
        words = [b"%d" % chance.randrange(chance.choice([1, 2, 3, 6])) for _ in range(chance.randint(0, 90))]
        if words and chance.random() < 0.6:
            p, start = chance.randint(1, max(1, len(words) // 4)), chance.randrange(len(words))
            for i in range(start + p, len(words)):
                words[i] = words[i - p]
            words[chance.randrange(len(words))] = b"x"
        assert periodic_runs.find_runs(words) == runs_by_definition(words)


def test_only_repetitive_stretches_are_read_word_by_word():
    plain = list(range(500)) + [3, 1, 4, 1, 5] + list(range(500))
    assert periodic_runs.repetitive_stretches(np.array(plain)) == []
    repeated = plain[:500] + [1, 2, 3] * 5 + plain[500:]
    [(start, end)] = periodic_runs.repetitive_stretches(np.array(repeated))
    assert start <= 500 and 515 <= end < 530


def test_long_runs_of_one_word_and_of_nested_periods():
    assert periodic_runs.find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    nested = ([b"a"] * 700 + [b"b"]) * 8
    assert periodic_runs.find_runs(nested) == sorted([(701 * k, 700, 1) for k in range(8)] + [(0, 5608, 701)], key=lambda r: (r[0], r[2]))


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "so it goes " + "on and " * 5 + "on. \n end"), (2, None), (3, ""), (4, " \t "), (None, "a a a a a a"), (1, "plain")]
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(table(spark, rows)).collect()]
    assert got == [
        (1, 15, [(3, 10, 2)], "so it goes on and on. end"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 0, [], ""),
        (None, 6, [(0, 6, 1)], "a"),
        (1, 1, [], "plain"),
    ]
    assert periodic_runs.periodic_runs(table(spark, [])).count() == 0


def test_the_run_that_repeats_most(spark):
    text = "a b a b a b a b c " + "d " * 6 + "e " * 6 + "f"
    top, none = periodic_runs.run_digests(table(spark, [(1, text), (2, "x")])).collect()
    assert (top.n_runs, top.start, top.length, top.period, top.exponent_milli) == (3, 9, 6, 1, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_counts_equal_the_tokenizer(spark, definition, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 50)
    chance, tokenizer = random.Random(3), Tokenizer.from_str(definition)
    # Made-up texts that mix special strings, white space of all kinds and letters with unusual lower case.
    pieces = ["<|endoftext|>", "<|startoftext|>", "<|", "Σ", "İ", "é", " ", "　", "\x85", "\x1c", "'s", "'LL", "ﬁ", "漢", "²", " ", "\n", "the", "Word", "😀", "7"]
    texts = ["".join(chance.choices(pieces, k=chance.randint(0, 12))) for _ in range(3000)] + ["ab" * 30_000, "word " * 3000, None]
    got = token_counts.count_tokens(table(spark, enumerate(texts)), definition).collect()
    for r, text in zip(got, texts, strict=True):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), n, n > 2048)
    assert token_counts.count_tokens(table(spark, []), definition).count() == 0


def test_word_memory_keeps_frequent_words():
    asked = []
    memory = WordMemory(lambda words: asked.extend(words) or [len(w) for w in words], 4)
    for k in range(50):
        assert list(memory.of([b"often", b"%d" % k, b"often"])) == [5, len(str(k)), 5]
        assert len(memory.recent) + len(memory.earlier) <= 8
    assert asked.count(b"often") == 1


def test_cross_products_are_exact():
    chance = np.random.default_rng(1)
    for rows, spread in ((1, 5), (64, 1), (130, 300), (77, 1 << 40)):
        x = chance.integers(-spread, spread, (rows, 5)) + 1_000_000
        assert (whitening.cross_products(x) == x.T.astype(object) @ x.astype(object)).all()


def test_whitening_of_distinct_vectors(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.normal(size=(400, 20)) @ chance.normal(size=(20, 20))).round(3)
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), 1, 2) for i in range(200)]
    inf, nan = float("inf"), float("nan")
    odd = [(2000, None, 1, 2), (2001, [], 1, 2), (2002, [1.0] * 19 + [None], 1, 2), (2003, [inf] * 20, 1, 2), (2004, [nan] * 20, 1, 2), (2005, [1.0] * 3, 1, 2)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int, x int")
    got = whitening.whiten(frame).toPandas()
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, covariance = len(distinct), np.cov(distinct.T, bias=True)
    assert set(got["n"]) == {n} and set(got["vec_id"]) == {r[0] for r in rows} and len(got) == 16 * len(rows)
    table_ = got[got["vec_id"] < 400].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    first = np.unique(x, axis=0, return_index=True)[1]
    assert np.allclose(np.cov(table_[first].T, bias=True), np.eye(16), atol=1e-6)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1][:16]
    assert np.allclose(got[got["vec_id"] == 5].sort_values("component")["explained"], values / np.trace(covariance), rtol=1e-6)
    assert got[got["vec_id"] == 7]["deviation"].iloc[0] == int(((n * x[7] - distinct.sum(axis=0)) ** 2).sum())
    assert got["identity_error"].max() < 1e-6


def test_nothing_varies(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0
