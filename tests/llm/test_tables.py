"""Jobs on conversations, vectors and urls, and the order of the pipeline."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import conversations, urls, vector_search


def test_escaping_leaves_no_control_string_and_comes_back():
    chance = random.Random(3)
    pieces = ["<", "|", ">", "\\", "[INST]", "</s>", "<|turn|>", "<|end|>", "a", "\n", "[", "]", "/"]
    for _ in range(5000):
        text = "".join(chance.choices(pieces, k=6))
        assert not any(c in conversations.escape(text) for c in ("<|", "|>", "[INST]", "</s>"))
        formatted = conversations.format_turn("user", conversations.escape(text)) + conversations.format_turn("assistant", "b")
        assert [(r, conversations.unescape(t)) for r, t, _, _ in conversations.read_turns(formatted)] == [("user", text), ("assistant", "b")]


def test_parts_become_placeholders_in_order(spark):
    part = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    # Made-up turns with one part of each kind.
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None), ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, None, None, None, None, 3)]
    turns = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, parts), (2, None, "user", [])], f"conv_id long, turn long, role string, parts array<{part}>")
    got = conversations.format_conversations(turns).where("conv_id = 1").collect()
    written = "".join(r.formatted for r in got)
    assert [t for _, t, _, _ in conversations.read_turns(written)] == ["See <|image:0|><|audio:1|><|document:2|>", ""]
    assert [(a.type, a.ref) for r in got for a in r.attachments] == [("image", "a.png"), ("audio", "b.wav"), ("document", "")]
    assert sum(r.expanded_tokens for r in got) == 4 + 50 + 1536
    assert conversations.format_conversations(turns.limit(0)).count() == 0


def test_conversations_read_back_as_they_were_said(spark):
    # Made-up turns: control strings, repeated and null turns, a null role and text, a conversation without a number.
    said = [(7, 1, "assistant", "b<|end|>"), (7, 0, "user", "a"), (7, 1, "assistant", "b<|end|>"), (8, None, None, None), (None, 2, "assistant", "ñ"), (None, 1, "user", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.read_back(conversations.format_conversations(conversations.text_parts(turns))).collect()}
    want = {
        7: (["user\na\n", "assistant\nb<|end|>\n", "assistant\nb<|end|>\n"], "b<|end|>b<|end|>"),
        8: (["\n\n"], ""),
        None: (["user\n\n", "assistant\nñ\n"], "ñ"),
    }
    assert got.keys() == want.keys()
    for conv_id, (spoken, learned) in want.items():
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(spoken), hashlib.sha256("".join(spoken).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    chance = np.random.default_rng(1)
    rows = [(i, [float(x) for x in (np.ones(4) if i % 3 == 0 else chance.normal(size=4))]) for i in range(600)]
    odd = [(1000, None), (1050, [1.0, None, 1.0, 1.0]), (1100, [float("nan")] * 4), (None, [9.0] * 4), (1150, []), (1200, [2.0, 1.0]), (1201, [1.0, 1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.top_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float))
    want = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:5]
        want |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(best, 1)}
    want.add((1200, 1, 1201, 256 * 256 * 3))  # the only other vector of its length
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.top_neighbours(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    return urls.train(spark.createDataFrame(urls.LABELLED, "url string, label int"))


def test_longest_rule_decides(spark, model):
    cases = {
        "http://A.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/1?x#y": ("example.org", "/en/1", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "https://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "https://casino-bets.example.net/en/5": ("casino-bets.example.net", "/en/5", None, "block"),
        "https://news.weather.example.net?/de/": ("news.weather.example.net", "", None, "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    for r, want in zip(urls.judge(pages, urls.RULES, model).orderBy("page_id").collect(), cases.values(), strict=True):
        assert (r.host, r.path, r.rule) == want[:3]
        assert r.verdict == want[3] if want[3] else r.verdict in ("allow", "block")


def test_stages_name_their_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "contamination", "secrets", "packing"]


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    chance, words = random.Random(11), [f"w{i}" for i in range(400)]

    def prose(n):
        return " ".join(chance.choices(words, k=n))

    texts = {i: prose(80) for i in range(400)}
    for i in range(0, 400, 4):  # Made-up insults, so that there is something to learn.
        texts[i] += (" you " + chance.choice(["blockhead", "nitwit", "dunce"]) + " " + prose(15)) * 2
    question, key = prose(30), "Zx9Qw3Er7Ty1Ui5Op8As2Df"  # A key made up for this test.
    texts |= {501: texts[1] + " more", 502: prose(20) + " " + question + " " + prose(20), 503: f"{prose(50)} key {key}.", 504: None, 505: None}
    folder = str(tmp_path)
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    packed = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(400) if i % 4} | {503, 504, 505}
    assert set(packed) == clean
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = tokenizer.encode(texts[503].replace(key, "[secret]"), add_special_tokens=False).ids + [0]
    assert packed[503].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert max(r.offset + r.length for r in packed.values()) <= 2048
