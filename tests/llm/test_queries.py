"""Each query over a small made-up folder of tables, column by column, and the pipeline over the same."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postpulse.llm import queries
from postpulse.llm.chunk_encoder import tokenizer_path
from tests.llm.test_filters import brute_force as benchmark_hits
from tests.llm.test_near_duplicates import all_pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = "which of these seven rivers flows into the northern sea and carries no boats"


def fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def texts():
    # Made-up documents; every fourth is rude, some are copies, and one quotes a benchmark item.
    rng = random.Random(1)
    plain = "river stone morning letter garden window market bread silver road winter song table paper".split()
    rude = "awful idiot stupid trash moron".split()
    out = {i: " ".join(rng.choices(plain + rude * (i % 4 == 0) * 3, k=40)) for i in range(200)}
    out |= {200: out[1], 201: out[1].upper() + " end", 202: f"Note: {ITEM.title()}!", 203: None, 204: "", 205: " \n", 206: "Été 日本"}
    return out


@pytest.fixture(scope="module")
def tables(spark, texts):
    folder = queries.new_folder(spark, "test_queries")
    docs = [(i, t, "en", "abc"[i % 3] if i % 5 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(folder + "/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", "no such text")], "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_token_ids_and_counts(spark, tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    shards, counts = by_id(queries.encode_to_shards(spark, tables)), by_id(queries.count_tokens(spark, tables))
    start = 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids
        crc = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert (shards[i].start, shards[i].n_tokens, shards[i].ids_crc32) == (start, len(ids) + 1, crc)
        assert counts[i][1:] == (len((texts[i] or "").encode()), len(ids), len(ids) > 512)
        start += len(ids) + 1


def test_toxicity_is_learnt_without_the_held_out(spark, tables, texts):
    got = by_id(queries.score_toxicity(spark, tables))
    assert set(got) == set(texts)
    for i, r in got.items():
        assert (r.held_out, r.predicted) == (fold(i, 5) == 0, int(r.score >= 0.5)) and 0 <= r.score <= 1
    held_out = [i for i in range(200) if got[i].held_out]
    assert sum(got[i].predicted == (i % 4 == 0) for i in held_out) > 0.9 * len(held_out)


def test_sizes_of_the_mix(spark, tables, texts):
    got = by_id(queries.mix_sources(spark, tables))
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {i: r.size for i, r in got.items()} == sizes
    assert sum(r.taken for r in got.values()) <= sum(sizes.values())
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in got.values())


def test_benchmark_hits(spark, tables, texts):
    for i, r in by_id(queries.find_benchmark_passages(spark, tables)).items():
        n_words, n_hit, items = benchmark_hits(texts[i], [("q1", ITEM), ("q2", "no such text")], 10)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert r[1:] == (n_words, n_hit, len(items), digest, n_hit > 0)


def test_components_of_copies(spark, tables, texts):
    want = all_pairs(list(texts.items()), 3, 85)
    got = by_id(queries.link_near_duplicates(spark, tables))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (n, least, i == least) for i, (n, least) in want.items()}


def test_edits_and_repeated_passages(spark, tables, texts):
    order = sorted(texts, reverse=True)
    edits = by_id(queries.fingerprint_edits(spark, tables))
    removed = by_id(queries.remove_repeated_passages(spark, tables))
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + other[:n]
        assert (edits[i].n_chars, edits[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        # Only the copy of a whole text shares 200 bytes with another one.
        gone = len(text) if i in (1, 200) and len(text) >= 200 else 0
        left = hashlib.sha256(b"" if gone else text.encode()).hexdigest()
        assert removed[i][1:] == (len(text.encode()), gone, int(gone > 0), left)


def test_pipeline(spark, tables, texts):
    docs = spark.read.parquet(tables + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id for r in docs.collect()}
    assert kept.isdisjoint({200, 201, 202}) and {1, 203, 204, 205, 206} <= kept
    assert sum(i % 4 == 0 for i in kept if i < 200) < 5 and sum(i % 4 > 0 for i in kept if i < 200) > 145
    shards = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in shards} <= kept
    mixed = sum(len(WORD.findall(texts[r.doc_id] or "")) for r in shards)
    assert 0.9 < mixed / sum(len(WORD.findall(texts[i] or "")) for i in kept) <= 1
