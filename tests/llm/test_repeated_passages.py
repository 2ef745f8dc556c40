"""Removal of repeated passages against a brute-force search for every string."""

import hashlib
import random
from collections import Counter

import pytest

from postpulse.llm import repeated_passages as rp


def brute_force(texts, length):
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        out[doc] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(
    ("length", "at_once", "common"), [(40, 1 << 21, 1 << 15), (200, 4000, 1 << 15), (33, 500, 1 << 15), (200, 4000, 4), (40, 500, 9)]
)
def test_repeats_match_brute_force(spark, odd_docs, monkeypatch, length, at_once, common):
    monkeypatch.setattr(rp, "AT_ONCE", at_once)
    if common < 1 << 15:
        monkeypatch.setattr(rp, "COMMON", common)
        monkeypatch.setattr(rp, "SAMPLED", 1)
    rng = random.Random(length)
    base = "".join(rng.choices("abcd é", k=6000))
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            a = rng.randrange(5000)
            parts += [base[a : a + rng.randint(0, 500)], "".join(rng.choices("abcdé", k=rng.randint(0, 60)))]
        texts.append("".join(parts))
    texts += [texts[0], "x" * (length + 60), "y" * length, "y" * (length - 1), "ab" * length]
    # Texts that repeat only themselves, a few bytes on.
    texts += ["z" * (length + 5), "pqrstuv" * (length // 7 + 3)]
    docs = odd_docs.select("doc_id", "text", "lang").union(
        spark.createDataFrame([(100 + i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    )
    got = {r.doc_id: r for r in rp.remove_repeats(docs, length=length).collect()}
    expected = brute_force({r.doc_id: (r.text or "").encode() for r in docs.collect()}, length)
    assert len(got) == len(expected)
    for doc, row in got.items():
        found = row.repeats
        assert (found.n_bytes, found.n_removed, found.n_spans, found.kept_sha256) == expected[doc], doc


def test_long_periodic_texts_go_as_a_whole(spark):
    texts = ["x" * 70_000, "A line over and over.\n" * 4_000, "".join(map(str, range(20_000)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.repeats.n_bytes, r.repeats.n_removed) for r in rp.remove_repeats(docs).collect()}
    assert got == {0: (70_000, 70_000), 1: (88_000, 88_000), 2: (len(texts[2]), 0)}


def test_no_documents(odd_docs):
    assert rp.remove_repeats(odd_docs.limit(0)).count() == 0
