"""URL verdicts and fingerprints on small rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from postpulse.llm import fingerprints, url_filter
from postpulse.llm.url_filter import Segmenter


def test_segmenter_prefers_likely_words():
    segmenter = Segmenter({"spam": 50, "farm": 40, "far": 5, "m": 2, "the": 500, "news": 30})
    assert segmenter.split("spamfarm") == ["spam", "farm"]
    assert segmenter.split("thenewszz")[:2] == ["the", "news"]
    assert segmenter.split("") == []


def test_urls(spark):
    urls = ["http://a.Example.org/es/1", "http://org/x?y", "x://B.ORG", "a://x.com/fr/1#t", "a://x.com/de/2", None, "no url"]
    urls += ["a://notorg/x", "a://x://y/z", "a://example.org/en/15", "a://cheapspam.net/q"]
    urls += [f"https://good{i % 3}.org/en/{i}" for i in range(30)] + [f"https://cheapspam.com/de/{i}" for i in range(30)]
    rows = [(i, u, "<p>good cheap <b>spam</b></p><script>bad()</script>" * 3, "kept") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
    judged = url_filter.judge_urls(pages, rules)
    assert sorted(judged.columns) == ["host", "html", "page_id", "path", "rule", "url", "verdict"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("org", "/x", "org/", "allow")
    assert got[2][:3] == ("b.org", "", None)
    assert got[3][2:] == ("com/fr/", "allow") and got[4][2:] == ("com/de/", "block")
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert got[7][:3] == ("notorg", "/x", None) and got[8][:2] == ("x:", "//y/z")
    assert got[9][2:] == ("example.org/en/1", "block")
    assert got[10] == ("cheapspam.net", "/q", None, "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.parametrize("vocabulary", [2, 50_000])
def test_rare_words_and_tokens_count(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(url_filter, "VOCABULARY", vocabulary)
    # Made-up words, each seen once, more than are broadcast.
    words = ["".join(w) for w in itertools.islice(itertools.product("bcdfghjkmn", repeat=5), 60_000)]
    urls = [f"https://quokka{w}.com/de/{i}" for i, w in enumerate(("shop", "farm", "news"))]
    urls += [f"https://good{i}.org/en/{i}" for i in range(4)] + ["https://myquokka.net/q", "https://my.net/q"]
    rows = [(i, u, " ".join([*words, "quokka", "shop", "farm", "news", "my"]) if not i else "") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    judged = url_filter.judge_urls(pages, [("allow", "org/"), ("block", "com/de/")], keep=["page_id"])
    got = {r.page_id: r.verdict for r in judged.collect()}
    assert got == dict(enumerate(["block"] * 3 + ["allow"] * 4 + ["block", "allow"]))


def test_likeness_is_the_share_of_common_paragraphs():
    rng = random.Random(2)
    lines = [f"line {i}\n" for i in range(3000)]
    texts = ["", "", *["".join(rng.choices(lines, k=k)) for k in (1, 5, 40, 900)]]
    texts += [texts[-1][: len(texts[-1]) // 2], texts[-2] + texts[-1]]
    doc, digest = fingerprints.digests(texts)
    tables = fingerprints.Tables(len(texts), fingerprints.CELLS)
    tables.add(doc, digest)
    pairs = np.array([(a, b) for a in range(len(texts)) for b in range(len(texts))])
    got = fingerprints.likeness(doc, digest, len(texts), pairs, tables)
    sets = [set(digest[doc == i].tolist()) for i in range(len(texts))]
    for (a, b), value in zip(pairs, got):
        total = len(sets[a]) + len(sets[b])
        assert abs(value - (2 * len(sets[a] & sets[b]) / total if total else 1)) < 1e-12


def test_edits_follow_descending_ids(spark, odd_docs):
    docs = odd_docs.union(odd_docs.where("doc_id = 7")).repartition(3)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (-r[0], r[1]))
    got = fingerprints.compare_with_edits(docs).collect()
    assert len(got) == 11
    expected = {}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        expected.setdefault(doc_id, []).append((len(text), hashlib.sha256(edited.encode()).hexdigest(), edited == text))
    for row in got:
        assert (row.n_chars, row.edited_sha256, row.fingerprint == row.edited_fingerprint) in expected[row.doc_id]
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
    one = fingerprints.compare_with_edits(odd_docs.where("doc_id = 7")).first()
    assert one.near_next == 1
    assert fingerprints.compare_with_edits(odd_docs.limit(0)).count() == 0
