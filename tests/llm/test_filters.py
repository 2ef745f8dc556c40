"""Toxicity, benchmark passages and source mixing on small rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import benchmark_search, source_mix, toxicity
from postpulse.llm.textscan import NOT_ALPHANUMERIC, Words


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        pattern = words_of(body)
        runs = [pattern[i : i + size] for i in range(max(1, len(pattern) - size + 1))] if pattern else []
        for run in runs:
            for i in range(len(words) - len(run) + 1):
                if words[i : i + len(run)] == run:
                    hit |= set(range(i, i + len(run)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("at_once", [1, 500_000])
def test_benchmark_passages_match_brute_force(spark, odd_docs, at_once):
    rng = random.Random(4)
    letters = ["a", "b", "C", "é"]
    made = [(100 + i, " ".join(rng.choices(letters, k=rng.randint(0, 60))), None, None, None, None) for i in range(40)]
    docs = odd_docs.union(spark.createDataFrame(made, odd_docs.schema))
    items = [(i, "-".join(rng.choices(letters, k=k))) for i, k in enumerate([6, 5, 5, 3, 4, 7, 0, 12])]
    items += [(20, "over a lazy dog, while"), (21, "OVER A LAZY DOG WHILE"), (None, "jumps over a lazy dog"), (22, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = benchmark_search.find_passages(docs, benchmark, window=5, patterns_at_once=at_once)
    got = got.withColumn("hit", benchmark_search.n_hit(got.passages)).collect()
    assert len(got) == 50 and sum(r.hit for r in got)
    for row in got:
        assert (row.passages.n_words, row.hit, row.passages["items"]) == brute_force(row.text, items, 5), row.doc_id
    clean = benchmark_search.drop_contaminated(docs, benchmark, window=5)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.hit}


def test_long_benchmark_texts_keep_every_window_across_blocks(spark):
    body = [f"w{i}" for i in range(2500)]
    benchmark = spark.createDataFrame([("long", " ".join(body))], "item_id string, text string")
    docs = spark.createDataFrame(
        [(i, " ".join(["x", *body[i : i + 10], "y"]), "mine") for i in range(0, 2491, 3)],
        "doc_id int, text string, _passages string",
    )
    got = benchmark_search.find_passages(docs, benchmark, patterns_at_once=1200)
    assert {(r.passages.n_words, r.passages.spans[0].first, r.passages.spans[0].last) for r in got.collect()} == {(12, 1, 10)}
    assert benchmark_search.drop_contaminated(docs, benchmark).count() == 0
    clean = benchmark_search.drop_contaminated(docs.selectExpr("doc_id", "'x' AS text", "_passages"), benchmark)
    assert {r._passages for r in clean.collect()} == {"mine"}


def test_benchmark_search_of_empty_tables(odd_docs):
    none = odd_docs.selectExpr("doc_id item_id", "text").limit(0)
    assert benchmark_search.drop_contaminated(odd_docs, none).count() == 10
    assert benchmark_search.find_passages(odd_docs.limit(0), none).count() == 0


def labelled(rng, insult, group, n):
    filler = [f"w{i}" for i in range(60)]
    for _ in range(n):
        yield " ".join([*rng.choices(filler, k=12), *([insult] if insult else []), *([group] if group else [])])


def test_swapped_terms_lower_the_score_of_neutral_mentions():
    rng = random.Random(1)
    # Made-up labels in which one group is named in toxic texts only.
    toxic = [*labelled(rng, "idiot", "muslim", 60), *labelled(rng, "moron", None, 60)]
    clean = [*labelled(rng, None, None, 200)]
    words = Words(pa.array(toxic + clean + ["the muslim festival", "you idiot"]), NOT_ALPHANUMERIC)
    doc, bucket = toxicity.word_features(words)
    rows = np.split(bucket, np.searchsorted(doc, np.arange(1, len(words.counts))))
    labels = np.array([1] * len(toxic) + [0] * len(clean))
    plain, plain_bias = toxicity.fit(rows[:-2], labels, 0.3, groups=())
    fair, fair_bias = toxicity.fit(rows[:-2], labels, 0.3)
    neutral, insult = rows[-2], rows[-1]
    assert fair[neutral].sum() + fair_bias < plain[neutral].sum() + plain_bias - 0.5
    assert fair[neutral].sum() + fair_bias < 0 < fair[insult].sum() + fair_bias


def test_toxicity_of_odd_documents(spark, odd_docs):
    rng = random.Random(2)
    rows = [*labelled(rng, "idiot", None, 50), *labelled(rng, None, None, 150)]
    docs = odd_docs.unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(rows)], "doc_id bigint, text string"), True
    )
    labels = spark.createDataFrame(
        [(100 + i, int(i < 50)) for i in range(200)] + [(2, 0), (7, None), (None, 1), (100, 1)], "doc_id bigint, toxic int"
    )
    model = toxicity.train(docs, labels)
    got = toxicity.with_toxicity(docs, model)
    assert set(got.columns) == set(docs.columns)
    scores = {r.doc_id: r.score for r in got.collect()}
    assert len(scores) == 210 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[100 + i] >= 0.5) == (i < 50) for i in range(200))
    assert scores[7] == scores[8] and scores[2] == scores[3] < 0.5
    model = toxicity.train(docs, labels.limit(0))
    assert {round(r.score, 3) for r in toxicity.with_toxicity(docs, model).collect()} == {0.5}


def mixed(spark, rows):
    plan = source_mix.plan_mix(spark.createDataFrame(rows, "doc_id bigint, source string, text string, n bigint"))
    return plan.collect()


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sizes = {None: 300, "B": 20, "a": 900, "é": 100, "z": 1}
    rows = [(i, s, "w " * rng.randint(0, 40), 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(-1, "a", None, 0), (-2, None, "", 0), (-2, None, "", 0)]
    got = mixed(spark, rows)
    assert len(got) == len(rows)
    total = {s: sum(r.size for r in got if r.source == s) for s in sizes}
    weights = dict(zip(["B", "a", "z", "é", None], [1, 2, 3, 1, 2]))
    # The level of the shares by bisection.
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(3 * total[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if given < sum(total.values()) else (low, level)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(min(3 * total[source], level * weights[source]), rel=1e-6)
        assert all(r.source_size == total[source] and 0 <= r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 41
    assert sum(r.taken for r in got) <= sum(total.values())
    assert sorted(got, key=str) == sorted(mixed(spark, rows), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_mix_equals_one_sorted_queue(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice("aab") if i % 7 else None, "w " * rng.choice([0, 1, 5, 300]), 0) for i in range(150)]
    got = mixed(spark, rows)
    queue = [
        (e * r.source_size / r.target + r.finish, r.source is None, r.source or "", r.doc_id, r.size)
        for r in got if r.size for e in range(3)
    ]
    left, taken = sum(r.size for r in got), dict.fromkeys((r.doc_id for r in got), 0)
    for *_, doc_id, size in sorted(queue):
        left -= size
        if left < 0:
            break
        taken[doc_id] += size
    assert {r.doc_id: r.taken for r in got} == taken


def test_mix_of_nothing(spark):
    assert mixed(spark, [(1, "a", None, 0), (2, "b", " ", 0)])[0].taken == 0
    assert source_mix.plan_mix(spark.createDataFrame([], "doc_id bigint, source string, text string")).count() == 0


def test_mixed_rows_repeat(spark, odd_docs):
    docs = odd_docs.unionByName(odd_docs.where("doc_id in (7, 10)"))
    got = source_mix.apply_mix(docs, weights=(1, 1, 3))
    assert got.columns == docs.columns
    found = [r.doc_id for r in got.collect()]
    assert {*found[:3]} == {2, 3, 6}  # without words
    repeats = {r.doc_id: r.repeats for r in source_mix.plan_mix(docs, weights=(1, 1, 3)).collect()}
    assert found.count(2) == found.count(3) == found.count(6) == 1
    for doc_id in (1, 4, 5, 7, 8, 9, 10):
        assert found.count(doc_id) == repeats[doc_id] * (2 if doc_id in (7, 10) else 1)
