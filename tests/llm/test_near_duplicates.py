"""Near duplicates against all pairs of small documents."""

import random

import pytest

from postpulse.llm import near_duplicates as nd
from postpulse.llm.graph import components


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def all_pairs(rows, k, percent):
    """Least id reachable over links between all pairs."""
    sets = {i: shingles(t, k) for i, t in rows}
    least = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def made_up_copies():
    rng = random.Random(8)
    words = [f"W{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [rows[0].lower(), rows[0], " ", "", None, "one two", "One  two", "one", "two", "\n".join(words * 30)]
    return list(enumerate(rows, 5))


@pytest.mark.parametrize(("k", "percent", "limit", "shingles"), [(3, 85, 8192, 1 << 21), (5, 80, 4, 1 << 21), (3, 85, 8192, 300)])
def test_components_match_all_pairs(spark, monkeypatch, k, percent, limit, shingles):
    monkeypatch.setattr(nd, "GROUP_ROWS", limit)
    monkeypatch.setattr(nd, "GROUP_SHINGLES", shingles)
    rows = made_up_copies()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    members, found = nd.near_duplicates(docs, shingle=k, similarity=percent / 100)
    rows_found = members.join(found, "digest", "left").collect()
    got = {r.doc_id: (r["size"], r.component_id if r.digest else r.doc_id) for r in rows_found}
    assert got == all_pairs(rows, k, percent)


def test_bitmap_keeps_the_ids_asked_for(spark):
    rows = spark.range(20_000).selectExpr("if(id = 5, null, id) AS doc_id", "id AS text")
    ids = rows.where("text % 50 = 5")
    kept = nd._possibly_among(rows, ids, "doc_id")
    assert kept.columns == rows.columns
    assert kept.intersectAll(ids).count() == 400 and kept.count() < 400 + 2000


def test_one_document_of_each_component_stays(spark, odd_docs):
    nameless = odd_docs.where("doc_id = 8").selectExpr("null", "text", "lang", "source", "n_tokens", "score")
    docs = odd_docs.union(odd_docs.where("doc_id = 7")).union(nameless)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 9, 10]  # 4 repeats the text of 7 and 8
    clashing = docs.withColumnsRenamed({"lang": "digest", "score": "row", "source": "_first"})
    assert nd.drop_near_duplicates(clashing).columns == clashing.columns
    nameless = odd_docs.where("doc_id in (7, 8)").selectExpr("cast(null as bigint) doc_id", "text")
    assert nd.drop_near_duplicates(nameless).count() == 1
    assert nd.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {i: 0 if i <= 60 else 100 for i in [*range(61), *range(100, 160)]}
