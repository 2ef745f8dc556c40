"""Token shards and token counts against the tokenizer itself."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from postpulse.llm import queries, token_counts, token_shards
from postpulse.llm.chunk_encoder import ChunkEncoder, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


TEXTS = ["", "a", "a  b", "a   b", "a  ", "a \n", "\n\n\nb", " lead", "it's 's  'll\tfoo \n bar", "x <|endoftext|> y"]
TEXTS += ["a b   c", "ab. Cd, ef! 12;34 ü. É?", "᠎ x", "x\u0000 y", "\n.\n,\n a"]


@pytest.mark.parametrize("text", TEXTS)
def test_encoder_gives_the_tokenizers_ids(tokenizer, text):
    encoder = ChunkEncoder(tokenizer_path("byte_bpe_50k.json"), limit=3)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    for _ in range(2):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
        assert encoder.count(text) == len(expected)


def test_shards_round_trip(spark, odd_docs, tokenizer):
    path = queries.new_folder(spark, "test_shards")
    docs = odd_docs.union(odd_docs.where("doc_id = 7"))
    token_shards.write_shards(docs, path)
    got = token_shards.read_shards(spark, path, with_ids=True).orderBy("start").collect()
    start = 0
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert len(got) == len(texts)
    for row, (doc_id, text) in zip(got, texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_shards_of_no_documents(spark, odd_docs):
    path = queries.new_folder(spark, "test_shards")
    token_shards.write_shards(odd_docs.limit(0), path)
    assert token_shards.read_shards(spark, path).count() == 0


def test_grammar_is_smaller_and_decodes_parts():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 500, 12) for _ in range(20)]
    docs = [np.concatenate([phrases[i] for i in rng.integers(0, 20, 30)] + [[2]]) for _ in range(40)]
    docs += [np.array([2]), np.array([7] * 1000 + [2])]
    ids = np.concatenate(docs)
    rules, symbols, per_doc, first = token_shards.compress(ids, np.cumsum([len(d) for d in docs]))
    assert len(symbols) + 3 * len(rules) < len(ids) / 4
    grammar = token_shards.Grammar(rules.astype("<u4"), first)
    assert (grammar.expand(symbols) == ids).all()
    ends = np.cumsum(per_doc)
    for doc, end, n in zip(docs, ends, per_doc):
        own = symbols[end - n : end]
        assert (grammar.expand(own) == doc).all()
        assert (grammar.part(own, len(doc) // 3, len(doc)) == doc[len(doc) // 3 :]).all()


def test_no_pair_that_pays_is_left():
    rng = np.random.default_rng(4)
    # Few repeats among ids that are all different, and pairs that overlap each other.
    rare = np.concatenate([np.append(np.arange(i * 1000, i * 1000 + 998), [90_001, 90_002]) for i in range(20)])
    for ids in (rare, rng.integers(0, 9, 500), np.tile([1, 2, 3], 9), np.full(17, 5)):
        rules, symbols, per_doc, first = token_shards.compress(ids, np.array([len(ids)]))
        assert len(rules) and per_doc.tolist() == [len(symbols)]
        assert (token_shards.Grammar(rules.astype("<u4"), first).expand(symbols) == ids).all()
        pairs = Counter(p for p in zip(symbols.tolist(), symbols[1:].tolist()) if p[0] != p[1])
        assert max(pairs.values(), default=0) < token_shards.LEAST_USES


def test_token_counts(odd_docs, tokenizer):
    got = token_counts.with_token_count(odd_docs, table_size=4)
    assert got.columns == ["doc_id", "text", "lang", "source", "score", "n_tokens"]
    for row in got.collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
    assert token_counts.with_token_count(odd_docs.limit(0)).count() == 0
