"""URL verdicts by rules, and by naive Bayes over segmented host names where no rule applies.

A rule ``host/path`` applies to its host and all subdomains when the URL's path starts with the rule's;
the longest wins.  The URLs that rules decide train the classifier for the others.  Host names run
words together, so a unigram Viterbi search first splits each label into the likeliest words, given how
often words occur in the pages.  Multinomial naive Bayes then scores these and the words of the path.

A null URL, or one without ``://``, has an empty host and path and is judged by the class shares alone.
Repeated pages get equal verdicts.  Without any URL that a rule decides, the verdict is ``allow``.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections import ChainMap, Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import with_text_column
from postpulse.llm.frequent import most_frequent
from postpulse.session import shared_dir

ALLOW, BLOCK = "allow", "block"

#: Words, and tokens, that are broadcast at most: the most frequent ones.  All others are joined.
VOCABULARY = 50_000

#: Characters of the longest word looked for: a label of a host has no more.
LONGEST_WORD = 63

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between the first ``://`` and ``/``, ``?`` or ``#``, lower-cased, and the path after it."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], _UPPER, _LOWER), part[1]


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that applies and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        applies = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(applies, text).otherwise(rule), F.when(applies, decision).otherwise(verdict)
    return rule, verdict


def page_words(pages: DataFrame, html: str = "html") -> DataFrame:
    """``word, n``: the words of all pages' texts, without markup, and their counts."""
    markup = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>").sub
    word = re.compile(f"[a-z]{{1,{LONGEST_WORD}}}").fullmatch

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for value in batch.column(0):
                seen.update(markup(" ", value.as_py() or "").lower().split())
            own = {w: n for w, n in seen.items() if word(w)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(own), pa.string()), pa.array(list(own.values()), pa.int64())], ["word", "n"]
            )

    counted = pages.select(F.col(html).cast("string")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Segmenter:
    """Splits run-together words: the split whose words are likeliest, each taken on its own.

    ``total`` is the count of all words, if ``counts`` does not hold them all.  The others that a text
    holds are then given with it.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        self.total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(self.total / n) for w, n in counts.items()}
        self.unknown = math.log(self.total)
        self.seen: dict[str, list[str]] = {}

    def split(self, text: str, others: dict[str, int] | None = None) -> list[str]:
        if text not in self.seen:
            if len(self.seen) > 100_000:
                self.seen.clear()
            rare = {w: math.log(self.total / n) for w, n in (others or {}).items()}
            self.seen[text] = self._split(text, rare)
        return self.seen[text]

    def _split(self, text: str, rare: dict[str, float]) -> list[str]:
        best, back = [0.0], [0]
        cost_of = ChainMap(self.cost, rare).get if rare else self.cost.get
        for end in range(1, len(text) + 1):
            # An unknown word costs more with every letter, so known words are preferred.
            choices = (
                (best[start] + cost_of(text[start:end], self.unknown + 3.0 * (end - start)), start)
                for start in range(max(0, end - LONGEST_WORD), end)
            )
            cost, start = min(choices)
            best.append(cost), back.append(start)
        words, end = [], len(text)
        while end:
            words.append(text[back[end] : end])
            end = back[end]
        return words[::-1]


def host_labels(host: str) -> list[str]:
    return [label for label in re.split(r"[^a-z0-9]+", host) if label]


def path_tokens(path: str) -> list[str]:
    """Words of the path; numbers are one token."""
    return ["#" if p.isdigit() else p for p in re.split(r"\W+", path.lower()) if p]


def host_tokens(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host, words``: the words that each host's labels run together, marked as a host's.

    Frequent words are looked up in a broadcast table, and the others by a join on the hosts' substrings.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    table = hosts.sparkSession.sparkContext.broadcast({r.word: r.n for r in most_frequent(counts, "n", VOCABULARY)})

    def find():
        frequent, word = table.value, re.compile("[a-z]+").fullmatch

        def others(host: str) -> list[str]:
            found = {
                label[start:end]
                for label in host_labels(host)
                for start in range(len(label))
                for end in range(start + 1, min(start + LONGEST_WORD, len(label)) + 1)
            }
            return [w for w in found if w not in frequent and word(w)]

        return lambda part: [others(v.as_py()) for v in part.column(part.num_columns - 1)]

    def split():
        segmenter = Segmenter(table.value, total)

        def run(part: pa.RecordBatch) -> list[list[str]]:
            out = []
            for rare, host in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                others = {r["word"]: r["n"] for r in rare or ()}
                out.append([f"host:{w}" for label in host_labels(host) for w in segmenter.split(label, others)])
            return out

        return run

    held = with_text_column(hosts, "host", "word", "array<string>", find).select("host", F.explode("word").alias("word"))
    rare = held.join(counts, "word").groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("rare"))
    known = hosts.join(rare, "host", "left").select("host", "rare")
    return with_text_column(known, "host", "words", "array<string>", split).select("host", "words")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    url: str = "url",
    html: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced."""
    spark = pages.sparkSession
    root = posixpath.join(shared_dir(spark), "postpulse", "url_filter", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(posixpath.join(root, name))
        return spark.read.schema(df.schema).parquet(posixpath.join(root, name))

    made = ("host", "path", "rule", "verdict")
    names = [c for c in (pages.columns if keep is None else keep) if c not in made]
    host, path = host_and_path(F.col(f"`{url}`").cast("string"))
    split = pages.select(*[F.col(f"`{c}`") for c in names], host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    split = split.withColumns({"rule": rule, "verdict": verdict})

    # Each URL is scored once, however many pages have it.
    urls = stored(split.groupBy("host", "path", "verdict").agg(F.count("host").alias("pages")), "urls")
    counts = stored(page_words(pages, html), "words")
    hosts = stored(host_tokens(urls.select("host").distinct(), counts), "hosts")

    def cut():
        return lambda part: [path_tokens(v.as_py()) for v in part.column(part.num_columns - 1)]

    tokens = with_text_column(urls, "path", "_tokens", "array<string>", cut).join(hosts, "host")
    tokens = tokens.withColumn("_tokens", F.concat("words", "_tokens")).drop("words")
    tokens = stored(tokens.withColumn("_id", F.monotonically_increasing_id()), "tokens")
    judged = _judged(tokens, *_fit(tokens, stored))

    columns = [F.col(f"`{c}`") for c in split.columns]
    open_pages = split.where("verdict is null").drop("verdict").join(judged, ["host", "path"], "left")
    return split.where("verdict is not null").union(open_pages.select(*columns))


def _fit(tokens: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, float]:
    """``token, n, odds``: log odds of each token for blocking, and those of the classes, from the URLs that rules decide."""
    decided = tokens.where("verdict is not null")
    blocked = F.sum(F.when(F.col("verdict") == BLOCK, F.col("pages")).otherwise(0))
    n, bad = decided.agg(F.sum("pages"), blocked).first()
    counts = decided.select("verdict", "pages", F.explode("_tokens").alias("token")).groupBy("token")
    counts = stored(counts.agg(blocked.alias("bad"), F.sum("pages").alias("n")), "counts")
    totals = counts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("n").alias("distinct")).first()
    # At least one, for a table without tokens.
    all_bad = max(1, (totals.bad or 0) + totals.distinct)
    all_good = max(1, (totals.n or 0) - (totals.bad or 0) + totals.distinct)
    odds = F.log((F.col("bad") + 1) / F.lit(all_bad)) - F.log((F.col("n") - F.col("bad") + 1) / F.lit(all_good))
    return counts.select("token", "n", odds.alias("odds")), math.log((bad + 1) / (n - bad + 1)) if n else -1.0


def _judged(tokens: DataFrame, odds: DataFrame, classes: float) -> DataFrame:
    """``host, path, verdict`` of the URLs that no rule decides.

    The odds of frequent tokens are broadcast; the others are joined.
    """
    table = {r.token: r.odds for r in most_frequent(odds, "n", VOCABULARY)}
    known = tokens.sparkSession.sparkContext.broadcast(table)

    def score():
        frequent = known.value

        def run(part: pa.RecordBatch) -> list[dict]:
            out = []
            for value in part.column(part.num_columns - 1):
                words = value.as_py().split(" ") if value.as_py() else []
                rare = [w for w in words if w not in frequent]
                out.append({"odds": sum(frequent[w] for w in words if w in frequent), "rare": rare})
            return out

        return run

    undecided = tokens.where("verdict is null").withColumn("_joined", F.array_join("_tokens", " "))
    kind = "struct<odds:double, rare:array<string>>"
    scored = with_text_column(undecided, "_joined", "sums", kind, score, keep=["_id", "host", "path"])
    rare = scored.select("_id", F.explode("sums.rare").alias("token")).join(odds, "token")
    rare = rare.groupBy("_id").agg(F.sum("odds").alias("more"))
    total = F.col("sums.odds") + F.coalesce("more", F.lit(0.0)) + F.lit(classes)
    return scored.join(rare, "_id", "left").select("host", "path", F.when(total > 0, BLOCK).otherwise(ALLOW).alias("verdict"))
