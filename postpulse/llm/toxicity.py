"""A toxicity classifier that does not punish the mention of a group.

A logistic model over the words that a text holds is fitted on labelled documents.  For each of them
that names a group (a religion, gender, nation ...) copies are made in which the group's name is
swapped for another of the same kind, or for nothing.  A swap should not change the score, so the fit
penalises the squared difference from the original, and neutral mentions are not taken for insults.

Null and empty texts hold no words and get the score of the bias alone.  Repeated documents get equal
scores.  Without labelled rows, or with labels of one class only, scores are the smoothed share of
toxic labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import with_text_column
from postpulse.llm.textscan import NOT_ALPHANUMERIC, Words

#: Names of groups that may be swapped for each other, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("german", "french", "spanish", "english", "mexican", "chinese", "indian", "turkish"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("deaf", "blind", "disabled", "autistic"),
)

#: Labelled documents of each class that the model is fitted on at most, chosen by a hash of their id.
ROWS_PER_CLASS = 5_000

#: Buckets that words are hashed to.
BITS = 18


def word_features(words: Words, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word buckets of each text: text numbers and buckets."""
    doc = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    found = np.unique((doc << np.uint64(bits)) | (words.hashes >> np.uint64(64 - bits)))
    return (found >> np.uint64(bits)).astype(np.int64), (found & np.uint64((1 << bits) - 1)).astype(np.int64)


def _buckets(terms: Sequence[str]) -> np.ndarray:
    return word_features(Words(pa.array(terms), NOT_ALPHANUMERIC))[1]


def swap_terms(rows: list[np.ndarray], groups: Sequence[Sequence[str]], seed: int = 5) -> list[tuple[int, np.ndarray]]:
    """For each text that names groups, its number and its buckets with each name swapped, and with none."""
    rng = np.random.default_rng(seed)
    kinds = [_buckets_in_order(g) for g in groups]
    names = np.concatenate(kinds) if kinds else np.zeros(0, np.int64)
    out = []
    for i, row in enumerate(rows):
        present = np.isin(row, names)
        if present.any():
            swapped = row.copy()
            for at in np.flatnonzero(present):
                kind = next(k for k in kinds if row[at] in k)
                others = kind[kind != row[at]]
                swapped[at] = rng.choice(others) if len(others) else row[at]
            out += [(i, np.unique(swapped)), (i, row[~present])]
    return out


def _buckets_in_order(terms: Sequence[str]) -> np.ndarray:
    return np.array([_buckets([t])[0] for t in terms], dtype=np.int64)


def fit(
    rows: list[np.ndarray],
    labels: np.ndarray,
    prior: float,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 5.0,
    steps: int = 150,
    rate: float = 0.1,
    decay: float = 1e-3,
    least_z: float = 5.0,
) -> tuple[np.ndarray, float]:
    """Weights per bucket and the bias; ``prior`` is the share of toxic documents outside the fitted rows."""
    weights, bias = np.zeros(1 << BITS), float(np.log(prior / (1 - prior)))
    if len(set(labels.tolist())) < 2:
        return weights, bias
    swaps = swap_terms(rows, groups)
    texts = rows + [row for _, row in swaps]
    origin = np.array([i for i, _ in swaps], dtype=np.int64)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used, word = np.unique(np.concatenate(texts), return_inverse=True)
    n, y = len(rows), labels.astype(float)
    # Only words whose share differs clearly between the classes count; the many others would add up to noise.
    own = doc < n
    all_uses = np.bincount(word[own], minlength=len(used)) / n
    in_toxic = np.bincount(word[own], y[doc[own]], minlength=len(used)) / y.sum()
    in_clean = np.bincount(word[own], 1 - y[doc[own]], minlength=len(used)) / (n - y.sum())
    spread = np.sqrt(all_uses * (1 - all_uses) * (1 / y.sum() + 1 / (n - y.sum()))) + 1e-9
    chosen = (np.abs(in_toxic - in_clean) > least_z * spread)[word]
    doc, word = doc[chosen], word[chosen]
    # Both classes count the same while fitting; the bias is moved to the true share afterwards.
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / n
    w, b = np.zeros(len(used)), 0.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        score = np.bincount(doc, w[word], minlength=len(texts)) + b
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        slope = np.zeros(len(texts))
        slope[:n] = (p[:n] - y) * balance
        apart = 2 * swap_penalty * (score[n:] - score[origin]) / n
        slope[n:] += apart
        np.subtract.at(slope, origin, apart)
        grad = np.append(np.bincount(word, slope[doc], minlength=len(used)) + decay * w / len(used), slope.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        w -= move[:-1]
        b -= move[-1]
    weights[used] = w
    return weights, b + bias


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_class: int = ROWS_PER_CLASS,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> tuple[np.ndarray, float]:
    """Fit on the labelled documents; of more than ``rows_per_class`` of a class, a hash of the id chooses.

    Only the distinct word buckets of the chosen documents come to the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    known = known.groupBy(F.col(doc_id).alias("_key")).agg(F.max(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    place = F.pmod(F.xxhash64("_key", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    share = {k: min(1.0, rows_per_class / max(n, 1)) for k, n in ((1, toxic), (0, clean))}
    chosen = known.where(place < F.when(F.col("_label") == 1, share[1]).otherwise(share[0]))
    texts = docs.select(F.col(doc_id).alias("_key"), F.col(text).alias("_body"))
    # At most about twice rows_per_class ids, whatever the number of labels.
    texts = texts.join(F.broadcast(chosen), "_key")

    def start():
        def run(part: pa.RecordBatch):
            doc, bucket = word_features(Words(part.column(part.num_columns - 1), NOT_ALPHANUMERIC))
            return [b.astype("<i4").tobytes() for b in np.split(bucket, np.searchsorted(doc, np.arange(1, part.num_rows)))]

        return run

    found = with_text_column(texts, "_body", "_words", "binary", start, keep=["_key", "_label"])
    rows = sorted(((r["_key"], r["_label"], r["_words"]) for r in found.toLocalIterator()), key=lambda r: r[0])
    prior = (toxic + 0.5) / (toxic + clean + 1)
    return fit(
        [np.frombuffer(r[2], "<i4").astype(np.int64) for r in rows], np.array([r[1] for r in rows]), prior, groups
    )


def with_toxicity(
    docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", into: str = "score", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    weights = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def start():
        w, bias = weights.value

        def run(part: pa.RecordBatch) -> pa.Array:
            doc, bucket = word_features(Words(part.column(part.num_columns - 1), NOT_ALPHANUMERIC))
            score = np.bincount(doc, w[bucket], minlength=part.num_rows) + bias
            return pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))

        return run

    return with_text_column(docs, text, into, "double", start, keep=keep)
