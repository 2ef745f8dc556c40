"""Hard negatives against all scores computed directly."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import hard_negatives
from postpulse.llm.hard_negatives import mine_hard_negatives, pairs_above


@pytest.mark.parametrize("scale", [3, 300, 100_000, 1_000_000_000])
@pytest.mark.parametrize("seed", range(4))
def test_threshold_join_finds_every_pair(seed, scale):
    rng = np.random.default_rng(seed)
    weights = rng.random(12) ** 3  # uneven coordinates, so that the index leaves some out
    rows = (rng.normal(size=(300, 12)) * weights * scale * rng.random((300, 1))).astype(np.int64)
    anchors = (rng.normal(size=(9, 12)) * weights * scale).astype(np.int64)
    scores = rows @ anchors.T
    for share in (0.5, 0.9, 0.999):
        least = np.quantile(scores, share, axis=0)
        got = sorted(zip(*(x.tolist() for x in pairs_above(rows, anchors, least))))
        want = [(int(i), int(j), int(scores[i, j])) for i, j in zip(*np.nonzero(scores >= least))]
        assert got == sorted(want)


def brute_force(rows, positives, negatives, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        near = [(-s, j) for s, j, other in scored if other == label][:positives]
        for p, positive in near:
            fits = [(-s, j) for s, j, other in scored if other != label and 30 * p <= -100 * s <= 90 * p]
            out += [(i, positive, n + 1, j, p, s) for n, (s, j) in enumerate(fits[:negatives])]
    return sorted(out)


def test_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] * 0.3 + rng.normal(size=8) * 0.2).tolist(), int(rng.integers(3))) for i in range(600)]
    same = rows[7][1]
    rows += [(i, same, i % 3) for i in range(600, 760)]  # many equal vectors
    rows += [(760, None, 1), (770, [0.1] * 8, None), (780, [float("nan")] + [0.1] * 7, 1), (790, [None, 0.5], 1)]
    rows += [(800, [0.0] * 8, 1), (810, [0.5, 0.5], 2), (820, [], 0), (830, [float("inf")], 0)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, label int, id int")
    stored = [tuple(r)[:3] for r in df.collect()]
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(stored, 5, 10, lambda i: i % 10 == 0)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
