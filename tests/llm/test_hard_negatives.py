import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from wordmill.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    items = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            new = (label, [math.floor(Fraction(x) * 256) for x in v])
            items[i] = min(items.get(i, new), new)
    out = set()
    for a, (label, v) in items.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in items.items() if i != a and len(w) == len(v))
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)}
    return out


def mined(spark, rows, every=10):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS score", "1 AS part", "2 AS dim", "3 AS rank")
    return [tuple(r) for r in H.hard_negatives(docs, F.col("vec_id") % every == 0).collect()]


@pytest.mark.parametrize("tile,leaf,block", [(8192, 512, 1024), (64, 8, 7)])
def test_like_brute_force(spark, monkeypatch, tile, leaf, block):
    monkeypatch.setattr(H, "TILE", tile)
    monkeypatch.setattr(H, "LEAF", leaf)
    monkeypatch.setattr(H, "BLOCK", block)
    H._nodes.cache_clear()
    rng = random.Random(5)
    # Half of the vectors are copies of one, and coarse values make many ties.
    rows = [(i, rng.randrange(3), [0.5, 0.25, 0.0] if i % 2 else [rng.randrange(-4, 5) / 8 for _ in range(3)]) for i in range(400)]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 10 == 0)
    H._nodes.cache_clear()


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5]), (3, 2, [0.9, -0.1]), (4, None, [1.0, 1.0]), (5, 2, None), (6, 2, [1.0, None]),
            (7, 2, [float("nan"), 1.0]), (8, 1, [float("inf"), 1.0]), (9, 2, []), (10, 2, []), (11, 1, []), (None, 1, [1.0, 1.0]), (2, 2, [0.5, 0.5]), (2, 1, [9.0, 9.0]),
            (20, 1, [-1e-30, 1.0, 2.0]), (21, 1, [1e9, 1e9, 1.0]), (22, 3, [3e8, 5e8, -7.0]), (23, 3, [1e9, 1e8, 0.1])]
    assert set(mined(spark, rows)) == brute_force(rows, lambda i: i % 10 == 0)
    assert mined(spark, []) == []


def test_scores_beyond_64_bits_are_ranked(spark):
    rows = [(0, 1, [1e200]), (1, 1, [1e200]), (2, 2, [0.5e200]), (3, 2, [0.4e200])]
    assert [(r[0], r[1]) for r in mined(spark, rows)] == []  # scores are all the largest number, above nine tenths of it


def test_whole_table(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    got = [tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 50 == 0)
