import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from wordmill.llm.length_buckets import best_boundaries, pack, word_lengths


def padded(lengths, counts, ends):
    return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))


def test_boundaries_are_optimal():
    rng = random.Random(1)
    for _ in range(30):
        lengths = sorted(rng.sample(range(1, 60), rng.randrange(1, 9)))
        counts = [rng.randrange(1, 50) for _ in lengths]
        for k in (1, 2, 3, 20):
            ends = best_boundaries(np.array(lengths), np.array(counts), k)
            least = min(padded(lengths, counts, [*c, lengths[-1]]) for n in range(min(k, len(lengths))) for c in combinations(lengths[:-1], n))
            assert len(ends) <= k and padded(lengths, counts, ends) == least


def test_batches_hold_every_token_once_within_the_budget(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 5, 30, 31, 100, 101, 1234])) for i in range(3000)] + [(None, 3), (5, 7), (9999, None), (9998, 0)]
    out = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long").selectExpr("*", "1 AS batch", "2 AS piece"), longest=100, buckets=3, budget=400).collect()
    batches, texts = defaultdict(list), defaultdict(int)
    for r in out:
        batches[r.batch].append(r)
        texts[r.doc_id] += r.n_tokens
        assert r.n_tokens <= r.padded_to
    assert all(len({r.padded_to for r in b}) == 1 and sum(r.padded_to for r in b) <= 400 for b in batches.values())
    wanted = defaultdict(int)
    for i, n in rows:
        wanted[i] += n or 0
    assert texts == {i: n for i, n in wanted.items() if n}


def test_lengths_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " a\tb "), (4, "w " * 100_000)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in word_lengths(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 100_001}
    assert pack(word_lengths(docs.limit(0))).count() == 0
