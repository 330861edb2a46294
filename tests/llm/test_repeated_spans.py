import hashlib
import random
from collections import Counter

from wordmill.llm.repeated_spans import LENGTH, remove_repeats


def expected(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    windows = Counter(t[p:p + LENGTH] for _, t in texts for p in range(len(t) - LENGTH + 1))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - LENGTH + 1):
            if windows[t[p:p + LENGTH]] > 1:
                gone[p:p + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out)


def found(spark, rows):
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got)


def test_bytes_equal_brute_force(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (150, 190, 199, 200, 201, 230, 420, 900)]
    rows = [(i, "".join(rng.choice([letters(rng.randrange(300)), (s := rng.choice(shared))[:rng.randrange(150, 901)], s[rng.randrange(60):]]) for _ in range(rng.randrange(1, 6)))) for i in range(60)]
    rows += [(100, "ab" * 300), (101, "x" * 200), (102, "x" * 201), (103, "y" * 200), (104, None), (105, ""), (106, letters(5000)), (107, "ab" * 120), (108, ("0123456789" * 7 + "z") * 8)]
    rows += [(109, rows[0][1]), (110, rows[0][1])]
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(120)
    rows = [tuple(r) for r in docs.collect()]
    assert found(spark, rows) == expected(rows)
