import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wordmill.llm import attention_scores
from wordmill.llm.attention_scores import STRIDE, by_token, copied_shares, document_scores, load_subwords, mixed, score_texts, train
from wordmill.llm.textarrays import word_bounds


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) + ["\n"]


def check_base(rows, texts, training):
    counts = Counter(w for t in training for w in split(t))
    total = sum(counts.values())
    for r in rows:
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))


@pytest.fixture(scope="module")
def scored(spark, sf01):
    return document_scores(spark, sf01).collect()


@pytest.mark.xfail(strict=True, reason="on small corpora, spelling unseen words costs more than attention and copying gain")
def test_scores_beat_single_words_on_held_out_texts(scored):
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_base_scores_of_a_whole_table(spark, sf01, scored):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows, held = scored, [r for r in scored if r.held_out]
    assert len(rows) == len(texts) and {r.doc_id for r in held} == {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    check_base(rows, texts, [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2])


def test_probabilities_add_up_and_ignore_what_follows():
    rng = np.random.default_rng(1)
    counts = np.array([*rng.integers(0, 50, 300), 9])
    subwords = rng.integers(0, 300, 500).astype(np.int32)
    texts = np.array([0, 200, 500])
    subwords[texts[1:] - 1] = 300
    model = train(subwords, texts, counts, np.arange(301) % 2 == 0, steps=20, size=256)
    place = 3 * STRIDE + 5
    total, before = 0, model.log_probabilities(subwords, texts)[0][:place]
    for i in range(301):
        other = subwords.copy()
        other[place] = i
        logs = model.log_probabilities(other, texts)[0]
        total += np.exp(logs[place])
        assert np.allclose(logs[:place], before, atol=1e-4)
    assert total == pytest.approx(1, abs=1e-3)


def test_probabilities_of_all_words_add_up():
    # Subwords 0 to 2 open a word, 3 and 4 go on with it, 5 ends a text.
    rng = np.random.default_rng(2)
    words = [(a, *rest) for a in range(3) for n in range(6) for rest in itertools.product((3, 4), repeat=n)]
    sizes = np.array([9.0 ** -len(w) for w in words])
    spoken = [words[i] for i in rng.choice(len(words), 400, p=sizes / sizes.sum())]
    stream = np.array([*sum(spoken, ()), 5], np.int32)
    model = train(stream, np.array([0, len(stream)]), np.bincount(stream), np.array([1, 1, 1, 0, 0, 0], bool), steps=30, size=256)
    for before in ([], spoken[:1], spoken[:30]):
        total = 0
        for word in [*words, ()]:
            tokens = [*before, *([word] if word else []), (5,)]
            text, begin = np.array(sum(tokens, ()), np.int32), np.cumsum([0, *map(len, tokens)])
            total += np.exp(by_token(*model.log_probabilities(text, begin[[0, -1]]), begin[[0, -1]], begin[:-1])[len(before)])
        assert 0.99 < total < 1.0001  # longer words than these have the rest


def test_repeated_and_null_ids_are_scored_alike(spark, monkeypatch):
    rows = [(1, "red green blue"), (1, "blue blue white"), (1, "red green blue"), (None, "green white"), (2, "green white"), (3, "red green blue")]
    docs, vocabulary = spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = []
    for common in (1 << 17, 1):
        monkeypatch.setattr(attention_scores, "COMMON", common)
        found.append(sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 9), round(r.score, 5)) for r in score_texts(docs, docs, vocabulary).collect()))
    assert found[0] == found[1] and len(found[0]) == 6 and all(r[1] == r[2] for r in found[0])
    assert {r[1:] for r in found[0] if r[0] == 0} == {r[1:] for r in found[0] if r[0] == 2}


def test_words_are_cut_together_as_each_by_itself(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        subwords = load_subwords(file.read())
    calls, encode = [], subwords.encoding.encode_ordinary
    monkeypatch.setattr(subwords.encoding, "encode_ordinary", lambda text: calls.append(text) or encode(text))
    plain = ["it's", "'s", "12ab", "naïve", "x\u3000y", "\u0301e", "one\u00a0", "..."]
    for words, n_calls in ((plain, 1), ([*plain, "\u00a0two"], 1), (["one\u00a0", "\u00a0two", "three"], 3)):
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        calls.clear()
        ids, sizes = subwords.cut(data, *word_bounds(data, np.array([0, len(data)])))
        assert len(calls) == n_calls
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [encode(" " + w) for w in words]


def test_copied_words_count_only_what_came_before():
    texts = [[5, 7, 5, 5, 0], [7, 0], [0]]
    share, opening = copied_shares(np.array(sum(texts, []), np.uint64), np.array([0, 5, 7, 8]))
    assert share.tolist() == [t[:i].count(w) / max(i, 1) for t in texts for i, w in enumerate(t)]
    assert opening.tolist() == [i == 0 for t in texts for i in range(len(t))]


def test_mixed_probabilities_add_up():
    shares, copied, logs = np.array([0.5, 0.3, 0.2]), np.array([0.0, 1.0, 0.0]), np.log([0.1, 0.1, 0.8])
    for opening in (False, True):
        p = np.exp(mixed((0.3, 0.2, 0.5), shares, copied * (not opening), np.full(3, opening), logs))
        assert p.sum() == pytest.approx(1)


def test_texts_outside_the_first_fit_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(attention_scores, "SAMPLE", 0)
    order = "red green blue white black brown pink gold ".split()
    training = spark.createDataFrame([(i, " ".join(order * 20)) for i in range(40)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(order * 5)), (2, " ".join(order[::-1] * 5))], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, training, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).collect()}
    assert scores[1] > scores[2] + 10


def test_counts_of_rare_words_matter_as_those_of_common_ones(spark, monkeypatch):
    words = [f"word{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words[i:i + 9] * 2 + [f"new{i}"])) for i in range(50)], "doc_id long, text string")
    vocabulary, scores = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), []
    for common in (1 << 17, 3):
        monkeypatch.setattr(attention_scores, "COMMON", common)
        scores.append([r.score for r in score_texts(docs, docs.where("doc_id % 5 > 0"), vocabulary).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1])


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "One one TWO é", 5: "word " * 60_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS word")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for training in (docs.where("doc_id < 5"), docs.limit(0)):
        rows = score_texts(docs, training, vocabulary).collect()
        check_base(rows, texts, [texts[r.doc_id] for r in training.collect()])
        assert all(np.isfinite(r.score) and r.score < 0 for r in rows) and len(rows) == 5
    assert score_texts(docs.limit(0), docs, vocabulary).count() == 0
