"""Language of each word, and of a text, by a linear-chain conditional random field.

Words are described by their first and last letters, their letter trigrams and
themselves; the field learns a weight of each such feature for each language and
of each change of language from one word to the next.  Forward-backward then gives
the probability of every language at every word, in code-switched text too.

Training texts have one language each.  The field is trained on sequences spliced
from them, so that it sees changes of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.textarrays import IS_BREAK, LOWER, hash_function, text_slices, word_bounds

#: Labelled texts of each language that the field is trained on at most; a random choice by id.
SAMPLE = 250
FEATURES = 1 << 16
LENGTHS = (1, 2, 3, 4)
_ROW = 64


@dataclass
class Field:
    languages: list[str]
    weights: np.ndarray  # of each feature for each language
    changes: np.ndarray  # log-weight of language j after language i


class Features:
    """Feature numbers of words: fixed ones for each word, and those of its trigrams."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        of = hash_function(data)
        number = lambda hashes, kind: ((hashes + np.uint64(kind * 7919)) % np.uint64(FEATURES)).astype(np.int64)
        fixed = [number(of(starts, ends), 0)]
        for k in LENGTHS:
            fixed += [number(of(starts, np.minimum(starts + k, ends)), k), number(of(np.maximum(ends - k, starts), ends), 10 + k)]
        self.fixed = np.stack(fixed, 1)
        n = np.maximum(ends - starts - 2, 1)
        self.word = np.repeat(np.arange(len(starts)), n)
        self.first = np.cumsum(n) - n
        at = np.repeat(starts, n) + np.arange(n.sum()) - np.repeat(self.first, n)
        self.trigrams = number(of(at, np.minimum(at + 3, np.repeat(ends, n))), 20)
        self.share = 1 / n

    def scores(self, weights: np.ndarray) -> np.ndarray:
        out = sum(weights[self.fixed[:, k]] for k in range(self.fixed.shape[1]))
        return out + np.add.reduceat(weights[self.trigrams], self.first) * self.share[:, None] if len(out) else out

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        out = np.zeros((FEATURES, errors.shape[1]))
        spread = (errors * self.share[:, None])[self.word]
        for label in range(errors.shape[1]):
            out[:, label] = np.bincount(self.trigrams, spread[:, label], FEATURES)
            for k in range(self.fixed.shape[1]):
                out[:, label] += np.bincount(self.fixed[:, k], errors[:, label], FEATURES)
        return out


def forward_backward(scores: np.ndarray, opening: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the words before it, each word itself and the words after it say about its language.

    ``opening`` marks the first word of each text.

    All texts together are one chain in which an opening word forgets what came
    before.  It is cut into rows that are followed side by side: first as matrices,
    which tell what each row makes of any start, then with the true start.
    """
    n, labels = scores.shape
    rows = -(-n // _ROW)
    pad = rows * _ROW - n
    e = np.exp(scores - scores.max(1, keepdims=True))
    e = np.concatenate([e, np.ones((pad, labels))]).reshape(rows, _ROW, labels)
    new = np.concatenate([opening, np.ones(pad, bool)]).reshape(rows, _ROW)
    step = np.exp(changes)

    def messages(e, new, step):
        """What reaches each word from the words before it."""
        m = np.tile(np.eye(labels), (rows, 1, 1))
        for t in range(_ROW):
            through = np.where(new[:, t, None, None], m.sum(2, keepdims=True), m @ step) * e[:, t, None, :]
            m = through / through.sum((1, 2), keepdims=True)
        start, v = np.empty((rows, labels)), np.ones(labels) / labels
        for r in range(rows):
            start[r] = v
            v = v @ m[r]
            v = v / v.sum()
        out, v = np.empty_like(e), start
        for t in range(_ROW):
            v = np.where(new[:, t, None], v.sum(1, keepdims=True), v @ step)
            out[:, t] = v / v.sum(1, keepdims=True)
            v = out[:, t] * e[:, t]
            v /= v.sum(1, keepdims=True)
        return out

    before = messages(e, new, step)
    last = np.concatenate([new.ravel()[1:], [True]]).reshape(rows, _ROW)  # read backwards, these open a text
    after = messages(e[::-1, ::-1], last[::-1, ::-1], step.T)[::-1, ::-1]
    return tuple(x.reshape(-1, labels)[:n] for x in (before, e, after))


def marginals(scores: np.ndarray, opening: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Probability of each language at each word; ``opening`` marks the first word of each text."""
    before, own, after = forward_backward(scores, opening, changes)
    p = before * own * after
    return p / p.sum(1, keepdims=True)


def expected_changes(before: np.ndarray, own: np.ndarray, after: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Probability of each pair of languages at each two neighbouring words of one text."""
    pairs = (before * own)[:-1, :, None] * np.exp(changes) * (own * after)[1:, None, :]
    return pairs / pairs.sum((1, 2), keepdims=True)


def train(texts: list[str], languages: list[str], steps: int = 150, size: int = 8192, rate: float = 0.3) -> Field:
    """Maximise the likelihood of spliced sequences by gradient steps (Adagrad)."""
    names = sorted(set(languages))
    encoded = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64)
    data = LOWER[np.frombuffer(b"".join(encoded), np.uint8)]
    starts, ends = word_bounds(data, offsets, IS_BREAK)
    label = np.searchsorted(names, languages)[np.searchsorted(offsets, starts, "right") - 1]
    of = [np.flatnonzero(label == k) for k in range(len(names))]
    k = len(names)
    field = Field(names, np.zeros((FEATURES, k)), np.zeros((k, k)))
    seen = [np.full_like(field.weights, 1e-6), np.full_like(field.changes, 1e-6)]
    rng = np.random.default_rng(11)
    if k < 2 or any(not len(x) for x in of):
        return field
    for _ in range(steps):
        chosen = []
        while sum(map(len, chosen)) < size:  # stretches of one language after the other
            own = of[rng.integers(k)]
            at = rng.integers(len(own))
            chosen.append(own[at:at + rng.integers(5, 80)])
        words = np.concatenate(chosen)
        truth = np.eye(k)[label[words]]
        features = Features(data, starts[words], ends[words])
        scores = features.scores(field.weights)
        opening = np.zeros(len(words), bool)
        opening[0] = True
        messages = forward_backward(scores, opening, field.changes)
        p = np.prod(messages, 0)
        p /= p.sum(1, keepdims=True)
        expected = expected_changes(*messages, field.changes).sum(0)
        slopes = features.gradient((truth - p) / len(words)) * 100, (truth[:-1].T @ truth[1:] - expected) / len(words)
        for value, slope, total in zip((field.weights, field.changes), slopes, seen):
            total += slope ** 2
            value += rate * slope / np.sqrt(total)
    return field


def label_words(data: np.ndarray, offsets: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the languages at each word, and where each text's words begin."""
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets, IS_BREAK)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, len(field.languages))), first
    _, one, which = np.unique(hash_function(data)(starts, ends), return_index=True, return_inverse=True)
    scores = Features(data, starts[one], ends[one]).scores(field.weights)
    scores[(data[starts[one]] >= 48) & (data[starts[one]] <= 57)] = 0  # numbers have no language
    opening = np.zeros(len(starts), bool)
    opening[first[:-1][np.diff(first) > 0]] = True
    return marginals(scores[which], opening, field.changes), first


def _identify(field: Field):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                p, first = label_words(data, offsets, field)
                total = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, 0)])
                shares = np.diff(total[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
                best = shares.argmax(1)
                letters = np.asarray(rows.column("letters").to_pylist(), bool)
                yield pa.record_batch([rows.column("doc_id"), pa.array([field.languages[b] if x else "und" for b, x in zip(best, letters)], pa.string()),
                                       pa.array(np.where(letters, np.clip(shares.max(1), 0, 1), 0.0)), pa.array(np.where(letters[:, None], shares, 0).tolist(), pa.list_(pa.float64()))],
                                      ["doc_id", "lang_pred", "score", "shares"])
    return identify


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Field:
    """A field for the languages of ``labelled (doc_id, text, lang)``, from at most ``sample`` rows of each.

    Rows without a language, an id or a letter teach nothing.
    """
    known = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", "lang")
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")))  # one row a language, as the field has columns
    # Drawing twice as many as needed leaves little to rank, however common a language is.
    drawn = known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)).join(sizes, "lang").where((F.col("draw") * F.col("size") < 2 * sample) & F.col("text").rlike(r"\p{L}"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "text"))
    texts = drawn.withColumn("turn", turn).where(F.col("turn") <= sample).select("doc_id", "text", "lang").orderBy("doc_id", "text", "lang").toArrow()
    return train(texts["text"].to_pylist(), texts["lang"].to_pylist())


def identify_languages(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, lang_pred, score, shares)`` for each whole text of ``docs (doc_id, text)``.

    ``shares`` has each language's expected share of the text's words, in the order
    of ``field.languages``; ``lang_pred`` is the language with the largest, and
    ``score`` that share.  A null text, or one without a letter, is ``und`` with
    score 0, as is every text if no language was learned.  Repeated rows and rows
    without an id are labelled like others; other columns are ignored.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if field.languages else F.lit(False)
    field = field if field.languages else Field(["und"], np.zeros((FEATURES, 1)), np.zeros((1, 1)))
    return (docs.select(F.col("doc_id").cast("long"), "text", letters.alias("letters"))
            .mapInArrow(_identify(field), "doc_id long, lang_pred string, score double, shares array<double>"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
