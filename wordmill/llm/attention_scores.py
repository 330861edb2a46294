"""Log-probability of texts under a small causal self-attention model.

Texts are lower-cased words, each cut into the subwords of a public vocabulary.
The model looks at the subwords before a place, weighs them by attention, and
predicts the class of the next one; the frequent subwords are classes of their own,
the others share classes by frequency.  Within a class, a subword has its share of
the training corpus, and so has each class after another.

All training texts are learned from.  A first fit to a few of them is where every
task starts; each then learns from the texts it holds, and the mean of what they
learned, by the number of subwords, is the model.

Whole words that are frequent also have a probability of their own, their share of
the corpus, and so have words that are copied from earlier in the text, their share of
it so far.  The three are mixed in the proportions that suit the training texts best
when each word is left out of the counts and predicted before it is learned from.

A text is scored in windows that overlap by half: every subword is predicted once,
with at least ``STRIDE`` subwords (or all there are) before it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from numpy.lib.stride_tricks import as_strided
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.textarrays import LOWER, hash_spans, text_slices, word_bounds
from wordmill.session import store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRIDE = 16
WIDTH = 8
#: The next subword's class is predicted as one of ``GROUPS`` groups and one of as many classes in it.
GROUPS = 16
CLASSES = GROUPS ** 2
#: The class of a text's end, the last of those that may follow a whole word.
END = CLASSES // 2 - 1
#: Texts of the first fit at most, a random choice by id.
SAMPLE = 1500
#: Subwords that are learned from at once. Larger products would be split over threads, which cost more than they gain.
STRETCH = 2048
#: Pseudo-counts by which a class that is rarely seen follows the classes' shares.
PRIOR = 8
#: So many of the most frequent words are counted where the texts are; the counts of the others come by a join.
COMMON = 1 << 17


#: Rows of places that are scored at once.
ROWS = STRETCH // STRIDE
#: Words at least whose subwords a worker keeps before it forgets them all.
KEPT = 1 << 19
#: How far back each place of two rows lies from each place of the second.
BACK = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
#: Where white space other than a space ends one word and begins the next, subwords could run across.
JOINED = re.compile(r"[^\S ] [^\S ]")


class Subwords:
    """Subword ids of words; the id after the vocabulary ends a text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.opening = np.zeros(self.end + 1, bool)
        self.opening[[i for subword, i in ranks.items() if subword.startswith(b" ")]] = True
        self.forget()

    def forget(self) -> None:
        """Words that were cut before are kept: their hashes in ascending order, and where their ids begin and how many they have."""
        self.words, self.begin, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words one after another, and how many each has."""
        text = data.tobytes()
        words = b" ".join([b"", *[text[s:e] for s, e in zip(starts.tolist(), ends.tolist())]]).decode("utf-8", "replace")
        if not JOINED.search(words):  # all at once; each word has one subword that begins with a space, its first
            ids = np.array(self.encoding.encode_ordinary(words), np.int32)
            return ids, np.diff(np.append(np.flatnonzero(self.opening[ids]), len(ids)))
        ids = [self.encoding.encode_ordinary(" " + text[s:e].decode("utf-8", "replace")) for s, e in zip(starts, ends)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    def find(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each of the different ``words`` is among those kept; new ones are cut and added."""
        if len(self.words) > KEPT:
            self.forget()
        at = np.searchsorted(self.words, words)
        new = np.append(self.words, ~words[-1:])[at] != words if len(words) else np.zeros(0, bool)
        ids, sizes = self.cut(data, starts[new], ends[new])
        at = at[new]
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.words, self.ids = np.insert(self.sizes, at, sizes), np.insert(self.words, at, words[new]), np.append(self.ids, ids)
        return np.searchsorted(self.words, words)

    def stream(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All subwords, an end after each text, and where texts begin; then the different words' hashes, an end's being 0 and last, which of them each word is, and where it begins."""
        data = LOWER[data]
        starts, ends = word_bounds(data, offsets)
        hashes = hash_spans(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        words, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        found = self.find(words, data, starts[one], ends[one])
        texts = first + np.arange(len(first))
        inner = np.ones(texts[-1], bool)
        inner[texts[1:] - 1] = False
        tokens = np.full(len(inner), len(words))
        tokens[inner] = which
        # An end is cut like a word whose one subword comes after all that are kept.
        ids, sizes = np.append(self.ids, np.int32(self.end)), np.append(self.sizes[found], 1)
        n = sizes[tokens]
        total = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(total[-1]) + np.repeat(np.append(self.begin[found], len(self.ids))[tokens] - total[:-1], n)
        return ids[at], total[texts], np.append(words, np.uint64(0)), tokens, total[:-1]


@lru_cache(maxsize=1)
def load_subwords(vocabulary: bytes) -> Subwords:
    """The subwords of a .tiktoken file; a worker reads it once for all its tasks."""
    return Subwords({base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())})


@dataclass
class Model:
    classes: np.ndarray  # class of each subword
    within: np.ndarray  # log-probability of each subword in its class
    table: list[np.ndarray]  # of each class as input: query, key and value
    nearness: np.ndarray  # attention to a subword by its distance
    group: np.ndarray  # from what was seen to the group of the next class
    member: np.ndarray  # for each group, from what was seen to the class in it
    group_prior: np.ndarray  # what the last subword says by itself, as logarithms
    member_prior: np.ndarray
    mix: tuple[float, float, float] = (0.0, 0.0, 1.0)  # weights of shares of the corpus, of the text so far, and of subwords

    def values(self) -> list[np.ndarray]:
        """What is learned by gradient steps."""
        return [*self.table, self.nearness, self.group, self.member]

    def with_values(self, values: np.ndarray) -> Model:
        """A model that has learned these, one after another; it keeps to them when they change."""
        ends = np.cumsum([v.size for v in self.values()])
        *table, nearness, group, member = (values[e - v.size:e].reshape(v.shape) for v, e in zip(self.values(), ends))
        return replace(self, table=table, nearness=nearness, group=group, member=member)

    def look_back(self, held: np.ndarray, text: np.ndarray):
        """What places in rows of ``STRIDE`` see in their row and the one before, in their text.

        Returns query, keys, values (with a one each), attention before it is divided by its sum, that sum, and what is seen.
        """
        query, key = self.table[0].take(held[1:], 0), windows(self.table[1].take(held, 0))
        value = np.ones((*held.shape, WIDTH + 1), np.float32)
        value[:, :, :WIDTH] = self.table[2].take(held, 0)
        value = windows(value)
        weights = query @ key.transpose(0, 2, 1)
        np.exp(weights, out=weights)  # the tables' values are small, so nothing overflows
        weights *= np.where(BACK >= 0, np.exp(self.nearness[np.maximum(BACK, 0)]), 0).astype(np.float32)
        several = np.flatnonzero(text[:-1, 0] != text[1:, -1])  # texts are in order
        weights[several] *= text[several + 1][:, :, None] == np.concatenate([text[several], text[several + 1]], 1)[:, None]
        seen = (weights @ value).reshape(-1, WIDTH + 1)
        total = seen[:, WIDTH:]
        return query, key, value, weights, total, seen[:, :WIDTH] / total

    def predict(self, seen: np.ndarray, given: np.ndarray, target: np.ndarray, learn: bool = False):
        """Log-probability of each class ``target``, and of a word or text ending before it; if asked, also the slopes of the loss."""
        n, order = len(target), np.argsort((target // GROUPS * CLASSES + given).astype(np.uint16), kind="stable")
        seen, given, target = seen.take(order, 0), given.take(order), target.take(order)
        group = target // GROUPS
        ends = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
        places = [(g, slice(ends[g], ends[g + 1])) for g in range(GROUPS) if ends[g] < ends[g + 1]]
        both = np.empty((2, n, GROUPS), np.float32)  # of each group, and of each class in the target's group
        groups, members = both
        np.dot(seen, self.group, out=groups)
        for g, at in places:
            np.dot(seen[at], self.member[g], out=members[at])
        groups += self.group_prior.take(given, 0)
        members += self.member_prior.reshape(-1, GROUPS).take(group * CLASSES + given, 0)
        goal = np.arange(0, 2 * n * GROUPS, GROUPS)
        goal[:n] += group
        goal[n:] += target % GROUPS
        chosen = both.ravel().take(goal).reshape(2, n).sum(0)
        np.exp(both, out=both)
        total = both.reshape(-1, GROUPS) @ np.ones(GROUPS, np.float32)
        opening = groups @ (np.arange(GROUPS) < GROUPS // 2).astype(np.float32)
        logs, opens = np.empty(n, np.float32), np.empty(n, np.float32)
        logs[order], opens[order] = chosen - np.log(total[:n] * total[n:]), np.log(opening / total[:n])
        if not learn:
            return logs, opens
        both *= (1 / total).reshape(2, n, 1)
        both.ravel()[goal] -= 1
        slopes, d_member = np.empty_like(seen), np.zeros_like(self.member)
        for g, at in places:
            np.dot(members[at], self.member[g].T, out=slopes[at])
            np.dot(seen[at].T, members[at], out=d_member[g])
        slopes += np.dot(groups, self.group.T)
        d_seen = np.empty_like(slopes)
        d_seen[order] = slopes
        return logs, opens, d_seen, np.dot(seen.T, groups), d_member

    def log_probabilities(self, subwords: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithm of the probability of each subword, given those before it in its text, and of any that opens a word or ends the text."""
        target = self.classes[subwords]
        given = given_classes(target, texts)
        held, text = in_rows(given, 0), in_rows(np.repeat(np.arange(len(texts) - 1), np.diff(texts)), -1)
        logs, opens = np.empty(len(target), np.float32), np.empty(len(target), np.float32)
        for at in range(0, len(held) - 1, ROWS):
            *_, seen = self.look_back(held[at:at + ROWS + 1], text[at:at + ROWS + 1])
            places = slice(at * STRIDE, (at + ROWS) * STRIDE)
            logs[places], opens[places] = self.predict(seen[:len(target[places])], given[places], target[places])
        return logs + self.within[subwords], opens


def in_rows(x: np.ndarray, fill: int) -> np.ndarray:
    """Rows of ``STRIDE`` places, after one that is filled."""
    return np.concatenate([np.full(STRIDE, fill), x, np.full(-len(x) % STRIDE, fill)]).reshape(-1, STRIDE)


def windows(x: np.ndarray) -> np.ndarray:
    """Each row of ``STRIDE`` places together with the one before, as a view."""
    return as_strided(x, (len(x) - 1, 2 * STRIDE, x.shape[2]), x.strides, writeable=False)


def by_token(logs: np.ndarray, opens: np.ndarray, texts: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each word and end, from its subwords.

    A word is its subwords and then no more of them, that is, one that opens the next
    word or ends the text; and it comes where a word or end must come.
    """
    if not len(begin):
        return np.zeros(0)
    here = opens[begin].astype(float)
    after = np.append(here[1:], 0)
    after[np.searchsorted(begin, texts[1:]) - 1] = 0  # nothing follows an end
    return np.add.reduceat(logs.astype(float), begin) - here + after


def classify(counts: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each subword, its log-share in the class, and the classes' shares.

    ``opening`` marks subwords that start a word; they have the first half of the classes,
    and so has the end of a text, the last subword. In each half, frequent subwords are
    classes of their own and the others share classes by frequency.
    """
    smooth = counts + 0.01
    order = np.argsort(-smooth[:-1], kind="stable")
    classes = np.empty(len(counts), np.int64)
    for kind, first, room in ((1, 0, END), (0, END + 1, CLASSES // 2)):
        mine, single = order[opening[order] == kind], room * 3 // 4
        classes[mine[:single]] = first + np.arange(len(mine[:single]))
        rest = mine[single:]
        upto = np.cumsum(smooth[rest])
        classes[rest] = first + single + np.minimum(upto / upto[-1:] * (room - single), room - single - 1).astype(int)
    classes[-1] = END
    total = np.bincount(classes, smooth, CLASSES) + 1e-9
    return classes, np.log(smooth / total[classes]).astype(np.float32), total / total.sum()


def given_classes(target: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The class before each place; an end comes before every text."""
    given = np.concatenate([target[:1], target[:-1]])
    given[texts[:-1]] = END
    return given


def count_pairs(target: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each class follows each."""
    return np.bincount(given_classes(target, texts) * CLASSES + target, minlength=CLASSES ** 2)


def untrained(counts: np.ndarray, opening: np.ndarray, pairs: np.ndarray) -> Model:
    """A model that knows how often subwords occur and classes follow each other, and attends to nothing yet."""
    classes, within, shares = classify(counts, opening)
    rng = np.random.default_rng(5)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    pairs = pairs.reshape(CLASSES, CLASSES)
    follows = ((pairs + PRIOR * shares) / (pairs.sum(1, keepdims=True) + PRIOR)).reshape(CLASSES, GROUPS, GROUPS)
    groups = follows.sum(2)
    return Model(classes, within, [small(CLASSES, WIDTH) for _ in range(3)], np.zeros(2 * STRIDE, np.float32), small(WIDTH, GROUPS), small(GROUPS, WIDTH, GROUPS),
                 np.log(groups).astype(np.float32), np.log(follows / groups[:, :, None]).astype(np.float32).transpose(1, 0, 2).copy())


class Learner:
    """Fits a model's attention by gradient steps (Adam)."""

    def __init__(self, model: Model):
        self.values, self.steps = np.concatenate([v.ravel() for v in model.values()]), 0
        self.model = model.with_values(self.values)
        self.mean, self.square = np.zeros(len(self.values)), np.zeros(len(self.values))

    def learn(self, goal: np.ndarray, given: np.ndarray, text: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """One step on the classes ``goal`` that come after ``given``; returns what ``predict`` does, before it."""
        held = in_rows(given, 0)
        query, key, value, weights, total, seen = self.model.look_back(held, in_rows(text, -1))
        logs, opens, d_seen, d_group, d_member = self.model.predict(seen[:len(goal)], given, goal, learn=True)
        d_value = np.zeros((len(seen), WIDTH + 1), np.float32)  # of the sums that ``seen`` is the ratio of
        np.divide(d_seen, total[:len(goal)], out=d_value[:len(goal), :WIDTH])
        d_value[:, WIDTH] = -np.einsum("ij,ij->i", d_value[:, :WIDTH], seen)
        d_value = d_value.reshape(-1, STRIDE, WIDTH + 1)
        d_scores = d_value @ value.transpose(0, 2, 1)
        d_scores *= weights

        slopes = np.zeros((3, *held.shape, WIDTH))
        slopes[0, 1:] = d_scores @ key
        for slope, both in ((slopes[1], d_scores.transpose(0, 2, 1) @ query), (slopes[2], weights.transpose(0, 2, 1) @ d_value[:, :, :WIDTH])):
            slope[:-1] += both[:, :STRIDE]  # a place is in the windows of two rows
            slope[1:] += both[:, STRIDE:]
        at = (held.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
        near = np.bincount(np.maximum(BACK, 0).ravel(), np.where(BACK >= 0, d_scores.sum(0), 0).ravel(), 2 * STRIDE)
        slope = np.concatenate([*[np.bincount(at, s.ravel(), CLASSES * WIDTH) for s in slopes], near, d_group.ravel(), d_member.ravel()]) / len(goal)
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        self.values -= (rate * (self.mean / (1 - 0.9 ** self.steps)) / (np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-6)).astype(np.float32)
        return logs, opens


def train(subwords: np.ndarray, texts: np.ndarray, counts: np.ndarray, opening: np.ndarray, steps: int = 800, size: int = STRETCH, rate: float = 0.02, pairs: np.ndarray | None = None) -> Model:
    """The first fit, on random stretches of the given texts; ``pairs`` are theirs unless given."""
    target = classify(counts, opening)[0][subwords]
    model = untrained(counts, opening, count_pairs(target, texts) if pairs is None else pairs)
    if not len(subwords):
        return model
    rng, learner = np.random.default_rng(5), Learner(model)
    given, text = given_classes(target, texts), np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    for step in range(1, steps + 1):
        at = int(rng.integers(max(1, len(target) - size)))
        learner.learn(target[at:at + size], given[at:at + size], text[at:at + size], rate * (1 - step / (steps + 1)))
    return learner.model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch):
            data = LOWER[data]
            starts, ends = word_bounds(data, offsets)
            hashes, one, n = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
            text = data.tobytes()
            words = pa.array([text[s:e] for s, e in zip(starts[one], ends[one])], pa.binary())
            yield pa.record_batch([pa.array(hashes.view(np.int64)), words, pa.array(n)], ["word", "bytes", "n"])


def _count_subwords(vocabulary: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = load_subwords(vocabulary)
        total = np.zeros(subwords.end)
        for batch in batches:
            words = batch.column("bytes").to_pylist()
            ends = np.cumsum([len(w) for w in words]).astype(np.int64)
            ids, sizes = subwords.cut(np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64) if words else ends, ends)
            total += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), sizes), subwords.end)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(total[some])], ["id", "n"])
    return count


def _count_pairs(vocabulary: bytes, classes: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, total = load_subwords(vocabulary), np.zeros(CLASSES ** 2, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                ids, texts, *_ = subwords.stream(data, offsets)
                total += count_pairs(classes[ids], texts)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(total[some])], ["pair", "n"])
    return count


@dataclass
class Common:
    """Counts of the most frequent words, by their hashes in ascending order; that of an end is 0."""
    words: np.ndarray
    n: np.ndarray
    total: int

    def counts(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs in training, 0 if it isn't here, and whether it is."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        here = self.words[at] == tokens
        return np.where(here, self.n[at], 0), here


def copied_shares(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its share of those before it in its text, and whether it is the text's first.

    Equal words have equal numbers in ``tokens``, small enough to be multiplied by how many there are.
    """
    n = len(tokens)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(n) - first[text]
    word, order = np.divmod(np.sort(tokens.astype(np.int64) * n + np.arange(n)), max(n, 1))  # by word, then by place
    new = np.ones(n, bool)
    new[1:] = (word[1:] != word[:-1]) | np.diff(text[order]).astype(bool)
    begin = np.flatnonzero(new)
    before = np.empty(n)
    before[order] = np.arange(n) - np.repeat(begin, np.diff(np.append(begin, n)))
    return before / np.maximum(place, 1), place == 0


def levels(logs: np.ndarray) -> np.ndarray:
    """Logarithms of probabilities in quarters, from 1 to 255; 0 stands for a probability of 0."""
    return np.where(np.isneginf(logs), 0, np.clip(np.floor(4 * (logs + 63)), 1, 255)).astype(np.int64)


def mixing_weights(cells: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """The weights of the three probabilities that make all words likeliest; ``n`` words have the levels in ``cells``, a byte each."""
    level = np.stack([cells >> 16, cells >> 8 & 255, cells & 255])
    parts, weights = np.where(level > 0, np.exp((level + 0.5) / 4 - 63), 0), np.full(3, 1 / 3)
    for _ in range(30 if len(n) else 0):
        mine = weights[:, None] * parts
        weights = np.maximum(np.average(mine / mine.sum(0), axis=1, weights=n), 1e-3)
        weights /= weights.sum()
    return tuple(weights.tolist())


def mixed(mix: tuple[float, float, float], shares: np.ndarray, copied: np.ndarray, opening: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability; at a text's first word there is nothing to copy."""
    words = np.log(np.maximum(mix[0] * shares + mix[1] * copied, 1e-300))
    return np.logaddexp(words, np.log(mix[2]) + logs) - np.where(opening, np.log1p(-mix[1]), 0)


def _list_of(**columns: np.ndarray) -> pa.Array:
    """One row that lists all the structs."""
    structs = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(structs)], pa.int32()), structs)


def _learn(vocabulary: bytes, model: Model, known: Common, rate: float = 0.002):
    """Learn from all texts of a task: how many words have which levels, with the share still open for words not in ``known``, and at last the weights times the subwords."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["cells", "rare", "subwords", "weights"]
        subwords, learner, seen = load_subwords(vocabulary), Learner(model), 0
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                ids, texts, words, tokens, begin = subwords.stream(data, offsets)
                target = model.classes[ids]
                given, text = given_classes(target, texts), np.repeat(np.arange(len(texts) - 1), np.diff(texts))
                found = [learner.learn(target[at:at + STRETCH], given[at:at + STRETCH], text[at:at + STRETCH], rate * min(1, len(target[at:at + STRETCH]) / STRETCH)) for at in range(0, len(ids), STRETCH)]
                logs, opens = (np.concatenate(x) for x in zip(*found))
                logs = by_token(logs + model.within[ids], opens, texts, begin)
                seen += len(ids)
                n, common = known.counts(words)
                common = common[tokens]
                copied, opening = copied_shares(tokens, np.searchsorted(begin, texts))
                with np.errstate(divide="ignore"):
                    share = levels(np.log(np.maximum(n - 1, 0) / max(known.total - 1, 1)))[tokens]
                    cells = levels(np.log(copied)) << 8 | levels(np.maximum(logs, -600))
                cell, n = np.unique((share << 16 | cells)[common & ~opening], return_counts=True)
                rare = ~common & ~opening
                yield pa.record_batch([_list_of(cell=cell, n=n), _list_of(word=words[tokens[rare]].view(np.int64), cell=cells[rare]), pa.array([0]), pa.array([[]], pa.list_(pa.float64()))], names)
        none = np.zeros(0, np.int64)
        weights = learner.values.astype(float) * seen
        yield pa.record_batch([_list_of(cell=none, n=none), _list_of(word=none, cell=none), pa.array([seen]), pa.array([weights])], names)
    return learn


def learn_from_all(texts: DataFrame, counted: DataFrame, vocabulary: bytes, model: Model, known: Common) -> Model:
    """``model`` after every text has been learned from, once."""
    learned = store(texts.select("text").mapInArrow(_learn(vocabulary, model, known), "cells array<struct<cell: long, n: long>>, rare array<struct<word: long, cell: long>>, subwords long, weights array<double>"))
    subwords = learned.agg(F.sum("subwords")).first()[0]
    if not subwords:
        return model
    sums = learned.select(F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(F.sum("weight").alias("weight")).toArrow().sort_by("at")["weight"].to_numpy()
    share = F.when(F.col("n") > 1, F.greatest(F.lit(1), F.least(F.lit(255), F.floor(4 * (F.log((F.col("n") - 1) / max(known.total - 1, 1)) + 63))))).otherwise(0).cast("long")
    rare = (learned.select(F.inline("rare")).join(counted.select("word", "n"), "word")
            .select((F.shiftleft(share, 16) + F.col("cell")).alias("cell"), F.lit(1).cast("long").alias("n")))
    cells = learned.select(F.inline("cells")).unionByName(rare).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # levels, however many words
    return replace(model.with_values((sums / subwords).astype(np.float32)), mix=mixing_weights(cells["cell"].to_numpy(), cells["n"].to_numpy()))


def _score(vocabulary: bytes, model: Model, known: Common, unit: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, row = load_subwords(vocabulary), TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                ids, texts, words, tokens, begin = subwords.stream(data, offsets)
                logs = by_token(*model.log_probabilities(ids, texts), texts, begin)
                n, common = (x[tokens] for x in known.counts(words))
                first = np.searchsorted(begin, texts)
                copied, opening = copied_shares(tokens, first)
                score = mixed(model.mix, n / known.total, copied, opening, logs) / np.log(10)
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
                # What other words have without their share of the corpus; the share comes with their count.
                rest = mixed(model.mix, np.zeros((~common).sum()), copied[~common], np.zeros((~common).sum(), bool), logs[~common])
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~common)])[first].astype(np.int32)),
                                                pa.StructArray.from_arrays([pa.array(words[tokens[~common]].view(np.int64)), pa.array(rest)], ["word", "rest"]))
                row += len(rows)
                yield pa.record_batch([pa.array(np.arange(row - len(rows), row)), rows.column("doc_id"), pa.array(np.diff(first)), pa.array(sums(n > 0)), pa.array(sums(np.log10(n + 1) - unit)), pa.array(sums(score)), rare],
                                      ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
    return score


def score_texts(docs: DataFrame, training: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for ``docs (doc_id, text)``.

    ``score`` is the model's log10 probability of the whole text and its end;
    ``base_score`` that of independent words with one added to each count in
    ``training``.  ``vocabulary_path`` is that of a .tiktoken file on the driver.  Null
    counts as empty: a text of nothing but its end.  Ids should be unique; repeated
    rows are scored each.  Other columns are ignored.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    texts = training.select(F.col("doc_id").cast("long"), "text")
    counted = store(texts.select("text").mapInArrow(_count_words, "word long, bytes binary, n long").groupBy("word").agg(F.min("bytes").alias("bytes"), F.sum("n").alias("n")))
    n_texts = texts.count()
    about = counted.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    n_train, distinct = about.n + n_texts, about.v + (n_texts > 0)
    end = load_subwords(vocabulary).end
    ids = counted.mapInArrow(_count_subwords(vocabulary), "id int, n double").groupBy("id").agg(F.sum("n").alias("n")).toArrow()  # at most the vocabulary
    counts = np.zeros(end + 1)
    counts[ids["id"].to_numpy()] = ids["n"].to_numpy()
    counts[end] = n_texts
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    sample = texts.join(F.broadcast(chosen), "doc_id", "left_semi").orderBy("doc_id", "text").toArrow().combine_chunks()
    top = counted.select("word", "n").orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    words, n = np.append(top["word"].to_numpy().view(np.uint64), np.uint64(0)), np.append(top["n"].to_numpy(), n_texts)
    order = np.argsort(words)
    known = Common(words[order], n[order], max(n_train, 1))

    subwords = load_subwords(vocabulary)
    parts = [subwords.stream(d, o) for b in sample.to_batches() for _, d, o in text_slices(b)]
    starts = np.cumsum([0, *[len(p[0]) for p in parts]])
    stream = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int64)
    begins = np.concatenate([*[p[1][:-1] + s for p, s in zip(parts, starts)], starts[-1:]]).astype(np.int64)
    follow = texts.select("text").mapInArrow(_count_pairs(vocabulary, classify(counts, subwords.opening)[0]), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES ** 2)
    pairs[follow["pair"].to_numpy()] = follow["n"].to_numpy()
    model = learn_from_all(texts, counted, vocabulary, train(stream, begins, counts, subwords.opening, pairs=pairs), known)

    unit = float(np.log10(n_train + distinct + 1))
    scored = store(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(_score(vocabulary, model, known, unit), "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, rest: double>>"))
    share = F.log(F.col("n") * (model.mix[0] / known.total))
    whole = F.greatest(share, "rest") + F.log1p(F.exp(-F.abs(share - F.col("rest"))))
    rare = (scored.select("row", F.inline("rare")).join(counted.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.sum((whole - F.col("rest")) / float(np.log(10))).alias("shared")))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("shared", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a seventh is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
