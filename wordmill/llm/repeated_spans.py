"""Removal of long repeated strings by a depth-limited radix sort of suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else in the corpus.  Finding such strings is sorting all suffixes by their first
``LENGTH`` bytes and keeping the groups of two or more.  The sort runs in passes
over ever more bytes, and each pass hands on only what is still undecided:

1. Suffixes are taken in runs.  Within every window of ``LENGTH`` bytes the
   substring of ``GRAM`` bytes with the smallest hash is its anchor; neighbouring
   windows mostly share one.  Equal windows have the same anchor at the same
   place, so a run whose anchor occurs once holds no repeated window.
2. Runs that are equal as a whole are repeated.  Where runs share an anchor but
   differ, at the edges of repeated passages, they are cut into blocks of
   ``STEP`` windows and compared again, by what all windows of a block share.
3. The windows of blocks that still differ are compared one by one.

Only hashes and positions are shuffled, a few for each hundred bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.bloom import bloom_filter, marked, possible
from wordmill.llm.textarrays import hash_function, text_slices
from wordmill.session import store

LENGTH = 200
GRAM = 40
STEP = 8

_RUNS = "doc_id long, at int, first int, last int, part long, whole long"


def _record(ids: pa.Array, rows: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    numbers = [pa.array(c.astype(np.int32)) for c in columns[:3]] + [pa.array(c.view(np.int64)) for c in columns[3:]]
    return pa.record_batch([ids.take(pa.array(rows)), *numbers], ["doc_id", "at", "first", "last", "part", "whole"])


def runs_of(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, first and last window start, hash of the anchor and of all bytes, for each run of windows."""
    of = hash_function(data)
    starts = np.arange(len(data) - GRAM + 1)
    grams = of(starts, starts + GRAM)
    width, windows = LENGTH - GRAM + 1, len(data) - LENGTH + 1
    low, reach = grams, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:windows], low[width - reach:width - reach + windows])
    cuts = np.flatnonzero(low[1:] != low[:-1]) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [windows]]) - 1
    return first, last, low[first], of, grams


def _anchored(data: np.ndarray) -> tuple[np.ndarray, ...]:
    first, last, part, of, grams = runs_of(data)
    # In a periodic text one hash may be the smallest at several places: the leftmost in each window is its anchor.
    places = np.flatnonzero(np.isin(grams, part))
    order = np.lexsort((places, grams[places]))
    values, places = grams[places][order], places[order]
    pairs = np.rec.fromarrays([values, places])
    at = places[np.searchsorted(pairs, np.rec.fromarrays([part, first], dtype=pairs.dtype))]
    split = at < last  # the anchor leaves the window before the run ends
    if split.any():
        out = [(a, f, l, p) for a, f, l, p, s in zip(at, first, last, part, split) if not s]
        for f, l, p in zip(first[split], last[split], part[split]):
            own = places[np.searchsorted(values, p):np.searchsorted(values, p, "right")]
            while f <= l:
                a = own[np.searchsorted(own, f)]
                out.append((a, f, min(a, l), p))
                f = a + 1
        at, first, last = (np.array([x[i] for x in out], np.int64) for i in range(3))
        part = np.array([x[3] for x in out], np.uint64)
    return at, first, last, part, of(first, last + LENGTH)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            found = [(i, _anchored(data[offsets[i]:offsets[i + 1]])) for i in np.flatnonzero(np.diff(offsets) >= LENGTH)]
            if found:
                yield _record(rows.column("doc_id"), np.repeat([i for i, _ in found], [len(r[0]) for _, r in found]), *map(np.concatenate, zip(*[r for _, r in found])))


def _blocks(step: int):
    """Cut runs into blocks of ``step`` windows, aligned to their anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                out = []
                for i, runs in enumerate(rows.column("runs")):
                    at, first, last = (np.asarray(runs.values.field(k)).astype(np.int64) for k in range(3))
                    near, far = (at - last) // step, (at - first) // step
                    n = far - near + 1
                    at, first, last = (np.repeat(x, n) for x in (at, first, last))
                    nearest = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(near, n)) * step
                    first, last = np.maximum(first, at - nearest - step + 1), np.minimum(last, at - nearest)
                    of = hash_function(data[offsets[i]:offsets[i + 1]])
                    # What all windows of a whole block have in common, and all bytes of those that are there.
                    common = of(at - nearest, at - nearest - step + 1 + LENGTH) + nearest.astype(np.uint64)
                    out.append((np.full(len(at), i), at, first, last, common, of(first, last + LENGTH)))
                if out:
                    yield _record(rows.column("doc_id"), *map(np.concatenate, zip(*out)))
    return cut


def _decide(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole, and one of each kind that needs a closer look."""
    often = store(runs.groupBy("part").count().where("count > 1").select("part"))
    shared = store(possible(runs, "part", bloom_filter(often, "part")).join(often, "part", "left_semi"))
    kinds = store(shared.groupBy("part", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "first", "last")).alias("one")))
    repeated = shared.join(kinds.where("n > 1").select("part", "whole"), ["part", "whole"], "left_semi")
    several = kinds.groupBy("part").count().where("count > 1").select("part")
    return repeated.select("doc_id", "first", "last"), kinds.join(several, "part", "left_semi").select("one.*")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, first, last)``: windows of ``LENGTH`` bytes starting from ``first`` to ``last`` occur elsewhere too."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found, undecided = _decide(store(texts.mapInArrow(_runs, _RUNS)))
    for step in (STEP, 1):
        undecided = store(undecided.groupBy("doc_id").agg(F.collect_list(F.struct("at", "first", "last")).alias("runs")))
        holders = possible(texts, "doc_id", bloom_filter(undecided, "doc_id")).join(undecided, "doc_id")
        more, undecided = _decide(store(holders.mapInArrow(_blocks(step), _RUNS)))
        found = found.unionByName(more)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            kept, removed, spans = [], [], []
            for i, windows in enumerate(rows.column("windows")):
                own = data[offsets[i]:offsets[i + 1]]
                edges = np.zeros(len(own) + 1, np.int64)
                if windows.is_valid:
                    first, last = (np.asarray(windows.values.field(k)).astype(np.int64) for k in range(2))
                    np.add.at(edges, np.minimum(first, len(own)), 1)
                    np.add.at(edges, np.minimum(last + LENGTH, len(own)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            names = [c for c in rows.schema.names if c not in ("text", "windows")]
            yield pa.record_batch([*[rows.column(c) for c in names], pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                  [*names, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs (doc_id, text)``.

    ``kept`` is the text's UTF-8 bytes without the repeated ones, which form
    ``n_spans`` runs.  All copies of a repeated string go.  Null counts as empty;
    texts under ``LENGTH`` bytes stay whole, and so do rows without an id.  Ids
    should be unique: rows that repeat one count as different places, and all lose
    what is found in any.  Other columns are ignored.  ``docs`` must give the same
    rows when it is read again.
    """
    windows = store(repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("windows")))
    texts = marked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", bloom_filter(windows, "doc_id"))
    touched = texts.where("listed").drop("listed").join(windows, "doc_id", "left")
    data = F.coalesce("text", F.lit("")).cast("binary")
    whole = texts.where("NOT listed").select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), data.alias("kept"))
    return touched.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(whole)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
