"""Benchmark decontamination that also catches re-parameterised questions.

Texts and benchmark items are turned into templates: numbers, units and names
become typed placeholders.  Windows of ``WIDTH`` template words are joined by
hash.  Where a text follows an item window by window, its names must map to the
item's one to one, and numbers and units are free: *Ann has 3 apples, Ann eats 1* is
the question about Bob with 5 and 5, but not one in which Ann is Bob first and then
Carl.

Items that are short or full of numbers have no telling window.  They must be there
as a whole, and with their own values if they have few plain words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.textarrays import IS_BREAK, LOWER, hash_spans, shingles, text_slices, word_bounds
from wordmill.session import store

WIDTH = 8
#: So many successive windows must follow an item, or all of a shorter one: 13 words.
WINDOWS = 6
#: Windows with more slots than this say too little, unless the whole item is there.
SLOTS = 3
#: With fewer plain words in any window, a whole item must have its own values.
PLAIN = 2
#: Bits of the filter that windows pass before the join, a power of two: 2 MB, however large the benchmark.
FILTER_BITS = 24

UNITS = ("mm cm m km inch inches feet foot yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds ounce ounces ml l liter liters litre litres "
         "s sec second seconds min minute minutes h hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degrees").split()
_NUMBER, _UNIT, _NAME = np.arange(11, 14, dtype=np.uint64)


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return hash_spans(data, *word_bounds(data, np.array([0, len(data)]), IS_BREAK))


_UNIT_HASHES = np.sort(_hash_words(UNITS))


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the values in their slots (0 elsewhere), and where each text's words begin."""
    starts, ends = word_bounds(data, offsets, IS_BREAK)
    values = hash_spans(LOWER[data], starts, ends)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return values, values, first
    digit = (data[starts] >= 48) & (data[starts] <= 57)
    unit = np.zeros(len(values), bool)
    unit[1:] = digit[:-1]
    unit &= _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, values), len(_UNIT_HASHES) - 1)] == values
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    shouted = (data[np.minimum(starts + 1, len(data) - 1)] >= 65) & (data[np.minimum(starts + 1, len(data) - 1)] <= 90)
    stops = np.concatenate([[0], np.cumsum(np.isin(data, list(b".!?:\n\"")))])
    opening = np.ones(len(values), bool)  # the first word of a sentence has a capital anyway
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opening[first[:-1][np.diff(first) > 0]] = True
    name = capital & ~shouted & ~opening
    words = np.select([digit, unit, name], [_NUMBER, _UNIT, _NAME], values)
    # The last bit tells names from other slots.
    marked = np.where(name, values | np.uint64(1), np.maximum(values & ~np.uint64(1), np.uint64(2)))
    return words, np.where(digit | unit | name, marked, np.uint64(0)), first


def _runs(words: np.ndarray, slots: np.ndarray, first: np.ndarray, width: int, own: bool) -> tuple[np.ndarray, ...]:
    """Hash of every run of ``width`` words, with their own values or as templates; its text, its place there and among all words."""
    runs, begin = shingles(np.where(slots != 0, slots, words) if own else words, first, width)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    place = np.arange(len(runs)) - begin[owner]
    full = np.diff(first)[owner] >= width
    return runs[full], owner[full], place[full], (first[owner] + place)[full]


def _record(key: str, rows: pa.RecordBatch, slots: np.ndarray, width: int, runs: np.ndarray, owner: np.ndarray, place: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    values = np.concatenate([slots, np.zeros(WIDTH, np.uint64)])[at[:, None] + np.arange(WIDTH)]
    values[:, width:] = 0
    return pa.record_batch([rows.column(key).take(pa.array(owner)), pa.array(place.astype(np.int32)), pa.array(runs.view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(runs) + 1, dtype=np.int32) * WIDTH), pa.array(values.view(np.int64).ravel()))], [key, "place", "window", "slots"])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The telling windows of each item, or all of an item without any."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            words, slots, first = template(data, offsets)
            filled, sizes = np.concatenate([[0], np.cumsum(slots != 0)]), np.diff(first)
            for width in range(1, WIDTH + 1):
                _, owner, _, at = _runs(words, slots, first, width, False)
                n = filled[at + width] - filled[at]
                telling = (n <= SLOTS) & (width == WIDTH)
                whole = (np.bincount(owner, telling, len(rows)) == 0) & ((sizes == width) | (width == WIDTH))
                few = np.bincount(owner, width - n < PLAIN, len(rows)) > 0
                few |= sizes - (filled[first[1:]] - filled[first[:-1]]) < WIDTH - SLOTS
                for own in (False, True):
                    found = _runs(words, slots, first, width, own)
                    keep = np.where(whole[owner], few[owner] == own, telling & (not own))
                    out = _record("item", rows, slots, width, *[x[keep] for x in found])
                    for name, column in (("width", np.full(len(out), width, np.int32)), ("own", np.full(len(out), own)), ("whole", whole[owner[keep]])):
                        out = out.append_column(name, pa.array(column))
                    yield out


def _text_windows(kinds: list[tuple[int, bool]], passing: np.ndarray):
    """Every window of each text that the filter lets pass, of the kinds that items have."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, slots, first = template(data, offsets)
                for width, own in kinds:
                    found = _runs(words, slots, first, width, own)
                    bit = found[0] >> np.uint64(64 - FILTER_BITS)
                    keep = np.flatnonzero((passing[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1))
                    yield _record("doc_id", rows, slots, width, *[x[keep] for x in found])
    return windows


def _filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of the windows' hashes; at most 2 ** (FILTER_BITS - 6) rows reach the driver."""
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = (windows.select(F.shiftright(bit, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, windows, share, verbatim)`` for each text that holds an item of the benchmark.

    ``docs`` has ``(doc_id, text)`` and ``benchmark`` ``(item_id, text)``; other
    columns are ignored.  ``windows`` counts the item's windows found in the longest
    match, ``share`` relates them to all of its windows, and ``verbatim`` tells
    whether all slots have the item's own values.  Null and empty texts hold
    nothing, and rows without an id are left out.  An item of a word or two is found
    wherever these words are.  Repeated rows give one result.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").dropDuplicates(["item_id", "text"]).withColumn("item", F.xxhash64("item_id", "text"))
    known = store(items.mapInArrow(_item_windows, "item long, place int, window long, slots array<long>, width int, own boolean, whole boolean"))
    kinds = [(r.width, r.own) for r in known.select("width", "own").distinct().collect()]  # at most two of each width
    sizes = known.groupBy("item").agg(F.count("*").alias("of"), F.when(F.max("whole"), F.count("*")).otherwise(F.least(F.lit(WINDOWS), F.count("*"))).alias("needed")).join(items.select("item_id", "item"), "item")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    hits = texts.mapInArrow(_text_windows(kinds, _filter(known)), "doc_id long, place int, window long, slots array<long>")
    pairs = (hits.join(known.select("item", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots")), "window")
             .withColumn("filled", F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["slots"] != 0)))
    # Within one alignment names must map one to one.
    lines = (pairs.groupBy("doc_id", "item", (F.col("place") - F.col("item_place")).alias("shift"))
             .agg(F.countDistinct("item_place").alias("windows"), F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled")))
    names = F.filter("filled", lambda s: s["slots"].bitwiseAND(F.lit(1)) == 1)
    distinct = lambda side: F.size(F.array_distinct(F.transform(names, lambda s: s[side])))
    consistent = (F.size(names) == distinct("slots")) & (F.size(names) == distinct("item_slots"))
    return (lines.join(sizes, "item").where(consistent & (F.col("windows") >= F.col("needed")))
            .groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"), F.max(F.col("windows") / F.col("of")).alias("share"),
                                              F.max(F.forall("filled", lambda s: s["slots"] == s["item_slots"])).alias("verbatim")))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the ``benchmark`` table."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
