"""Hard negatives for contrastive training, from R-trees packed by sort-tile-recursive.

A hard negative is an item of another label that scores nearly as high against an
anchor as one of the anchor's positives does, but not so high that it is likely a
mislabelled positive.  Items are sorted along one coordinate by Spark and cut into
tiles; each tile is sorted and cut again along its widest coordinates, down to
leaves.  The smallest and largest value of each coordinate in a node bound every
inner product with its items, so a search opens nodes in order of their upper
bound, leaves out those outside the wanted scores, and stops at the first that is
strictly below the worst result kept.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import store

#: Vectors are rounded down to steps of 1 / STEPS, so scores are exact integers and ties are true ties.
STEPS = 256
TILE, LEAF, FAN = 8192, 512, 4
#: Tiles that one task cuts from its range of the first coordinate.
TILES_PER_TASK = 8
#: Queries that meet a tile at once.
BLOCK = 1024
_LONG = np.iinfo(np.int64)


@lru_cache
def _nodes(n: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """First and last row of each node of a tile of ``n`` rows, the root first, and each node's children."""
    spans, children = [(0, n)], []
    for start, end in spans:  # grows while it is read
        cuts = np.linspace(start, end, FAN + 1).astype(int).tolist() if end - start > LEAF else []
        children.append(list(range(len(spans), len(spans) + len(cuts[1:]))))
        spans.extend(zip(cuts, cuts[1:]))
    return spans, children


def _tile_order(vectors: np.ndarray) -> np.ndarray:
    """Rows in the order of the tree's leaves: every node is sorted by its widest coordinate before it is cut."""
    order = np.arange(len(vectors))
    for (start, end), below in zip(*_nodes(len(vectors))):
        if below and vectors.shape[1]:
            part = vectors[order[start:end]]
            order[start:end] = order[start:end][np.argsort(part[:, np.argmax(np.ptp(part, axis=0))], kind="stable")]
    return order


def _packed(df: DataFrame, longs: list[str], size: int, tree: bool) -> DataFrame:
    """Up to ``size`` neighbouring rows of one dimension as one row of binary columns."""
    def block(columns: list[np.ndarray], part: int) -> pa.RecordBatch:
        if tree:
            order = _tile_order(columns[-1])
            columns = [c[order] for c in columns]
        key = (TaskContext.get().partitionId() << 32) + part
        return pa.record_batch([pa.array([columns[-1].shape[1]], pa.int32()), pa.array([key]), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                               ["dim", "part", *longs, "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = None, 0
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                new = [rows.column(c).to_numpy() for c in longs] + [rows.column("vector").flatten().to_numpy().reshape(end - start, dims[start])]
                if held and held[-1].shape[1] != dims[start]:
                    yield block(held, part)
                    held, part = None, part + 1
                held = [np.concatenate(pair) for pair in zip(held, new)] if held else new
                while len(held[0]) > size:
                    yield block([c[:size] for c in held], part)
                    held, part = [c[size:] for c in held], part + 1
        if held:
            yield block(held, part)

    fields = ", ".join(f"{c} binary" for c in [*longs, "vector"])
    return df.select("dim", *longs, "vector").mapInArrow(pack, f"dim int, part long, {fields}")


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as they are if their inner products fit a double exactly, else as Python integers."""
    largest = np.abs(a).max(initial=0.0) * np.abs(b).max(initial=0.0) * max(1, a.shape[1])
    if largest < 2.0 ** 53:
        return a, b
    whole = np.vectorize(int, otypes=[object])
    return whole(a), whole(b)


def _search_tile(tile: dict, queries: dict, k: int, same_label: bool) -> Iterator[tuple[int, int, int, int]]:
    """The best ``k`` rows of a tile for each query, as ``(id, positive, found, score)``."""
    vectors, wanted = _exact(tile["vector"], queries["vector"])
    spans, children = _nodes(len(vectors))
    low = np.array([vectors[s:e].min(0) for s, e in spans]).T
    high = np.array([vectors[s:e].max(0) for s, e in spans]).T
    plus, minus = np.maximum(wanted, 0), np.minimum(wanted, 0)
    most, least = plus @ high + minus @ low, plus @ low + minus @ high
    for i, (me, positive, label, floor, ceiling) in enumerate(zip(*(queries[c].tolist() for c in ("id", "positive", "label", "low", "high")))):
        queue, best = [(-min(most[i, 0], ceiling), 0)], []
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                break
            for child in children[node]:
                if most[i, child] >= floor and least[i, child] <= ceiling:
                    heapq.heappush(queue, (-min(most[i, child], ceiling), child))
            if not children[node]:
                start, end = spans[node]
                scores, ids = vectors[start:end] @ wanted[i], tile["id"][start:end]
                fits = (scores >= (best[0][0] if len(best) == k else floor)) & (scores <= ceiling)
                fits = np.flatnonzero(fits.astype(bool) & ((tile["label"][start:end] == label) == same_label) & (ids != me))
                for j in fits[np.lexsort((ids[fits], -scores[fits]))[:k]] if len(fits) > k else fits:
                    heapq.heappush(best, (int(scores[j]), -int(ids[j])))
                    if len(best) > k:
                        heapq.heappop(best)
        for score, found in best:
            yield me, positive, -found, min(max(score, _LONG.min), _LONG.max)


def _best_rows(queries: DataFrame, tiles: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows for each of ``queries (dim, id, positive, label, low, high, vector)``, with their rank."""
    longs = ["id", "positive", "label", "low", "high"]
    blocks = store(_packed(queries, longs, BLOCK, tree=False)).withColumnsRenamed({c: f"q_{c}" for c in ["part", *longs, "vector"]})
    pairs = tiles.select("dim", "part").join(blocks.select("dim", "q_part"), "dim").repartition("part", "q_part")
    work = pairs.join(tiles.drop("dim"), "part").join(blocks.drop("dim"), "q_part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers(row: dict, prefix: str, names: list[str]) -> dict:
            columns = {c: np.frombuffer(row[prefix + c], np.int64) for c in names}
            return columns | {"vector": np.frombuffer(row[prefix + "vector"]).reshape(len(columns["id"]), row["dim"])}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                found = list(_search_tile(numbers(row, "", ["id", "label"]), numbers(row, "q_", longs), k, same_label))
                columns = np.array(found, np.int64).reshape(-1, 4).T
                yield pa.record_batch([pa.array(c) for c in columns], ["id", "positive", "found", "score"])

    best = Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found")
    return work.mapInArrow(search, "id long, positive long, found long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_tenths: int = 3, high_tenths: int = 9) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``items`` has ``(vec_id, label, embedding)``; ``is_anchor`` is a condition on them.
    A score is the inner product of two vectors in whole steps; equal scores are
    ordered by ``vec_id``.  An anchor's positives are the ``positives`` items of its
    label that score highest.  Each gets the highest ``negatives`` items of other
    labels that score from ``low_tenths`` to ``high_tenths`` tenths of what it does.

    Items without id, label or vector, or with a null or non-finite component, take
    no part.  Vectors are compared with those of their own dimension.  Of rows that
    share an id the one with the smallest label and vector counts.  Anchors without
    positives, and positives without negatives, give no rows.  Scores beyond 64 bits
    count as the nearest 64-bit number.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), x))
    valid = (items.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"), is_anchor.alias("anchor"))
             .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(F.forall("vector", lambda x: x.isNotNull())))
    # Doubles of 2^53 and more are whole numbers already, and may not fit the integer that floor() returns.
    steps = F.transform("vector", lambda x: F.when(F.abs(x) < 2.0 ** 53 / STEPS, F.floor(x * STEPS).cast("double")).otherwise(x * STEPS))
    rows = store(valid.select("id", F.struct("label", steps.alias("vector"), "anchor").alias("row")).groupBy("id").agg(F.min("row").alias("row"))
                 .select("id", "row.*").withColumn("dim", F.size("vector")))
    order = ["dim", F.get("vector", F.lit(0)), "id"]
    tasks = 1 + rows.count() // (TILE * TILES_PER_TASK)
    tiles = store(_packed(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order), ["id", "label"], TILE, tree=True))

    anchors = rows.where("anchor")
    every = anchors.select("dim", "id", F.lit(0).cast("long").alias("positive"), "label", F.lit(_LONG.min).alias("low"), F.lit(_LONG.max).alias("high"), "vector")
    chosen = store(_best_rows(every, tiles, positives, same_label=True).select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score")))

    def tenths(n: int, up: int) -> Column:  # n / 10 of the score, without overflow
        return F.expr(f"positive_score div 10 * {n} + (positive_score % 10 * {n} + {up}) div 10")
    windows = chosen.where("positive_score >= 0").withColumn("low", tenths(low_tenths, 9)).withColumn("high", tenths(high_tenths, 0))
    found = _best_rows(anchors.join(windows, "id"), tiles, negatives, same_label=False)
    return (found.join(chosen, ["id", "positive"])
            .select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
