"""Repair of conversations whose turns were lost, repeated, cut short or mislabelled.

A conversation should be an optional system turn, then user and assistant in turns.
The cheapest edits that make it so are found by dynamic programming from its end to
its beginning; going forward again, each turn then takes the first edit in ASCII order
that is part of a cheapest repair. Costs are kept for every ``sqrt(n)``-th turn only.
Walking forward, those of one block at a time are computed again from the checkpoint
behind it, so a task holds a block of turns and the checkpoints, never a conversation.

Edits are K (keep), R (change the role to user or assistant), D (delete) and I (insert
an empty turn).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"

#: States: nothing yet, after system, after user, after assistant. ``FOLLOWS`` is the state
#: after the one turn of user or assistant that may come next.
FOLLOWS = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: Cost of ending in each state: what is missing must be inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)

EDIT_COLUMNS = "conv_id long, step long, edit string, fault string, turn long, old_role string, role string, text string"


@lru_cache(maxsize=None)
def _before(after: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple]:
    """Costs before a turn, from those after it, and each state's edits: those up to the turn's own, and the state behind it.

    Costs are relative to the cheapest state, so there are few different ones.
    """
    own = []  # per state: the edits of the turn itself as (edit, cost, next state)
    for state, follows in enumerate(FOLLOWS):
        edits = [("D", DELETE + after[state], state)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            kept = 1 if initial == "s" and state == 0 else follows if initial == {2: "u", 3: "a"}[follows] else None
            if kept:
                edits.append(("K", extra + after[kept], kept))
            edits.append(("R", REROLE + extra + after[follows], follows))
        own.append(edits)
    costs = [min(cost for _, cost, _ in edits) for edits in own]
    for _ in range(3):  # inserting three turns leads back to a state already seen
        costs = [min(cost, INSERT + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]

    def path(state: int) -> tuple[str, int]:
        tight = [(edit, to) for edit, cost, to in own[state] if cost == costs[state]]
        if INSERT + costs[FOLLOWS[state]] == costs[state]:
            tight.append(("I", FOLLOWS[state]))
        edit, to = min(tight)
        if edit != "I":
            return edit, to
        rest, last = path(to)
        return edit + rest, last
    least = min(costs)
    return tuple(cost - least for cost in costs), tuple(path(state) for state in range(len(FOLLOWS)))


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs after the last turn of every block of a conversation, whose turns come last first."""
    def result(conv_id: int, n: int, costs: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array([conv_id], pa.int64()), pa.array([n]), pa.array([costs[::-1]], pa.list_(pa.list_(pa.int64())))], ["conv_id", "n", "costs"])
    conv_id, n, left, costs, kept = None, 0, 0, AT_END, []
    for batch in batches:
        for key, size, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "n", "initial", "fault"))):
            if not left:
                if n:
                    yield result(conv_id, n, kept)
                conv_id, n, left, costs, kept = key, size, size, AT_END, []
            if left == n or left % _block(n) == 0:
                kept.append(costs)
            costs = _before(costs, initial, fault)[0]
            left -= 1
    if n:
        yield result(conv_id, n, kept)


def _block(n: int) -> int:
    return max(1, isqrt(n))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk forward through conversations; each one's checkpoints come before its turns."""
    names = ["conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 2, pa.int64(), *[pa.string()] * 3]
    turns, checkpoints, n, seen, state, step = [], None, 0, 0, 0, 0
    for batch in batches:
        out = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "n", "costs", "turn", "role", "text", "initial", "fault"))):
            if row[2] is not None:
                n, checkpoints, seen, state, step = row[1], iter(row[2]), 0, 0, 0
                continue
            turns.append(row)
            seen += 1
            if seen % _block(n) and seen < n:
                continue
            costs, paths = tuple(next(checkpoints)), []
            for turn in reversed(turns):
                costs, path = _before(costs, turn[6], turn[7])
                paths.append(path)
            for conv_id, _, _, turn, role, text, _, fault in turns:
                edits, state_after = paths.pop()[state]
                for edit in edits:
                    state = FOLLOWS[state] if edit == "I" else state_after
                    own = (None, None, None) if edit == "I" else (fault, turn, role)
                    new = (None, None) if edit == "D" else (role, text) if edit == "K" else (ROLES[state], "" if edit == "I" else text)
                    out.append((conv_id, step, edit, *own, *new))
                    step += 1
            turns = []
            while seen == n and AT_END[state]:
                state = FOLLOWS[state]
                out.append((conv_id, step, "I", None, None, None, ROLES[state], ""))
                step += 1
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every edit that repairs ``conversations (conv_id, turn, role, text)``, in order of ``step``.

    Columns: ``conv_id, step, edit, fault, turn, old_role, role, text``. The repaired
    conversation is ``role`` and ``text`` where ``edit`` isn't D; ``turn``, ``old_role`` and
    ``fault`` describe the turn that an edit is about, and are null for inserted ones.

    A turn's fault is the first that applies: ``blank`` (only white space), ``duplicate``
    (role and text occur earlier in the conversation) or ``truncated`` (the text doesn't end
    in a full stop, question or exclamation mark). Blank and duplicate turns are deleted.
    Roles are told apart by their first letter; others than s, u and a are never kept.

    Turns are ordered by ``turn``, null first, then by role. Null roles and texts count as
    empty. Rows without ``conv_id`` form one conversation. Other columns are ignored. A
    conversation's edits are next to each other in one partition, in order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    solid = F.rtrim(text, F.lit(WHITE_SPACE))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.substring(role, 1, 1).alias("initial"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
        F.when(solid == "", "blank").when(~F.right(solid, F.lit(1)).isin(*".!?"), "truncated").alias("flaw"))
    # Both windows and both walks need a conversation in one partition, so each side is shuffled once.
    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    fault = F.when(F.col("flaw") == "blank", "blank").when(F.col("copy") > 1, "duplicate").otherwise(F.col("flaw"))

    def ordered(df: DataFrame, *order) -> DataFrame:
        return df.withColumn("copy", copy).withColumn("fault", fault).sortWithinPartitions("conv_id", *order)
    small = rows.drop("role", "text").repartition("conv_id").withColumn("n", F.count("*").over(Window.partitionBy("conv_id")))
    marks = ordered(small, F.desc("turn"), F.desc("initial"), F.desc("digest"), F.desc("copy")).select("conv_id", "n", "initial", "fault").mapInArrow(_checkpoints, "conv_id long, n long, costs array<array<long>>")
    both = rows.unionByName(marks, allowMissingColumns=True).repartition("conv_id")
    walk = ordered(both, F.col("n").isNull(), "turn", "initial", "digest", "copy")
    return walk.select("conv_id", "n", "costs", "turn", "role", "text", "initial", "fault").mapInArrow(_edits, EDIT_COLUMNS)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    now, audit, digest = None, [], None

    def result() -> pa.RecordBatch:
        now["gaps"] = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
        return pa.RecordBatch.from_pylist([now | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)
    for batch in batches:
        for conv_id, step, edit, fault, turn, old, role, text in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            if step == 0:
                if now:
                    yield result()
                now, audit, digest = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost", "turns"], 0) | {"conv_id": conv_id, "last": None, "before": None}, [], hashlib.sha256()
                filled = False
            audit.append(edit)
            now["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update((("\n" if filled else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                filled = True
            if edit == "I":
                continue
            if fault:
                now[fault] += 1
            if now["before"] is not None:
                now["illegal"] += now["before"] + old[:1] not in ("su", "ua", "au")
            now["before"] = old[:1]
            if turn is not None and turn != now["last"]:
                now["first"] = turn if now["last"] is None else now["first"]
                now["last"] = turn
                now["turns"] += 1
    if now:
        yield result()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of ``repair_turns``, in the order it returns them.

    ``gaps`` counts the numbers missing between the first and last turn; ``blank``,
    ``duplicate`` and ``truncated`` the turns with that fault; ``illegal`` the neighbours whose
    roles can't follow each other. ``cost`` and ``audit`` are those of the repair: one letter
    per edit. ``repaired_sha256`` is the digest of its ``role:text`` lines.
    """
    return edits.mapInArrow(_reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
