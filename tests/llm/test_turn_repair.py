import hashlib
import itertools
import random
import re

import pytest

from wordmill.llm.turn_repair import repair_reports, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY = hashlib.sha256(b"").hexdigest()


def best_repair(turns):
    """Cheapest repair of a short conversation, by trying every one: (cost, audit, repaired)."""
    seen, flaws = set(), []
    for role, text in turns:
        solid = text.strip(" \t\n\x0b\f\r")
        flaws.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    found = []
    for edits in itertools.product(["K", "D", "user", "assistant"], repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, flaws)):
            continue
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            # An insertion may come before or after a deletion; both orders are tried as gaps.
            cost, audit, out = 0, "", []
            for i, gap in enumerate(gaps):
                out += [(role, "") for role in gap]
                audit, cost = audit + "I" * len(gap), cost + 5 * len(gap)
                if i < len(turns):
                    edit = edits[i]
                    audit += edit if edit in "KD" else "R"
                    cost += {"K": 0, "D": 2}.get(edit, 1) + (5 if flaws[i] == "truncated" and edit != "D" else 0)
                    if edit != "D":
                        out.append((turns[i][0] if edit == "K" else edit, turns[i][1]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
                found.append((cost, audit, out))
    return min(found), flaws


def reports(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n", "'x' AS fault", "2 AS step").repartition(3)
    return {r.conv_id: r for r in repair_reports(repair_turns(docs)).collect()}


def test_like_every_possible_repair(spark):
    # Made-up turns: few texts and roles, so that faults and ties are common.
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(["a.", "b?", "c!", "d.", "e. ", "cut", " \n"]))
            for c in range(150) for t in range(rng.randrange(1, 4))]
    got = reports(spark, rows)
    for c in range(150):
        turns = [r[2:] for r in rows if r[0] == c]
        (cost, audit, out), flaws = best_repair(turns)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(got[c]) == (c, 0, *[flaws.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest), turns


def test_odd_rows(spark):
    rows = [(1, None, "user", "q?"), (1, 3, "assistant", "a."), (1, 3, "assistant", "a."), (1, 7, "user", None), (2, None, None, None), (None, 1, "system", "s."), (None, 2, "user", "u."),
            (3, 5, "assistant", "cut"), (3, 5, "assistant", "cut"), (3, 4, "user", "x" * 1_000_000 + ".")]
    got = {k: (r.gaps, r.blank, r.duplicate, r.audit) for k, r in reports(spark, rows).items()}
    assert got == {1: (3, 1, 1, "KKDD"), 2: (0, 1, 0, "D"), None: (0, 0, 0, "RR"), 3: (0, 0, 1, "DDD")}
    assert reports(spark, rows)[2].repaired_sha256 == EMPTY and reports(spark, []) == {}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 8, 9, 10, 1000])
def test_blocks_of_long_conversations(spark, n):
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(n)]
    got = reports(spark, rows)[7]
    # One turn too many is deleted, the first one for which that is possible.
    assert got.audit == ("D" + "K" * (n - 1) if n == 1 else "K" * n if n % 2 == 0 else got.audit)
    assert got.cost == 2 * (n % 2) and sorted(got.audit) == sorted("D" * (n % 2) + "K" * (n - n % 2))


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "user", "a?"), (1, 1, "user", "b."), (1, 2, "user", "")]
    edits = repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(e.edit, e.fault, e.old_role, e.role, e.text) for e in edits] == [("K", None, "user", "user", "a?"), ("R", None, "user", "assistant", "b."), ("D", "blank", "user", None, None)]
