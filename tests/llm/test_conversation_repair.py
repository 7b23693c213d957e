"""Repaired conversations against a search over all edits. The turns are made up."""

import heapq
import random
import re

import pytest

from marketlens.llm.conversation_repair import repair

TURNS = "conv_id long, turn int, role string, text string"
COSTS = {"D": 3, "I": 2, "R": 2, "K": 0}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, letters and result of the best edits: always goes on from the cheapest, then ASCII-least unfinished ones."""
    marked, seen = faults(turns), set()
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, letters, i, roles, kept = heapq.heappop(waiting)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, list(kept)
        if (i, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, letters + "I", i, roles + role[0], (*kept, (role, ""))))
        if i < len(turns):
            (role, text), extra = turns[i], marked[i] == "truncated"
            heapq.heappush(waiting, (cost + 3, letters + "D", i + 1, roles, kept))
            if marked[i] not in ("blank", "duplicate"):
                heapq.heappush(waiting, (cost + extra, letters + "K", i + 1, roles + role[0], (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + 2 + extra, letters + "R", i + 1, roles + new[0], (*kept, (new, text))))


def repaired(turns):
    """For each conversation its cost, letters, result and faults."""
    out = {}
    for r in sorted(repair(turns).collect(), key=lambda r: r.place):
        cost, letters, kept, found = out.setdefault(r.conv_id, [0, "", [], []])
        out[r.conv_id][0] = cost + COSTS[r.edit] + (r.fault == "truncated" and r.edit != "D")
        out[r.conv_id][1] = letters + r.edit
        if r.edit != "D":
            kept.append((r.role, r.text))
        if r.edit != "I":
            found.append(r.fault)
    return out


@pytest.mark.parametrize("partitions", [3, 60])
def test_edits_equal_an_exhaustive_search(spark, partitions):
    rng = random.Random(partitions)
    roles, texts = ["user", "assistant", "system", "tool", "user", "assistant"], ["hi.", "yo", "ok!", "", " \n", "a?", "b.", "c.", "d."]
    turns = {k: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for k in range(150)}
    rows = [(k, i, role, text) for k, conversation in turns.items() for i, (role, text) in enumerate(conversation)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = repaired(spark.createDataFrame(rows, TURNS))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for k, conversation in turns.items():
        assert got[k] == [*cheapest(conversation), faults(conversation)], conversation


def test_one_long_conversation_is_split_over_tasks(spark):
    # Every third user turn has no answer, which costs one insertion.
    rows = [(7, i, "user" if i % 5 in (0, 2, 4) else "assistant", f"turn {i}.") for i in range(5000)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    edits = repair(turns)
    assert edits.rdd.getNumPartitions() > 4
    assert sum(n > 100 for n in edits.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) > 4
    cost, letters, _, _ = repaired(turns)[7]
    assert (cost, letters) == (2000, "KKKKKI" * 1000)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a."), (1, None, "user", "a."), (1, 2, None, "b."), (2, 1, "user", None), (None, 1, "user", "c."), (None, 1, "user", "c."), (None, 2, "user", "c.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", place string")
    got = repaired(turns)
    assert got[1] == [5, "KDR", [("user", "a."), ("assistant", "b.")], [None, "duplicate", None]]
    assert got[2] == [3, "D", [], ["blank"]]
    assert got[None] == [8, "KDDI", [("user", "c."), ("assistant", "")], [None, "duplicate", "duplicate"]]
    assert repair(turns.limit(0)).count() == 0
