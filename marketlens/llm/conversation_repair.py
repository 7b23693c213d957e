"""Cheapest edits that make conversations well formed: an optional system turn, then pairs of a user and an assistant turn.

A turn is kept (K) at no cost, given the role that fits, user or assistant (R), at 2, deleted (D) at 3, and an empty turn is
inserted (I) at 2. Blank turns and repeats of an earlier turn must go; a kept turn that ends without a full stop, question or
exclamation mark costs 1 more. Of the cheapest edits those whose letters come first in ASCII order are chosen.

The costs of finishing from each of four states (nothing yet, after the system turn, after a user, after an assistant) follow from
the last turn backwards. They are kept at about a square root of all places only; walking forward, each block between two of them
computes its own again and picks the edits that lose nothing.

Conversations may be of any length. Turns are sorted over all tasks, so a long conversation lies in several neighbouring ones. Each
task reports what its first conversation costs from each state to each, and later to which state its last one leads; from these few
numbers per task follows where every other task has to start and end. A task holds its own partition only.

Defined cases: a null or empty text is blank; a null role is the empty role, which never fits; turns without a number come first;
turns with the same number are ordered by role and text; repeated rows are duplicates; an empty table gives no edits; other columns
than the four named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ship_library

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Where a turn of each role leads that is kept.
KEPT = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
# Costs of finishing after the last turn.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40
# A turn's code: the state its role stands for (0 for other roles), plus these.
CUT_OFF, MUST_GO = 4, 8
FAULTS = ("blank", "duplicate", "truncated")
EDITS_AT_ONCE = 20_000

Costs = tuple[int, int, int, int]


def _ways(code: int, after: Costs, state: int) -> list[tuple[str, int, int]]:
    """Ways to pass a turn without inserting before it: letter, cost until the end, and state, in ASCII order."""
    ways = [("D", DELETE + after[state], state)]
    if code < MUST_GO:
        extra = UNFINISHED if code & CUT_OFF else 0
        if (kept := KEPT.get((state, code & 3))) is not None:
            ways.append(("K", extra + after[kept], kept))
        ways.append(("R", REROLE + extra + after[FOLLOWING[state]], FOLLOWING[state]))
    return ways


@cache
def costs_before(code: int, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn from those after it, less their minimum, and that minimum."""
    plain = [min(cost for _, cost, _ in _ways(code, after, state)) for state in range(4)]
    user = min(plain[USER], INSERT + plain[ASSISTANT])
    costs = [min(plain[START], INSERT + user), min(plain[SYSTEM], INSERT + user), user, min(plain[ASSISTANT], INSERT + plain[USER])]
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs), least


@cache
def tight_edits(code: int, after: Costs, state: int) -> tuple[list[tuple[str, str | None]], int]:
    """The edits at one turn, ASCII-least among those that lose nothing, and the state they lead to.

    Each edit is its letter and the role that it gives, null where it gives none.
    """
    before, least = costs_before(code, after)
    edits = []
    while True:
        best = before[state] + least
        ways = [("I", INSERT + before[FOLLOWING[state]] + least, FOLLOWING[state]), *_ways(code, after, state)]
        letter, _, state = min(way for way in ways if way[1] == best)
        edits.append((letter, ROLE[state] if letter in "IR" else None))
        if letter != "I":
            return edits, state


def last_edits(state: int) -> list[tuple[str, str | None]]:
    """The turns to insert after the last one."""
    edits = []
    while END[state]:
        state = FOLLOWING[state]
        edits.append(("I", ROLE[state]))
    return edits


def walk(codes: bytes, state: int, end: Costs) -> tuple[list[list[tuple[str, str | None]]], int]:
    """The edits at each turn, and the last state, given the costs of finishing after the last turn."""
    block = isqrt(len(codes)) + 1
    kept, costs = {}, end
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0 or i == len(codes) - 1:
            kept[i // block] = costs
        costs, _ = costs_before(codes[i], costs)
    out = []
    for number in range(len(kept)):
        part = codes[number * block : (number + 1) * block]
        after = [kept[number]]
        for code in part[:0:-1]:
            after.append(costs_before(code, after[-1])[0])
        for code, costs in zip(part, reversed(after)):
            edits, state = tight_edits(code, costs, state)
            out.append(edits)
    return out, state


def _through(codes: bytes) -> list[int]:
    """Costs from each state before the turns to each state after them, four by four."""
    ends = []
    for state in range(4):
        costs, total = tuple(0 if s == state else NEVER for s in range(4)), 0
        for code in reversed(codes):
            costs, least = costs_before(code, costs)
            total += least
        ends.append([min(c + total, NEVER) for c in costs])
    return [cost for row in zip(*ends) for cost in row]


def mark_faults(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Columns ``conv``, ``turn``, ``role``, ``text`` and each turn's first ``fault`` (an index of ``FAULTS``); identical rows are not marked yet."""
    rows = turns.select(
        F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    # Only what was said at several turns is joined; one row for each, however often it was said.
    several = rows.groupBy("conv", "said").agg(F.min("turn").alias("first"), F.max("turn").alias("last"), F.bool_or(F.isnull("turn")).alias("unnumbered"))
    several = several.where("first < last or (unnumbered and first is not null)").withColumnsRenamed({"conv": "c", "said": "s"}).drop("last")
    joined = rows.join(several, rows["conv"].eqNullSafe(several["c"]) & (rows["said"] == several["s"]), "left")
    bare = F.rtrim("text", F.lit(WHITE))
    fault = F.when(bare == "", 0).when((F.col("turn") > F.col("first")) | (F.col("unnumbered") & F.col("turn").isNotNull()), 1).when(
        ~F.right(bare, F.lit(1)).isin(".", "!", "?"), 2)
    return joined.select("conv", "turn", "role", "text", fault.alias("fault"))


def _conversations(rows: pa.Table) -> list[tuple[int, int]]:
    """First place and end of the rows of each conversation."""
    ends = pc.run_end_encode(rows["conv"].combine_chunks()).run_ends.to_pylist()
    return list(zip([0, *ends], ends))


def _codes(rows: pa.Table, row_before: int | None) -> tuple[bytes, np.ndarray]:
    """Each turn's code and fault; a row equal to the one before it is a duplicate unless it is blank."""
    row, fault = rows["row"].to_numpy(), rows["fault"].to_numpy().copy()
    same = np.concatenate([[row[0] == row_before], row[1:] == row[:-1]])
    fault[same & (fault != 0)] = 1
    return (rows["stands"].to_numpy() + np.select([fault == 2, fault >= 0], [CUT_OFF, MUST_GO], 0)).astype(np.uint8).tobytes(), fault


def _report(rows: DataFrame, before: dict[int, int], measure: Callable[[int, bytes, list[tuple[int, int]]], list[int]]) -> dict[int, list[int]]:
    """A few numbers from each segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            table = pa.Table.from_batches(held)
            segment = table["segment"][0].as_py()
            found = measure(segment, _codes(table, before.get(segment))[0], _conversations(table))
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([found], pa.list_(pa.int64()))], ["segment", "found"])

    return {r.segment: r.found for r in rows.mapInArrow(run, "segment int, found array<long>").collect()}


def _borders(rows: DataFrame) -> tuple[dict[int, int], dict[int, int], dict[int, Costs]]:
    """For each segment the last row before it, the state in which it starts, and the costs of finishing after it.

    State and costs are there only where a conversation goes on from one segment to the next.
    """
    edge = lambda pick: pick(F.struct("conv", "row"), F.col("copy"))
    seen = {r.segment: r for r in rows.groupBy("segment").agg(edge(F.min_by).alias("first"), edge(F.max_by).alias("last")).collect()}
    segments = sorted(seen)
    pairs = list(zip(segments, segments[1:]))
    before = {b: seen[a].last.row for a, b in pairs}
    going_on = {a: b for a, b in pairs if seen[a].last.conv == seen[b].first.conv}
    whole = {s for s in segments if seen[s].first.conv == seen[s].last.conv}
    if not going_on:
        return before, {}, {}
    light = rows.select("segment", "conv", "row", "fault", "stands")
    through = _report(light, before, lambda segment, codes, parts: _through(codes[: parts[0][1]]))
    ends: dict[int, Costs] = {}
    for segment in sorted(going_on, reverse=True):
        following = going_on[segment]
        end = ends.get(following, END) if following in whole else END
        costs = [min(through[following][4 * a + b] + end[b] for b in range(4)) for a in range(4)]
        ends[segment] = tuple(c - min(costs) for c in costs)
    led_to = _report(light.where(F.col("segment").isin(list(ends))), before, lambda segment, codes, parts: [
        walk(codes[parts[-1][0] :], state, ends[segment])[1] for state in range(4)])
    starts: dict[int, int] = {}
    for segment in sorted(going_on):
        state = starts.get(segment, START) if segment in whole else START
        starts[going_on[segment]] = led_to[segment][state]
    return before, starts, ends


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit: the conversation, ``place`` (its order), ``edit`` (D, I, K or R), and the ``role`` and ``text`` that it leaves, null if deleted.

    Rows of the input also carry their ``turn``, ``old_role`` and first ``fault`` (blank, duplicate, truncated or null).
    """
    spark = turns.sparkSession
    ship_library(spark)
    initial = F.left("role", F.lit(1))
    rows = mark_faults(turns, key, turn, role, text).select(
        "conv", "turn", "role", "text", F.coalesce("fault", F.lit(-1)).cast("long").alias("fault"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0).cast("long").alias("stands"),
        F.xxhash64(F.isnull("conv"), "conv", F.isnull("turn"), "turn", "role", "text").alias("row"), F.monotonically_increasing_id().alias("copy"))
    # The last sorting column spreads even identical rows over several tasks. All later steps have to see the same borders.
    order = [F.asc_nulls_first(c) for c in ("conv", "turn", "role", "text", "copy")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumns(
        {"segment": F.spark_partition_id(), "copy": F.monotonically_increasing_id()}).checkpoint()
    before, starts, ends = _borders(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        segment, parts = table["segment"][0].as_py(), _conversations(table)
        codes, fault = _codes(table, before.get(segment))
        table = table.set_column(table.column_names.index("fault"), "fault", pa.array(FAULTS).take(pa.array(fault, mask=fault < 0)))
        place, edits = segment << 40, []
        for first, last in parts:
            goes_on = last == len(table) and segment in ends
            found, state = walk(codes[first:last], starts.get(segment, START) if first == 0 else START, ends[segment] if goes_on else END)
            edits += [(i, i if letter != "I" else None, letter, new) for i, here in enumerate(found, first) for letter, new in here]
            if not goes_on:
                edits += [(last - 1, None, "I", new) for _, new in last_edits(state)]
            if len(edits) >= EDITS_AT_ONCE or last == len(table):
                yield _edit_rows(table, edits, place)
                place, edits = place + len(edits), []

    kinds = [rows.schema[c].dataType.simpleString() for c in ("conv", "turn")]
    schema = f"conv {kinds[0]}, place long, edit string, turn {kinds[1]}, old_role string, fault string, role string, text string"
    return rows.drop("copy").mapInArrow(run, schema).withColumnRenamed("conv", key)


def _edit_rows(rows: pa.Table, edits: list[tuple[int, int | None, str, str | None]], place: int) -> pa.RecordBatch:
    """Rows of the result, from edits: a row of the same conversation, the row edited, the letter and the role given."""
    near, source, letters, given = (pa.array(column, kind) for column, kind in zip(zip(*edits), (pa.int64(), pa.int64(), pa.string(), pa.string())))
    old = rows.select(["turn", "role", "fault", "text"]).take(source).combine_chunks()
    turn, role, fault, text = (old[c].combine_chunks() for c in old.column_names)
    deleted, none = pc.equal(letters, "D"), pa.scalar(None, pa.string())
    columns = {
        "conv": rows["conv"].take(near).combine_chunks(), "place": pa.array(np.arange(place, place + len(edits))), "edit": letters, "turn": turn, "old_role": role,
        "fault": fault, "role": pc.if_else(deleted, none, pc.coalesce(given, role)), "text": pc.if_else(deleted, none, pc.coalesce(text, pa.scalar("")))}
    return pa.RecordBatch.from_pydict(columns)
