"""Conversations repaired with the fewest edits.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turn at all.  Turns may be kept, given another role,
deleted or inserted.  The cheapest edits are found by iterative deepening A*:
a depth-first search tries edits in the order of their letters and gives up
where the cost so far, and the least that remains, pass a bound, which rises
until a path is accepted.  A table keeps the least cost proven for each state
that failed, so that no later search repeats it.  The first path found is the
cheapest, and of equally cheap ones the first in ASCII order.

Turns are sorted in ranges and searched in short segments, so a conversation
may be of any length.  Where it has several segments, the costs of passing each
of them are chained from the end first; then every segment knows what
it costs to go on from each state it may end in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import slices, stored

ROLES = ["system", "user", "assistant"]
#: What precedes the next turn: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
OTHER = 3
#: Roles that may follow each state, by the state that they lead to.
FOLLOWS = [{0: SYSTEM, 1: USER}, {1: USER}, {2: ASSISTANT}, {1: USER}]
RETITLE, DELETE, INSERT, TRUNCATED_KEPT = 1, 2, 5, 5
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Inserts that complete a conversation from each state.
COMPLETED = ["", "II", "I", ""]
NEVER = 1 << 40
#: Cost of completing it.
ENDING = [INSERT * len(c) for c in COMPLETED]
#: Turns searched at once, and characters after which a segment takes no more.
SEGMENT, SEGMENT_CHARS = 64, 1 << 20
#: Segments held as Python objects at a time.
ROWS = 256
WHITE = " \t\n\x0b\x0c\r"

SEGMENTS = "conv_id long, segment long, codes binary, turns array<struct<at:int,role:string,text:string>>"
SEGMENT_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("segment", pa.int64()), ("codes", pa.binary()),
    ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string()), ("text", pa.string())])))])


def cheapest_edits(codes: bytes, state: int, onward: list[int]) -> tuple[str, int, int]:
    """First of the cheapest edits of a segment, the state after it, and the cost including that of going on.

    Each code is a turn's role and four times its fault.  ``onward`` is the cost
    of going on from each state that the segment may end in.
    """
    n = len(codes)
    least = [min(onward)] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if codes[i] >> 2 else 0)
    proven: dict[tuple[int, int], int] = {}

    def bound(i: int, q: int) -> int:
        return onward[q] if i == n else proven.get((i, q), least[i])

    def search(i: int, q: int, left: int) -> tuple[str, int] | None:
        if bound(i, q) > left:
            return None
        if i == n:
            return "", q
        role, fault = codes[i] & 3, codes[i] >> 2
        given = [after for kind, after in FOLLOWS[q].items() if kind]
        edits = [("D", DELETE, i + 1, q), *(("I", INSERT, i, after) for after in given)]
        if fault < DUPLICATE:
            extra = TRUNCATED_KEPT if fault else 0
            if role in FOLLOWS[q]:
                edits.append(("K", extra, i + 1, FOLLOWS[q][role]))
            edits += [("R", RETITLE + extra, i + 1, after) for after in given]
        for letter, cost, then, after in edits:
            found = search(then, after, left - cost)
            if found:
                return letter + found[0], found[1]
        proven[i, q] = min(cost + bound(then, after) for _, cost, then, after in edits)
        return None

    while True:
        limit = bound(0, state)
        found = search(0, state, limit)
        if found:
            return *found, limit


def _passing_costs(codes: bytes) -> list[int]:
    """Cost of a whole segment from each state to each state, by rows."""
    costs = []
    opens = any(c & 3 == 0 and c >> 2 < DUPLICATE for c in codes)
    for q in range(4):
        for then in range(4):
            if q == then and then in (START, SYSTEM):
                costs.append(DELETE * len(codes))
            elif then in (USER, ASSISTANT) or (q == START and then == SYSTEM and opens):
                costs.append(cheapest_edits(codes, q, [0 if x == then else NEVER for x in range(4)])[2])
            else:
                costs.append(NEVER)
    return costs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of sorted turns; copies of a turn after its first are only codes."""
    number, last, size = TaskContext.get().partitionId() << 32, None, 0

    def packed(part: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(part, SEGMENT_SCHEMA)

    for batch in slices(batches, "text"):
        done = []
        for row in batch.to_pylist():
            left, code = row["n"], row["first"]
            while left:
                if not last or last["conv_id"] != row["conv_id"] or len(last["codes"]) >= SEGMENT or size > SEGMENT_CHARS:
                    if last:
                        done.append(last)
                    last, size = {"conv_id": row["conv_id"], "segment": number, "codes": b"", "turns": []}, 0
                    number += 1
                if left == row["n"]:
                    last["turns"].append({"at": len(last["codes"]), "role": row["role"], "text": row["text"]})
                    last["codes"] += bytes([code])
                    size, left = size + len(row["text"]), left - 1
                more = min(left, SEGMENT - len(last["codes"]))
                last["codes"] += bytes([row["later"]]) * more
                left -= more
        if done:
            yield packed(done)
    if last:
        yield packed([last])


def _segments(turns: DataFrame) -> DataFrame:
    """Turns in order, in segments, each with its role and first fault as a code."""
    white = F.lit(WHITE)
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Copies of a turn become one row before they meet in one task.
    kinds = stored(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n")).withColumn("same", F.md5("text")), "turns")
    seen = kinds.groupBy("conv_id", "role", "same").agg(F.min(F.struct("turn")).alias("first")).select(
        F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("same").alias("s"), F.col("first.turn").alias("t"), F.lit(True).alias("new"))
    known = kinds.join(seen, F.expr("conv_id = c AND role = r AND same = s AND turn <=> t"), "left")
    trimmed = F.rtrim("text", white)
    role = F.coalesce(F.array_position(F.array(*[F.lit(r[0]) for r in ROLES]), F.substring("role", 1, 1)), F.lit(0))
    role = F.when(role > 0, role - 1).otherwise(OTHER)
    blank, ended = trimmed == "", F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    first = F.when(blank, BLANK).when(F.col("new").isNull(), DUPLICATE).when(~ended, TRUNCATED).otherwise(FINE)
    coded = known.select("conv_id", "turn", "role", "text", "n", (role + 4 * first).cast("int").alias("first"),
                         (role + 4 * F.when(blank, BLANK).otherwise(DUPLICATE)).cast("int").alias("later"))
    order = ["conv_id", "turn", "role", "text"]
    return stored(coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut, SEGMENTS), "segments")


def _each(change: Callable[[dict], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                yield pa.RecordBatch.from_pylist([change(row) for row in batch.slice(start, ROWS).to_pylist()])

    return rows


def _chained(step: Callable[[dict, object], tuple[dict, object]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Changes sorted rows one by one, handing on a value from each to the next of the same conversation."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, handed = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                new, handed = step(row, handed if row["conv_id"] == conv else None)
                conv = row["conv_id"]
                found.append(new)
            if found:
                yield pa.RecordBatch.from_pylist(found)

    return rows


def _onward(row: dict, after: list[int] | None) -> tuple[dict, list[int]]:
    onward, costs = after or ENDING, row["costs"]
    before = [min(costs[4 * q + then] + onward[then] for then in range(4)) for q in range(4)]
    return {"conv_id": row["conv_id"], "segment": row["segment"], "onward": onward, "final": after is None}, before


def _ends(row: dict) -> dict:
    ends = [cheapest_edits(row["codes"], q, row["onward"])[1] for q in range(4)]
    return {"conv_id": row["conv_id"], "segment": row["segment"], "onward": row["onward"], "final": row["final"], "ends": ends}


def _states(row: dict, state: int | None) -> tuple[dict, int]:
    state = state or START
    return {"conv_id": row["conv_id"], "segment": row["segment"], "onward": row["onward"], "final": row["final"], "state": state}, row["ends"][state]


def _plans(segments: DataFrame) -> DataFrame:
    """State before each segment of a conversation that has several, and the cost of going on after it."""
    several = stored(segments.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id"), "long-conversations")
    codes = segments.select("conv_id", "segment", "codes").join(several, "conv_id")
    key = "conv_id long, segment long"
    priced = stored(codes.mapInArrow(_each(lambda r: {"conv_id": r["conv_id"], "segment": r["segment"], "costs": _passing_costs(r["codes"])}),
                                     f"{key}, costs array<long>"), "segment-costs")
    onward = stored(priced.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("segment")).mapInArrow(
        _chained(_onward), f"{key}, onward array<long>, final boolean"), "segments-onward")
    ends = stored(codes.join(onward, ["conv_id", "segment"]).mapInArrow(
        _each(_ends), f"{key}, onward array<long>, final boolean, ends array<long>"), "segment-ends")
    return stored(ends.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        _chained(_states), f"{key}, onward array<long>, final boolean, state long"), "segment-plans")


def _repair(row: dict) -> dict:
    onward, codes = row["onward"] or ENDING, row["codes"]
    edits, end, cost = cheapest_edits(codes, row["state"] or START, onward)
    cost -= onward[end]
    if row["final"] is not False:
        edits, cost = edits + COMPLETED[end], cost + ENDING[end]
    turns, kept, at, state = {t["at"]: t for t in row["turns"]}, [], 0, row["state"] or START
    for edit in edits:
        if edit == "K":
            state = FOLLOWS[state][codes[at] & 3]
            kept.append({"role": turns[at]["role"], "text": turns[at]["text"]})
        elif edit in "IR":
            state = ASSISTANT if state == USER else USER
            kept.append({"role": ROLES[state - 1], "text": turns[at]["text"] if edit == "R" else ""})
        at += edit != "I"
    return {"conv_id": row["conv_id"], "segment": row["segment"], "codes": codes, "edits": edits, "cost": cost, "kept": kept}


def repair_segments(turns: DataFrame) -> DataFrame:
    """Repaired turns of each conversation, in segments in their order.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts
    as one space.  Turns are ordered by number, nulls first, then by role and
    text.  Blank turns and those whose role and text came before are deleted;
    repeated rows are such copies.  Returns ``conv_id, segment, codes, edits,
    cost`` and ``kept``, the repaired turns with ``role`` and ``text``.
    """
    segments = _segments(turns)
    plans = _plans(segments)
    return stored(segments.join(plans, ["conv_id", "segment"], "left").mapInArrow(
        _each(_repair), "conv_id long, segment long, codes binary, edits string, cost long, kept array<struct<role:string,text:string>>"), "repaired-segments")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per turn of the repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""
    segments = repair_segments(turns)
    sizes = segments.select("conv_id", "segment", F.size("kept").cast("long").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return segments.join(starts, ["conv_id", "segment"]).select("conv_id", "start", F.posexplode("kept").alias("at", "turn")).select(
        "conv_id", (F.col("start") + F.col("at")).alias("turn"), "turn.role", "turn.text")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals, edits and digest of each conversation, from its segments in order.

    A digest depends on all of a conversation's text in order, so that goes
    through one task, segment by segment.
    """
    legal = {(0, 1), (1, 2), (2, 1)}
    conv = None

    def report() -> dict:
        return {"conv_id": conv, "blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED], "illegal": illegal,
                "cost": cost, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if conv != row["conv_id"]:
                if conv is not None:
                    done.append(report())
                conv, faults, illegal, cost, edits, digest, role, lead = row["conv_id"], [0] * 4, 0, 0, [], hashlib.sha256(), None, ""
            for code in row["codes"]:
                faults[code >> 2] += 1
                illegal += role is not None and (role, code & 3) not in legal
                role = code & 3
            cost += row["cost"]
            edits.append(row["edits"])
            for turn in row["kept"]:
                digest.update(f"{lead}{turn['role']}:{turn['text']}".encode())
                lead = "\n"
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if conv is not None:
        yield pa.RecordBatch.from_pylist([report()])


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation.

    Returns ``conv_id``; ``gaps``, how many turn numbers are missing between the
    first and the last; how many turns are ``blank``, ``duplicate`` or
    ``truncated`` (each by its first fault) and how many pairs of neighbours are
    ``illegal``; the ``cost`` of the repair and its ``audit``, the initials of the
    edits; and ``repaired_sha256``, of the repaired ``role:text`` lines.  Nulls and
    order are as in :func:`repair_segments`; an empty table gives no rows.
    """
    reports = repair_segments(turns).repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        _reports, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    numbers = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return reports.join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
