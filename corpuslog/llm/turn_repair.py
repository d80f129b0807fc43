"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty or has turns of a user and an assistant in
alternation, begun by the user, ended by the assistant, and perhaps a system
turn ahead. Turns are kept, given another role or deleted, and missing ones
inserted, at the least total cost.

Where a conversation stands is one of four states, so the cost of repairing a
stretch of turns is a small table from state to state. Hirschberg's method
finds the edits in linear space: costs from the front and costs from the back
meet in the middle, the best crossing is fixed, and both halves are solved in
the same way. A conversation that spans many tasks is treated likewise: each
task reports the table of its stretch, the crossings between the stretches are
fixed first, and then every task solves its own.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
SPACES = " \t\n\x0b\f\r"
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, DONE = 0, 3
_KEEP = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: The state after the one user or assistant turn that may come next.
_NEXT = [2, 2, 3, 2]

#: What can be done with a turn from each state: (new state, cost, order among these by the letters of the edits).
Step = Sequence[Sequence[tuple[int, int, int]]]


def _edits(initial: str, gone: bool, cut: bool) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn, the cheapest edits to each state after it, the least letters first."""
    table: list[dict[int, tuple[int, str]]] = []
    for state in range(4):
        found: dict[int, tuple[int, str]] = {}
        for inserted in range(3):
            options = [(state, DELETE, "D")]
            if not gone:
                options.append((_NEXT[state], REROLE + TRUNCATED * cut, "R"))
                if initial in _KEEP[state]:
                    options.append((_KEEP[state][initial], TRUNCATED * cut, "K"))
            for to, cost, letter in options:
                option = (cost + INSERT * inserted, "I" * inserted + letter)
                found[to] = min(found.get(to, option), option)
            state = _NEXT[state]
        table.append(found)
    return table


#: Kinds of turns: one that must go, then each initial without and with its end missing, then the end of a conversation.
_KINDS = [_edits("", True, False), *(_edits(i, False, cut) for i in ("s", "u", "a", "") for cut in (False, True)),
          [{DONE: (0, "")}, {DONE: (2 * INSERT, "II")}, {DONE: (INSERT, "I")}, {DONE: (0, "")}]]
CLOSE = len(_KINDS) - 1


def _step(table: Sequence[dict[int, tuple[int, str]]]) -> Step:
    return [[(to, cost, order) for order, (to, (cost, _)) in enumerate(sorted(found.items(), key=lambda x: x[1][1]))] for found in table]


_STEPS = [_step(t) for t in _KINDS]


def _forward(steps: Iterator[Step] | Sequence[Step], state: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state from ``state``, and the order of the cheapest edits' letters.

    Edits of a stretch end with its last turn, so none are the beginning of
    others, and the first difference decides whatever follows.
    """
    reached = {state: (0, 0)}
    for step in steps:
        best: dict[int, tuple[int, int, int]] = {}
        for a, (cost, order) in reached.items():
            for b, more, within in step[a]:
                option = (cost + more, order, within)
                if b not in best or option < best[b]:
                    best[b] = option
        ranked = sorted(best, key=lambda b: best[b][1:])
        reached = {b: (best[b][0], order) for order, b in enumerate(ranked)}
    return reached


def _backward(steps: Sequence[Step], state: int) -> dict[int, int]:
    """Cost of reaching ``state`` from each state."""
    costs = {state: 0}
    for step in reversed(steps):
        costs = {a: min(options) for a in range(4) if (options := [more + costs[b] for b, more, _ in step[a] if b in costs])}
    return costs


def crossings(steps: Sequence[Step], enter: int, leave: int) -> list[int]:
    """The states before, between and after the steps on the cheapest way, the one with the least letters among equals."""
    states = [enter] * len(steps) + [leave]
    open_ = [(0, len(steps))]
    while open_:
        first, last = open_.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        ahead, behind = _forward(steps[first:middle], states[first]), _backward(steps[middle:last], states[last])
        states[middle] = min((ahead[s][0] + behind[s], ahead[s][1], s) for s in ahead if s in behind)[2]
        open_ += [(first, middle), (middle, last)]
    return states


def _solve(kinds: bytes, enter: int, leave: int) -> list[str]:
    states = crossings([_STEPS[k] for k in kinds], enter, leave)
    return [_KINDS[k][a][b][1] for k, a, b in zip(kinds, states, states[1:])]


_solve_short = lru_cache(maxsize=100_000)(_solve)


def _stretches(batches) -> Iterator[tuple[int, dict, bytearray]]:
    """The range, first turn and kinds of turns of each conversation, or of the part that lies in this range."""
    held = before = None
    for batch in batches:
        for turn in batch.to_pylist():
            if held is None or turn["conv_id"] != held[1]["conv_id"]:
                if held:
                    yield held
                held, before = (turn["range"], turn, bytearray()), None
            place = (turn["turn"], turn["digest"])
            held[2].append(0 if place == before else turn["kind"])
            before = place
    if held:
        yield held


def _report_ends(batches) -> Iterator[pa.RecordBatch]:
    """The table of the first and of the last conversation of a range, which may go on in others."""
    last, count, out = None, 0, []

    def table(part, first, kinds):
        reached = (_forward((_STEPS[k] for k in kinds), a) for a in range(4))
        return part, first["conv_id"], json.dumps([[(b, *r) for b, r in found.items()] for found in reached])

    for stretch in _stretches(batches):
        if count == 0:
            out.append(table(*stretch))
        last, count = stretch, count + 1
    if count > 1:
        out.append(table(*last))
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else ([], [], []), (pa.int32(), pa.int64(), pa.string()))],
                                     ["range", "conv_id", "step"])


def _spans(ends: Sequence) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """For conversations in several ranges: the states in which each part begins and ends, and whether it is the last."""
    spans = {}
    for conv_id, parts in groupby(sorted(ends, key=lambda r: (r["conv_id"] is not None, r["conv_id"] or 0, r["range"])), key=lambda r: r["conv_id"]):
        parts = list(parts)
        states = crossings([*(json.loads(p["step"]) for p in parts), _STEPS[CLOSE]], START, DONE)
        for k, part in enumerate(parts[:len(parts) if len(parts) > 1 else 0]):
            last = k == len(parts) - 1
            spans[part["range"], conv_id] = (states[k], DONE if last else states[k + 1], last)
    return spans


def _plan(spans, schema: pa.Schema, batches) -> Iterator[pa.RecordBatch]:
    out = []
    for part, first, kinds in _stretches(batches):
        enter, leave, last = spans.get((part, first["conv_id"]), (START, DONE, True))
        whole = bytes(kinds) + bytes([CLOSE] * last)
        edits = (_solve_short if len(whole) <= 16 else _solve)(whole, enter, leave)
        out.append({c: first.get(c) for c in schema.names} | {"edits": edits, "kinds": whole})
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema)


_ROLES = {2: "user", 3: "assistant"}
_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("old_role", pa.string()),
                    ("role", pa.string()), ("text", pa.string())])


def _apply(batches) -> Iterator[pa.RecordBatch]:
    """Merges the planned edits, which come ahead of the turns they are for, with the turns."""
    conv_id, state, edits, out, size = None, START, deque(), [], 0

    def insert(letters):
        nonlocal state
        for _ in letters:
            state = _NEXT[state]
            out.append((conv_id, None, "I", None, None, _ROLES[state], ""))

    def packed():
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(_TURNS), _TURNS.types)], _TURNS.names)

    for batch in batches:
        for row in batch.to_pylist():
            if row["edits"] is not None:
                if row["conv_id"] != conv_id or not size:
                    if edits:
                        insert(edits.popleft()[0])
                    conv_id, state = row["conv_id"], START
                edits.extend(zip(row["edits"], row["kinds"]))
                size += 1
                continue
            letters, kind = edits.popleft()
            insert(letters[:-1])
            role = None
            if letters[-1] == "K":
                role, state = row["role"], _KEEP[state][row["role"][0]]
            elif letters[-1] == "R":
                state = _NEXT[state]
                role = _ROLES[state]
            fault = ("blank" if row["blank"] else "duplicate") if kind == 0 else None if kind % 2 else "truncated"
            out.append((conv_id, row["turn"], letters[-1], fault, row["role"], role, row["text"]))
            if len(out) >= 2000:
                yield packed()
                out.clear()
    if edits:
        insert(edits.popleft()[0])
    yield packed()


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its edit, and the turns that were missing.

    Turns stand by their number, nulls first, then by role and text. The first
    fault of a turn counts: ``blank`` (white space only), ``duplicate`` (role
    and text of an earlier one) or ``truncated`` (no ``.``, ``!`` or ``?`` at
    its end). Keeping (K) costs nothing, another role (R) 1, deleting (D), which
    blank and duplicate turns must be, 2, inserting an empty turn (I) 5, and a
    truncated turn that stays 5. Of the cheapest repairs, the one whose letters
    come first in ASCII order is taken. Roles are told by their first letter.

    Returns conv_id, turn, edit, fault, old_role, role (null if deleted) and
    text. The turns of a conversation follow each other in one partition. Null
    roles and texts count as empty, and rows with a null conv_id are one
    conversation. Other columns are ignored; an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.rtrim(text, F.lit(SPACES))

    def keyed(*more: Column) -> DataFrame:
        return turns.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(60)).alias("head"),
            F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"), (said == "").alias("blank"), *more)

    initial = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for x in ("s", 1, "u", 3, "a", 5))), F.left(role, F.lit(1))), F.lit(7))
    whole = F.right(said, F.lit(1)).isin(".", "!", "?")
    light = keyed((initial + F.when(whole, 0).otherwise(1)).alias("kind"), F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("number"))
    repeated = (light.where("NOT blank").groupBy("conv_id", "digest").agg(F.min("number").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").select(F.col("conv_id").alias("its_conv"), F.col("digest").alias("its_digest"), "first"))
    same = F.col("conv_id").eqNullSafe(F.col("its_conv")) & (F.col("digest") == F.col("its_digest"))
    order = ["conv_id", "turn", "role", "head", "digest"]
    placed = (light.join(repeated, same, "left")
              .withColumn("kind", F.when(F.col("blank") | (F.col("number") > F.col("first")), 0).otherwise(F.col("kind")).cast("int"))
              .select(*order, "kind").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()).checkpoint())
    # Two rows at most for each range.
    spans = _spans(placed.select("range", "conv_id", "turn", "digest", "kind").mapInArrow(_report_ends, "range int, conv_id long, step string").collect())
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("head", pa.string()), ("digest", pa.binary()),
                        ("edits", pa.list_(pa.string())), ("kinds", pa.binary())])
    plans = placed.mapInArrow(lambda b: _plan(spans, schema, b),
                              "conv_id long, turn long, role string, head string, digest binary, edits array<string>, kinds binary")
    merged = keyed(text.alias("text"), F.lit(True).alias("is_turn")).unionByName(plans.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    return merged.repartition("conv_id").sortWithinPartitions(*order, "is_turn").select("conv_id", "turn", "role", "blank", "text", "edits", "kinds").mapInArrow(
        _apply, "conv_id long, turn long, edit string, fault string, old_role string, role string, text string")


_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Report:
    """Running totals of one conversation."""

    def __init__(self, conv_id):
        self.row = dict.fromkeys(_REPORT.names, 0) | {"conv_id": conv_id}
        self.first = self.last = self.initial = None
        self.numbers, self.audit, self.digest, self.turns = 0, [], sha256(), 0

    def add(self, turn):
        row, edit, fault = self.row, turn["edit"], turn["fault"]
        self.audit.append(edit)
        row["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            initial = turn["old_role"][:1]
            row["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn["turn"] is not None and turn["turn"] != self.last:
                self.first = turn["turn"] if self.first is None else self.first
                self.last = turn["turn"]
                self.numbers += 1
        if fault:
            row[fault] += 1
            row["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
        if turn["role"] is not None:
            self.digest.update(f"{chr(10) * (self.turns > 0)}{turn['role']}:{turn['text']}".encode())
            self.turns += 1

    def done(self):
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.row | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _reports(batches) -> Iterator[pa.RecordBatch]:
    held, out = None, []
    for batch in batches:
        for turn in batch.to_pylist():
            if held is None or held.row["conv_id"] != turn["conv_id"]:
                out += [held.done()] if held else []
                held = _Report(turn["conv_id"])
            held.add(turn)
        yield pa.RecordBatch.from_pylist(out, _REPORT)
        out = []
    yield pa.RecordBatch.from_pylist([held.done()] if held else [], _REPORT)


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`, given its result as it is.

    gaps counts the numbers missing between a conversation's turns, blank,
    duplicate and truncated its faults, illegal the neighbours whose roles do
    not follow each other. cost and audit are those of the edits, and
    repaired_sha256 is the digest of the repaired turns as ``role:text`` lines.
    A transcript is read once, in order, and never held as a whole.
    """
    return repaired.mapInArrow(_reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                         "audit string, repaired_sha256 string")
