"""Conversation repair against a plain search that keeps every string of edits. All turns are made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from corpuslog.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, kind string, digest string"
SOUND = re.compile("(s?(ua)+)?")


def plain_repair(rows):
    """(cost, edits, repaired turns) over all prefixes of sound role sequences."""
    seen, kinds = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        kinds.append(fault)

    def options(done):
        """What may come next, by its letter: s, u or a."""
        return {"": "su", "s": "u", "u": "a", "a": "u"}[done[-1:]]

    # By the roles so far, of which only the last matters from here on.
    best = {"": (0, "", ())}

    def offer(table, key, option):
        key = key[-1:]
        if key not in table or option < table[key]:
            table[key] = option

    def with_inserts(table):
        for _ in range(2):
            for key, (cost, edits, turns) in list(table.items()):
                for c in options(key):
                    if c != "s":
                        offer(table, c, (cost + 5, edits + "I", (*turns, ({"u": "user", "a": "assistant"}[c], ""))))
        return table

    for (_, role, text), fault in zip(rows, kinds):
        after = {}
        for key, (cost, edits, turns) in with_inserts(best).items():
            offer(after, key, (cost + 2, edits + "D", turns))
            if fault in ("blank", "duplicate"):
                continue
            stay = 5 if fault else 0
            for c in options(key):
                if role[:1] == c:
                    offer(after, c, (cost + stay, edits + "K", (*turns, (role, text))))
                if c != "s":
                    offer(after, c, (cost + 1 + stay, edits + "R", (*turns, ({"u": "user", "a": "assistant"}[c], text))))
        best = after
    cost, edits, turns = min(v for k, v in with_inserts(best).items() if k in ("", "a"))
    assert SOUND.fullmatch("".join(r[0] for r, _ in turns))
    return cost, edits, turns, kinds


def plain_report(rows):
    convs = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        convs[conv_id].append((turn, role or "", text or ""))
    out = []
    for conv_id, turns in convs.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        cost, edits, repaired, kinds = plain_repair(turns)
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        text = "\n".join(f"{r}:{t}" for r, t in repaired)
        out.append((conv_id, gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, edits, sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(rng, conv_id, length):
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "Why? ", " \t", "", None, "Ok.\n", "é.", "same."]
    return [(conv_id, rng.choice([None, i, i + 3, i]), roles[min(5, int(rng.expovariate(0.9)))], rng.choice([*texts, f"Number {i}.", f"number {i}"]), "x", "x", "x")
            for i in range(length)]


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(12)
    rows = [t for c in range(400) for t in made_up_turns(rng, c or None, rng.randint(1, 12))]
    # One conversation is far longer than a task's share, and so spans several.
    rows += made_up_turns(rng, 1000, 3000)
    found = turn_repair.report_repairs(turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(6)))
    assert sorted(map(tuple, found.collect()), key=str) == plain_report(rows)


@pytest.mark.parametrize("cuts", [[0, 1, 2, 30], [0, 7, 8, 9, 30], [0, 30]])
def test_stretches_of_a_conversation_meet(cuts):
    for seed in range(40):
        rng = random.Random(seed)
        kinds = bytes(rng.randrange(turn_repair.CLOSE) for _ in range(cuts[-1]))
        parts = [kinds[a:b] for a, b in zip(cuts, cuts[1:])]
        ends = [r for k, p in enumerate(parts) for b in turn_repair._report_ends(
            [turn_repair.pa.RecordBatch.from_pylist([{"range": k, "conv_id": 5, "turn": k * 100 + i, "digest": b"", "kind": kind} for i, kind in enumerate(p)])]) for r in b.to_pylist()]
        spans = turn_repair._spans(ends)
        whole = turn_repair._solve(kinds + bytes([turn_repair.CLOSE]), turn_repair.START, turn_repair.DONE)
        joined = []
        for k, p in enumerate(parts):
            enter, leave, last = spans.get((k, 5), (turn_repair.START, turn_repair.DONE, True))
            joined += turn_repair._solve(p + bytes([turn_repair.CLOSE] * last), enter, leave)
        assert joined == whole


def test_no_turns(spark):
    repaired = turn_repair.repair_turns(spark.createDataFrame([], SCHEMA))
    assert repaired.collect() == [] == turn_repair.report_repairs(repaired).collect()
