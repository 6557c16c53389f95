"""Conversation repair against a search over all repairs; the chat turns are made up for the test."""

import hashlib
import heapq
import itertools
import random

from wagewise.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """Least (cost, audit) over all edits, by Dijkstra over (cost, edits so far), and the repaired lines."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(queue, (cost + 5, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(rows):
            fault, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] and role[0] in follows[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if new[0] in follows[last]:
                        heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, judged = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        judged.append((fault, role, text))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, lines = cheapest(judged)
    return (gaps, *(sum(f == kind for f, *_ in judged) for kind in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def made_up(rng):
    texts = ["Yes.", "No!", "Why?", "well", "", " \t", None, "Ok. ", "a:b\nc.", "é…", "Yes.\n"]
    return [(rng.choice([None, *range(9)]), rng.choice(["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None, "User"]),
             rng.choice(texts)) for _ in range(rng.randint(1, 9))]


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(8)
    conversations = {k: made_up(rng) for k in range(400)}
    conversations[400] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(300)] + [(7, "user", "Again!")] * 3
    conversations[None] = [(0, "user", "Hi."), (1, "assistant", "x. " * 200_000)]
    rows = [(k, t, r, x, "extra") for k, said in conversations.items() for t, r, x in said]
    rng.shuffle(rows)
    damaged = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(k,) for k in [*conversations, 999]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in turns.repair_report(damaged, ids).collect()}
    lines = {}
    for r in turns.repaired_turns(damaged).collect():
        lines.setdefault(r.conv_id, {})[r.turn] = f"{r.role}:{r.text}"
    for conv, said in conversations.items():
        want, left = expected(said)
        assert found[conv] == want, (conv, said)
        assert tuple(lines.get(conv, {})[k] for k in range(len(left))) == left
    assert found[999] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) and len(found) == len(conversations) + 1


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turns.repair_report(none).count() == 0 and turns.repair_report(none, none).count() == 0
    assert turns.repaired_turns(none).count() == 0


def test_walk_through_checkpoints_equals_a_plain_table():
    """Every split into blocks gives the edits of short conversations, whatever their faults and roles."""
    for codes in itertools.product([1, 2, 3, 4, 10, 14], repeat=5):
        rows = [((None, "blank", "duplicate", "truncated")[c >> 2], "?sua"[c & 3], "") for c in codes]
        cost, audit, _ = cheapest(rows)
        assert turns.cheapest_edits(bytes(codes)) == (cost, audit)
