"""Repair of logged conversations: the cheapest edits that leave turns a chat model can be trained on.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn. The cheapest edits come from a dynamic program over the turns
and four states. It runs backwards, but the edits are read forwards: cost vectors
are kept only at every ``sqrt(n)``-th turn, and each block between two of them is
computed again when the walk reaches it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: State after each initial of a kept or inserted turn, for the states: nothing yet, after a system turn, after a
#: user turn, after an assistant turn. A conversation may end in nothing or after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: The role that a changed or inserted turn gets in each state.
WANTED = ("user", "user", "assistant", "user")
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NEVER = 1 << 60

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
INITIALS = "?sua"


@cache
def edits(code: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state, what may happen to a turn: (edit, cost, next state), in the order of the edits' letters."""
    fault, initial = code >> 2, INITIALS[code & 3]
    found = []
    for state in range(4):
        options = [("D", DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            cost = CUT_OFF if fault == TRUNCATED else 0
            if initial in NEXT[state]:
                options.append(("K", cost, NEXT[state][initial]))
            options.append(("R", cost + REROLE, NEXT[state][WANTED[state][0]]))
        found.append(tuple(options))
    return tuple(found)


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Allow inserted turns ahead of a place, given the costs from there on without them."""
    costs = list(costs)
    for _ in range(3):
        for state in range(4):
            costs[state] = min(costs[state], INSERT + costs[NEXT[state][WANTED[state][0]]])
    return tuple(costs)


@cache
def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a turn on, for each state ahead of it, given the costs ``after`` it."""
    return with_inserts([min(cost + after[to] for _, cost, to in options) for options in edits(code)])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and the ASCII-least edits that reach it, for turns given as 4 * fault + initial.

    Edits are K (keep), R (change the role), D (delete) and I (insert).
    """
    n = len(codes)
    block = isqrt(n) + 1
    end = with_inserts([0 if state in ENDS else NEVER for state in range(4)])
    kept, costs = {n: end}, end
    for at in range(n - 1, -1, -1):
        # Costs of a long conversation grow without end, but their differences do not: only those are remembered.
        least = min(costs)
        costs = tuple(least + c for c in before(codes[at], tuple(c - least for c in costs)))
        if at % block == 0:
            kept[at] = costs
    state, done = 0, []
    for start in range(0, n + 1, block):
        stop = min(start + block, n)
        inside = [kept[stop]]
        for at in range(stop - 1, start, -1):
            least = min(inside[-1])
            inside.append(tuple(least + c for c in before(codes[at], tuple(c - least for c in inside[-1]))))
        inside.append(kept[start])
        inside.reverse()
        for at in range(start, stop + (stop == n)):
            here = inside[at - start]
            while True:
                options = [("I", INSERT + here[NEXT[state][WANTED[state][0]]], NEXT[state][WANTED[state][0]])]
                if at < n:
                    options += [(edit, cost + inside[at - start + 1][to], to) for edit, cost, to in edits(codes[at])[state]]
                elif state in ENDS:
                    break
                edit, _, state = min(o for o in options if o[1] == here[state])
                done.append(edit)
                if edit != "I":
                    break
        if stop == n:
            break
    return kept[0][0], "".join(done)


def marked_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, turn, role, text, code) of every row; ``code`` holds its fault, but for copies within one turn."""
    rows = turns.select(turns[conversation].alias("conv"), turns[turn].cast("long").alias("turn"),
                        F.coalesce(turns[role], F.lit(" ")).alias("role"), F.coalesce(turns[text], F.lit(" ")).alias("text"))
    keyed = rows.withColumn("said", F.md5(F.concat_ws("\x00", "role", "text")))
    first = keyed.groupBy(F.col("conv").alias("of"), F.col("said").alias("same")).agg(F.min(F.coalesce("turn", F.lit(-1 << 63))).alias("first"))
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.col("turn") > F.col("first"), DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0))
    # Every conversation has fewer first sayings than turns; copies of one saying never meet in one task.
    return (keyed.join(first, F.col("conv").eqNullSafe(F.col("of")) & (F.col("said") == F.col("same")))
            .select("conv", "turn", "role", "text",
                    (4 * fault + F.when(F.col("role") == "", 0)
                     .otherwise(F.position(F.left("role", F.lit(1)), F.lit(INITIALS[1:])))).alias("code")))


def in_sequence(rows: DataFrame, *first: str) -> DataFrame:
    """Bring each conversation's rows together, by turn, NULL first; rows of one turn by role and text."""
    return rows.repartition("conv").sortWithinPartitions("conv", *first, "turn", "role", "text")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows, one at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1_000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1_000).columns))


def report(marked: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Texts stream by. What stays in memory is one byte for each turn of one
    conversation, as much as its ``audit`` takes.
    """
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = ", ".join([f"conv {dict(marked.dtypes)['conv']}", *(f"{c} long" for c in names[1:-1]), "audit string"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, codes, last, done = None, bytearray(), None, []
        turns, lowest, faults, illegal = 0, None, [0] * 4, 0

        def finish():
            cost, audit = cheapest_edits(bytes(codes))
            gaps = last[1] - lowest + 1 - turns if turns else 0
            done.append((last[0], gaps, *faults[1:], illegal, cost, audit))

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], kind),
                                                *(pa.array([r[k] for r in done], pa.int64()) for k in range(1, 7)),
                                                pa.array([r[7] for r in done], pa.string())], names)
            done.clear()
            return batch

        for batch in batches:
            kind = batch.schema.field("conv").type
            for *row, code in rows_of([batch]):
                if last is None or row[0] != last[0]:
                    if last is not None:
                        finish()
                    codes, turns, lowest, faults, illegal, last = bytearray(), 0, None, [0] * 4, 0, None
                elif row == last and code >> 2 != BLANK:
                    code = 4 * DUPLICATE + code % 4
                if row[1] is not None and (last is None or last[1] != row[1]):
                    turns += 1
                    lowest = row[1] if lowest is None else lowest
                if last is not None:
                    illegal += last[2][:1] + row[2][:1] not in ("su", "ua", "au")
                faults[code >> 2] += 1
                codes.append(code)
                last = row
            if done:
                yield flush()
        if last is not None:
            finish()
            yield flush()

    return in_sequence(marked).mapInArrow(judge, schema)


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, its turns as repaired) from rows in sequence, each conversation's edits ahead of its turns."""
    rows = rows_of(batches)
    row = next(rows, None)

    def turns(audit: str) -> Iterator[tuple[str, str]]:
        nonlocal row
        state = 0
        for edit in audit:
            if edit != "I":
                row = next(rows, None)
            if edit == "D":
                continue
            role = row[3] if edit == "K" else WANTED[state]
            yield role, "" if edit == "I" else row[4]
            state = NEXT[state][role[0]]

    while row is not None:
        yield row[0], turns(row[5])
        row = next(rows, None)


def edited(marked: DataFrame, reports: DataFrame) -> DataFrame:
    """Every conversation's edits, followed by its turns, in sequence."""
    none = F.lit(None)
    heads = reports.select("conv", F.lit(0).alias("part"), none.cast("long").alias("turn"), none.cast("string").alias("role"),
                           none.cast("string").alias("text"), "audit")
    turns = marked.select("conv", F.lit(1).alias("part"), "turn", "role", "text", none.cast("string").alias("audit"))
    return in_sequence(heads.union(turns), "part").select("conv", "part", "turn", "role", "text", "audit")


def digests(marked: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv, repaired_sha256): SHA-256 of each repaired conversation, a line ``role:text`` for each turn."""
    rows = edited(marked, reports)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = [], []
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field("conv").type
        make = lambda: pa.RecordBatch.from_arrays([pa.array(found[0], kind), pa.array(found[1], pa.string())],
                                                  ["conv", "repaired_sha256"])
        for conv, turns in repaired(b for part in ([first], batches) for b in part):
            digest = hashlib.sha256()
            for k, (role, text) in enumerate(turns):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            found[0].append(conv)
            found[1].append(digest.hexdigest())
            if len(found[0]) == 10_000:
                yield make()
                found = [], []
        yield make()

    return rows.mapInArrow(hashed, f"conv {dict(marked.dtypes)['conv']}, repaired_sha256 string")


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The repaired conversations themselves: (conv_id, turn, role, text), turns numbered from 0 without gaps."""
    marked = marked_turns(turns, conversation, turn, role, text)
    rows = edited(marked, report(marked))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv").type), ("turn", pa.int64()), ("role", pa.string()),
                            ("text", pa.string())])
        held, size = [], 0
        for conv, said in repaired(b for part in ([first], batches) for b in part):
            for k, (role, text) in enumerate(said):
                held.append((conv, k, role, text))
                size += len(text)
                if size > 8_000_000 or len(held) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return rows.mapInArrow(write, f"conv_id {dict(marked.dtypes)['conv']}, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                  turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with it, the cheapest repair and a digest of the result.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256). ``gaps`` are missing turn numbers. Each row counts for its
    first fault: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no sentence end). ``illegal`` counts neighbours whose roles
    don't follow each other. Deleting a turn costs 2, changing its role 1,
    inserting an empty one 5, leaving a truncated one 5; blank and duplicate
    ones must go. ``audit`` names the edits in order: D, I, K (keep), R (role).

    Rows of one turn are taken by role and text. A NULL role or text is one
    blank; a turn whose role is none of system, user and assistant can't stay as
    it is. ``conversations`` (conv_id) names all that must have a row, such as
    those whose turns are all lost: zeros and an empty repair.
    """
    marked = marked_turns(turns, conversation, turn, role, text)
    reports = report(marked)
    hashes = digests(marked, reports).withColumnRenamed("conv", "of")
    found = reports.join(hashes, F.col("conv").eqNullSafe(F.col("of"))).drop("of")
    if conversations is not None:
        every = conversations.select(F.col(conversation).alias("of")).distinct()
        found = every.join(found, F.col("conv").eqNullSafe(F.col("of")), "left").drop("conv").withColumnRenamed("of", "conv")
    return found.select(F.col("conv").alias("conv_id"),
                        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found.columns if c in
                          ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
