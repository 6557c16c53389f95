"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: a fixed part, its tokens and attention, which grows with their square."""
    return 256 + length + length * length / 16_384


def pack(lengths: Sequence[int], capacities: Sequence[int],
         cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins of several sizes: (bin of each item, its start there, size of each bin).

    Items come longest first. Each goes into the bin where it leaves the least
    room. If none has room, a bin opens in the size that costs least for each
    unit that it can still be filled with. At the end every bin shrinks to the
    smallest size that holds its contents. Items must fit the largest size.
    """
    capacities = sorted(capacities)
    left = sum(lengths)
    bins, starts, used, size = [0] * len(lengths), [0] * len(lengths), [], []
    room: dict[int, list[int]] = {}
    free = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = lengths[item]
        fitting = free >> need
        if fitting:
            gap = need + (fitting & -fitting).bit_length() - 1
            target = room[gap].pop()
            if not room[gap]:
                free &= ~(1 << gap)
        else:
            best = min((c for c in capacities if c >= need), key=lambda c: (cost(c) / max(1, min(c, left)), c))
            target, gap = len(used), best
            used.append(0)
            size.append(best)
        bins[item], starts[item] = target, used[target]
        used[target] += need
        left -= need
        room.setdefault(gap - need, []).append(target)
        free |= 1 << (gap - need)
    return bins, starts, [next(c for c in capacities if c >= u) for u in used]


def pack_documents(docs: DataFrame, length: Column, id_column: str = "doc_id",
                   capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192), pool: int = 20_000) -> DataFrame:
    """Place every document of ``docs`` in a sequence.

    Returns (doc_id, piece, piece_start, length, sequence_id, start, capacity):
    where each piece of a document starts in the document and in its sequence.
    ``length`` is the room a document takes, in the unit of ``capacities`` and
    of the cost: ``repair.token_count`` for training, where a word takes two
    tokens or more, or ``word_count``. Documents longer than the largest capacity are cut into full pieces, each a sequence of its own, and
    a rest that is packed like any other. Documents are dealt by hash into
    pools of about ``pool`` that are packed apart, so no task sees more. NULL
    and empty texts have length 0 and take no room; repeated rows are placed
    each on their own.
    """
    most = max(capacities)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), length.cast("long").alias("whole"))
    pools = max(1, -(-docs.count() // pool))
    pieces = F.greatest(F.lit(0), F.ceil(F.col("whole") / most).cast("long") - 1)
    cut = (rows.select("doc_id", "whole", F.explode(F.sequence(F.lit(0).cast("long"), pieces)).alias("piece"))
           .withColumn("piece_start", F.col("piece") * most)
           .withColumn("length", F.least(F.col("whole") - F.col("piece_start"), F.lit(most)))
           .withColumn("pool", F.pmod(F.xxhash64("doc_id", "piece", "whole"), F.lit(pools))))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "length"], ignore_index=True)
        bins, starts, sizes = pack(rows.length.tolist(), capacities)
        rows["sequence_id"] = [(int(rows.pool[0]) << 32) + b for b in bins]
        rows["start"] = starts
        rows["capacity"] = [sizes[b] for b in bins]
        return rows[["doc_id", "piece", "piece_start", "length", "sequence_id", "start", "capacity"]]

    return cut.drop("whole").groupBy("pool").applyInPandas(
        place, "doc_id long, piece long, piece_start long, length long, sequence_id long, start long, capacity long")
