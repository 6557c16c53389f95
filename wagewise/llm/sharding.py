"""Shards of equal size from groups that must stay together, by best-fit decreasing bin packing.

Groups in descending order of size enter the shard that they fill up most. With
billions of groups no single place can pack them all. Only groups that are large
beside a shard decide how well the shards fill, and there can be few of those;
small groups are dealt by hash into parcels, and parcels are packed like groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.shared import running_total, stored


class Rooms:
    """Remaining room of open shards in a balanced tree of two levels: sorted leaves that split when they are full."""

    def __init__(self, fan_out: int = 512):
        self.leaves: list[list[tuple[int, int]]] = []
        self.highest: list[tuple[int, int]] = []
        self.fan_out = fan_out

    def add(self, room: int, shard: int) -> None:
        k = min(bisect_left(self.highest, (room, shard)), len(self.leaves) - 1)
        if k < 0:
            self.leaves, self.highest, k = [[]], [(room, shard)], 0
        leaf = self.leaves[k]
        insort(leaf, (room, shard))
        half = len(leaf) // 2
        if len(leaf) > self.fan_out:
            self.leaves[k:k + 1] = [leaf[:half], leaf[half:]]
            self.highest[k:k + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.highest[k] = leaf[-1]

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room for ``need``, or None."""
        k = bisect_left(self.highest, (need, -1))
        if k == len(self.leaves):
            return None
        leaf = self.leaves[k]
        found = leaf.pop(bisect_left(leaf, (need, -1)))
        if leaf:
            self.highest[k] = leaf[-1]
        else:
            del self.leaves[k], self.highest[k]
        return found


def pack(sizes: Sequence[int], capacity: int) -> list[int]:
    """Shard of each group, with shards of ``capacity`` opened only when no open one has room.

    A group larger than ``capacity`` gets a shard of its own.
    """
    rooms, shards, opened = Rooms(), [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = rooms.take_tightest(sizes[k])
        if found is None:
            found, opened = (max(capacity, sizes[k]), opened), opened + 1
        room, shards[k] = found
        rooms.add(room - sizes[k], shards[k])
    return shards


def pack_evenly(sizes: Sequence[int], count: int) -> list[int]:
    """Shard of each group in ``count`` shards of the smallest capacity that best fit manages with.

    A group above the fair share of what is left gets a shard of its own, so it
    doesn't raise the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda k: (-sizes[k], k))
    left, alone = sum(sizes), 0
    while alone < min(count - 1, len(order)) and sizes[order[alone]] * (count - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    shards = [0] * len(sizes)
    for shard, k in enumerate(order[:alone]):
        shards[k] = shard
    rest, open_shards = order[alone:], count - alone
    if not rest:
        return shards
    of_rest = [sizes[k] for k in rest]
    low, high = max(-(-left // open_shards), of_rest[0]), left
    packed = pack(of_rest, high)
    while low < high:
        capacity = (low + high) // 2
        tried = pack(of_rest, capacity)
        if max(tried) < open_shards:
            packed, high = tried, capacity
        else:
            low = capacity + 1
    for k, shard in zip(rest, packed):
        shards[k] = alone + shard
    return shards


def assign(docs: DataFrame, count: int, size: Column, group: Column, parcels: int = 500) -> DataFrame:
    """``docs`` with ``size`` and ``shard``, from 0 to ``count`` - 1; rows of equal ``group`` share a shard.

    Groups below a ``parcels``-th of a fair shard travel in parcels of about
    that size, so at most 2 * ``parcels`` * ``count`` things are packed at the
    driver, however large the corpus.
    """
    rows = docs.withColumn("size", size).withColumn("group", group)
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    small = F.col("bytes") * count * parcels < total
    parcel = F.when(small, F.pmod(F.xxhash64("group"), F.lit(count * parcels))).otherwise(F.lit(-1))
    unit = F.struct(parcel.alias("parcel"), F.when(~small, F.col("group")).alias("large"))
    units = groups.withColumn("unit", unit).groupBy("unit").agg(F.sum("bytes").alias("bytes")).orderBy("unit").collect()
    shards = pack_evenly([u.bytes for u in units], count)
    placed = docs.sparkSession.createDataFrame(
        [(*u.unit, s) for u, s in zip(units, shards)], groups.select(unit.alias("u")).select("u.*", F.lit(0).alias("shard")).schema)
    # One of the two columns tells the unit, so a large group is found by itself and a small one by its parcel.
    by_group = placed.where("parcel < 0").select(F.col("large").alias("group"), F.col("shard").alias("own"))
    by_parcel = placed.where("parcel >= 0").select("parcel", "shard")
    found = (rows.withColumn("parcel", F.pmod(F.xxhash64("group"), F.lit(count * parcels)))
             .join(F.broadcast(by_group), "group", "left").join(F.broadcast(by_parcel), "parcel", "left"))
    return found.withColumn("shard", F.coalesce("own", "shard")).drop("own", "parcel", "group")


def shard_documents(docs: DataFrame, count: int = 16, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every row of ``docs``: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is what the text takes in a file of texts: its UTF-8 bytes and a
    line end. Shards are of near equal size (``law`` is ``bytes``), and equal
    texts share one. Slots number a shard's rows from 0 in order of id, NULL
    first. A NULL text counts as empty. ``grown_shard`` is NULL: another number of
    shards packs all groups anew.
    """
    raw = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(docs[id_column].alias("doc_id"), F.crc32(raw).alias("text_crc32"), F.md5(raw).alias("md5"),
                       (F.octet_length(raw) + 1).cast("long").alias("size"))
    packed = assign(stored(rows, "text-sizes"), count, F.col("size"), F.col("md5")).withColumn("one", F.lit(1))
    numbered = running_total(packed, "one", [F.col("doc_id"), F.col("md5")], by="shard")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                           F.col("before").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, folder: str, count: int = 16, text: str = "text") -> None:
    """Write the rows of ``docs`` below ``folder``, a folder ``shard=<number>`` for each shard.

    A column ``shard`` of ``docs`` gives way to the shard's number.
    """
    raw = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "shard")).alias("doc"), F.md5(raw).alias("md5"),
                       (F.octet_length(raw) + 1).cast("long").alias("text_size"))
    packed = assign(rows, count, F.col("text_size"), F.col("md5"))
    packed.select("doc.*", "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
