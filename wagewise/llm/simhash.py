"""Near-duplicates by SimHash: fingerprints that differ in a few bits, found through one-wildcard segments.

With ``d`` differing bits allowed, a fingerprint is cut into ``d // 2 + 1``
segments, so two linked fingerprints have a segment in which at most one bit
differs. Each segment is indexed once for every bit left open; equal index
entries are joined and the whole fingerprints compared.

Both sides of every join grow with the documents, and files of fingerprints are
small next to the rows they unfold to. So all joins are merge joins: Spark would
take them for small enough to broadcast, and gather them at the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.shared import components, pieces, stored


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 without words.

    A-Z count as lower case. A bit is set if it is set in over half of the
    shingles' hashes (XXH64, seed 42), repeats included.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    grams = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, row_id: Column, text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every row of ``docs``; ``row_id`` may be of any type."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(row_id.alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(each, rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


def near_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Every pair (a, b) of different ``fingerprint`` values that differ in ``distance`` bits or fewer, once."""
    count = distance // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x)
    slots = F.explode(F.array(*(
        F.struct(F.lit(bit).alias("open"), F.col("fingerprint").bitwiseAND(signed(mask & ~(1 << bit))).alias("rest"))
        for mask in masks for bit in range(64) if mask >> bit & 1)))
    index = prints.select(slots.alias("slot"), "fingerprint").select("slot.*", "fingerprint")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # A pair can meet in many slots; it counts only in the first.
    first = F.lit(False)
    for i, (mask, lo) in enumerate(zip(masks, edges)):
        inside = differ.bitwiseAND(signed(mask))
        here = F.col("a.open").between(lo, edges[i + 1] - 1) & ((inside != 0) | (F.col("a.open") == lo))
        for earlier in masks[:i]:
            here &= F.bit_count(differ.bitwiseAND(signed(earlier))) > 1
        first |= here
    return (a.join(b.hint("merge"), (F.col("a.open") == F.col("b.open")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= distance) & first)
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def least_of_groups(rows: DataFrame, distance: int = 3) -> DataFrame:
    """(fingerprint, least): the smallest ``id`` in the group of each fingerprint of ``rows`` (id, fingerprint)."""
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = components(near_pairs(prints.select("fingerprint"), distance))
    grouped = stored(prints.join(groups.hint("merge"), prints.fingerprint == groups.node, "left")
                     .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")), "groups")
    # Summed up ahead and joined back: a window would gather a large group in one task.
    least = stored(grouped.groupBy("group").agg(F.min("least").alias("least")), "group-ids")
    return grouped.drop("least").join(least.hint("merge"), "group").select("fingerprint", "least")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in ``distance`` bits or fewer. Copies share a
    fingerprint and are linked through it, never pair by pair. Texts that are
    NULL or have no words have fingerprint 0 and are linked like any other.
    Repeated rows give repeated rows; rows without an id are given their
    group's ``component_id``, which is NULL if no row of the group has an id.
    """
    rows = stored(fingerprints(docs, F.col(id_column).cast("long"), text, shingle), "fingerprints")
    return (rows.join(least_of_groups(rows, distance).hint("merge"), "fingerprint")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("least").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each group: that with the smallest id, rows without an id last.

    Rows that share an id, or have none, are told apart by 96 bits of hashes
    of all their columns, so the choice is the same in every run.
    """
    hashed = [docs[c] for c, kind in docs.dtypes if "map<" not in kind]
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[text].alias("text"), F.struct(
        docs[id_column].isNull().alias("no_id"), docs[id_column].alias("id"),
        F.xxhash64(*hashed).alias("hash"), F.hash(*hashed).alias("more")).alias("row_key"))
    rows = stored(fingerprints(keyed, F.col("row_key"), "text", shingle), "fingerprints")
    keep = stored(least_of_groups(rows, distance).select(F.col("least").alias("row_key")).distinct(), "kept-rows")
    # Keys of exactly the same type let the join use the partitions of the step before it; texts move once.
    keyed = keyed.select("doc", F.col("row_key").cast(keep.schema["row_key"].dataType).alias("row_key"))
    # Equal rows shrink to one ahead of the join, so that many copies never meet in one task.
    return keyed.dropDuplicates(["row_key"]).join(keep.hint("merge"), "row_key", "left_semi").select("doc.*")
