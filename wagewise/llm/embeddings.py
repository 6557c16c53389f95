"""Near-duplicate vectors by cosine: tiles of a PCA-ordered self-comparison that stop early."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.shared import components, running_total, stored

#: Slack for rounding when a bound decides that a pair cannot reach the threshold.
SLACK = 1e-9


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls whose lists are equally long, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes of the ``size``-dimensional unit vectors, as columns, the one with most of their mass first.

    Every task sums the products of its vectors' coordinates; only those sums,
    as many as coordinates squared, are added up and reach the driver.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("embedding"))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    sums = (vectors.where(F.size("embedding") == size).select("embedding").mapInArrow(moments, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return np.linalg.eigh(sums.value.to_numpy().reshape(size, size))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of unit vectors ``a`` and ``b``, leading axes first, whose product reaches ``threshold``.

    Products grow by ``step`` coordinates at a time. What the others can still
    add is at most the product of the vectors' remaining norms; pairs that
    cannot reach the threshold any more are dropped, and a tile without pairs
    ends there.
    """
    rest = lambda x, at: np.sqrt((x[:, at:] ** 2).sum(1))
    product = a[:, :step] @ b[:, :step].T
    i, j = np.nonzero(product + np.outer(rest(a, step), rest(b, step)) >= threshold - SLACK)
    product = product[i, j]
    for at in range(step, a.shape[1], step):
        if not len(i):
            break
        product += np.einsum("ij,ij->i", a[i, at:at + step], b[j, at:at + step])
        keep = product + rest(a, at + step)[i] * rest(b, at + step)[j] >= threshold - SLACK
        i, j, product = i[keep], j[keep], product[keep]
    return i, j


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked items ``a`` and ``b``; ``roots`` has the smallest member of each item's group."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (up := roots[roots]).tolist() != roots.tolist():
            roots[:] = up


def compare_tile(table: pa.Table, rotation: np.ndarray, threshold: float, side: int = 512) -> pa.Table:
    """Links within one tile: (key, links, root) of each vector that has any.

    ``left`` vectors are compared with ``right`` ones, or among themselves if
    the tile has no right side. A tile's links leave it as counts and as one
    row for each vector, never pair by pair.
    """
    right = table.column("right").to_numpy()
    order = np.argsort(right, kind="stable")
    table, cut = table.take(pa.array(order)), int(len(right) - right.sum())
    raw = matrix(table.column("embedding").combine_chunks())
    raw /= np.linalg.norm(raw, axis=1, keepdims=True)
    turned, copies = raw @ rotation, table.column("copies").to_numpy()
    single = cut == len(raw)
    links, roots = np.zeros(len(raw), np.int64), np.arange(len(raw))
    for top in range(0, cut, side):
        for start in range(top if single else cut, len(raw), side):
            i, j = close_pairs(turned[top:min(top + side, cut)], turned[start:start + side], threshold)
            i, j = i + top, j + start
            exact = np.einsum("ij,ij->i", raw[i], raw[j]) >= threshold
            if single:
                exact &= i < j
            i, j = i[exact], j[exact]
            links += np.bincount(i, copies[j], len(raw)).astype(np.int64) + np.bincount(j, copies[i], len(raw)).astype(np.int64)
            merge(roots, i, j)
    found, keys = np.flatnonzero(links), table.column("key").to_numpy()
    return pa.table({"key": keys[found], "links": links[found], "root": keys[roots[found]]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                    embedding: str = "embedding", label: str = "label", block: int = 8_192) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Vectors with equal labels are linked if their cosine is ``threshold`` or
    more; ``component_id`` is the smallest id reachable. A vector links with
    nothing if it or its label is NULL, it is zero, or it has NULL or
    non-finite components; vectors of different length never link. Equal
    vectors are compared once and count as often as they occur.

    Each label's vectors are sorted by their leading coordinate and cut into
    blocks. Two blocks make a tile unless that coordinate alone keeps all
    their pairs apart; tasks compare one tile at a time.
    """
    as_double = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label).alias("label"),
                               F.col(embedding).cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = [F.when(usable, F.xxhash64(F.lit(seed), "label", "embedding")).alias(name) for seed, name in ((1, "h1"), (2, "h2"))]
    rows = stored(as_double.select("vec_id", "label", "embedding", *same), "vectors")
    distinct = stored(rows.where("h1 IS NOT NULL").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding")).withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    found = None
    for (size,) in distinct.select(F.size("embedding")).distinct().collect():
        part = compare(distinct.where(F.size("embedding") == size), size, threshold, block)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = distinct.select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("root"))
    found = stored(found, "tile-links")
    groups = components(found.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    owners = distinct.join(groups, "key", "left").join(counts, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = owners.groupBy("component").agg(F.min("least").alias("component_id"))
    known = owners.join(least, "component").select(
        "h1", "h2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("vec_id", "h1", "h2").join(known, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def compare(distinct: DataFrame, size: int, threshold: float, block: int) -> DataFrame:
    """Links (key, links, root) among different vectors of one length, from all tiles."""
    rotation = axes(distinct, size)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    axis = F.array(*(F.lit(float(x)) for x in rotation[:, 0]))
    lead = F.aggregate(F.zip_with("embedding", axis, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / norm
    groups = distinct.select("label", "key", lead.alias("lead")).withColumn("one", F.lit(1))
    ranks = running_total(groups, "one", [F.col("lead"), F.col("key")], by="label")
    blocks = stored(ranks.select("key", "label", "lead", F.floor(F.col("before") / block).alias("block")), "blocks")
    spans = blocks.groupBy("label", "block").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    other = spans.select("label", *(F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")))
    # Unit vectors with this cosine are no further apart than that, in any coordinate.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    tiles = spans.join(other, "label").where((F.col("other_block") >= F.col("block"))
                                             & (F.col("other_low") - F.col("high") <= reach))
    sides = (tiles.select("label", "block", "block", "other_block", F.lit(0)).toDF("label", "at", "i", "j", "right")
             .union(tiles.where("block != other_block").select("label", "other_block", "block", "other_block", F.lit(1))))
    dealt = (blocks.select("key", "label", F.col("block").alias("at")).join(sides, ["label", "at"])
             .join(distinct.select("key", "embedding", "copies"), "key"))
    return dealt.groupBy("label", "i", "j").applyInArrow(
        lambda table: compare_tile(table, rotation, threshold), "key long, links long, root long")
