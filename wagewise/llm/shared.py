"""What the text jobs share: stored steps, running totals, components and word splitting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.operators.components import components, stored

__all__ = ["components", "pieces", "running_total", "stored", "sums_by_text", "word_count", "words"]

#: White space that parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words, as BIGINT; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(df: DataFrame, amount: str, order: Sequence[Column], by: str | None = None) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows ahead of each row in ``order``, within ``by``.

    A window over a whole group would gather it in one task. Here the rows are
    dealt into slices by range, each slice is summed on its own, and only the
    slice totals, one row for each slice and group, are added up in sequence.
    ``order`` should be unique; rows tied in it come in any sequence.
    """
    keys = [by] if by else []
    sliced = stored(df.repartitionByRange(*keys, *order).withColumn("slice", F.spark_partition_id()), "slices")
    sums = sliced.groupBy(*keys, "slice").agg(F.sum(amount).alias("slice_sum"))
    ahead = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "slice", F.coalesce(F.sum("slice_sum").over(ahead), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.withColumn("slice_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(starts, [*keys, "slice"])
            .withColumn("before", F.col("slice_start") + F.col("slice_before"))
            .drop("slice", "slice_start", "slice_before"))


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each piece (one value may hold more)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Split texts at white space: (word number of every word, the different words, end of each text's words)."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    counts[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
    flat = split.flatten()
    if len(flat) != counts.sum():
        flat = flat.filter(pc.not_equal(flat, ""))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.cumsum(counts)


def sums_by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, given the end of each text's values."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])] if len(ends) else np.zeros(0)
