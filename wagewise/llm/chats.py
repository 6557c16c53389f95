"""Chat formatting: logged snapshots of growing conversations collapse into the longest, which is rendered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefixes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 and hash everything up to each turn.

    The hash of a prefix is the exclusive or of its turns' hashes, each salted
    with its place, in two independent 64-bit halves; unlike a chain of hashes
    a window function can roll it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("place", F.row_number().over(order))
    half = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "place", "role_known", "text_known")).over(rolling)
    return (placed.withColumn("role_known", F.coalesce("role", F.lit("")))
            .withColumn("text_known", F.coalesce("text", F.lit("")))
            .withColumn("hash_a", half(1)).withColumn("hash_b", half(2)))


def format_conversations(conversations: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Render every conversation that is no prefix of a longer one.

    Takes (conv_id, turn, role, text) rows and returns (conv_id, n_turns,
    text). Of equal conversations the one with the smallest id stays. Turns
    are ordered by number, then role and text; repeated rows are turns of
    their own. A NULL role or text counts as empty. Turns without a
    conversation id belong to no conversation and are left out.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    hashed = prefixes(turns)
    turn = F.concat(F.lit(begin), "role_known", F.lit("\n"), "text_known", F.lit(f"{end}\n"))
    whole = (hashed.groupBy("conv_id")
             .agg(F.max("place").alias("n_turns"), F.max_by("hash_a", "place").alias("hash_a"),
                  F.max_by("hash_b", "place").alias("hash_b"),
                  F.array_sort(F.collect_list(F.struct("place", turn.alias("line")))).alias("lines")))
    key = ["n_turns", "hash_a", "hash_b"]
    last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    marked = hashed.select("conv_id", F.col("place").alias("n_turns"), "hash_a", "hash_b", last.alias("last"))
    grown = marked.where("NOT last").select(*key).distinct()
    maximal = (marked.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
               .join(grown, key, "left_anti").select("conv_id"))
    return (whole.join(maximal, "conv_id", "left_semi")
            .select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text")))
