"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the corpus by its weight, up to a number of
epochs. Whole epochs take every document; what is left of a source's target is
filled by Efraimidis-Spirakis sampling: exponential keys divided by the
documents' quality weights, taken in ascending order until the budget is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.llm.shared import running_total, stored, word_count


def symbol_quality(text: Column) -> Column:
    """Quality weight from 1 to 4: 4 for text without symbols, 1 where every second character is one."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]\\^~_=+@!", ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(4 - F.least(6 * share, F.lit(3.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that the mix should take from each source.

    Sources in code point order, NULL last, weigh ``weights``, repeating, and
    share all words. A target stops at ``epochs`` times the source's size; what
    that frees goes to the others by weight. At the end every source has
    min(epochs * size, level * weight), with one level for all: sources are
    passed in the order in which a rising level fills them, and the level is
    what the unfilled ones need to bring the sum to the size of the corpus.
    One row for each source is all that this handles.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_filling = Window.orderBy("full_at", "source_rank")
    filled = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = (sizes.withColumn("source_rank", F.row_number().over(by_name))
              .withColumn("weight", F.get(cycle, (F.col("source_rank") - 1) % len(weights)))
              .withColumn("full_at", epochs * F.col("source_size") / F.col("weight")))
    left = F.sum("source_size").over(everything) - epochs * F.coalesce(F.sum("source_size").over(filled), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    levels = ranked.withColumn("place", F.row_number().over(by_filling)).withColumn("level", left / open_weight)
    # The first source that its level leaves unfilled sets the level for all.
    unfilled = F.col("level") <= F.col("full_at")
    level = F.min_by("level", F.when(unfilled, F.col("place"))).over(everything)
    return (levels.withColumn("target", F.least(F.col("full_at"), F.coalesce(level, F.col("full_at"))) * F.col("weight"))
            .select("source", "source_rank", "source_size", "target"))


def mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (1, 2, 3), epochs: int = 3, quality: Column | None = None,
        seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies, source, row_hash) of every row of ``docs``.

    ``copies`` tells how often the mix takes the document and ``taken`` its
    words, repeats counted. The last document of a source's sample is taken if
    at least half of it fits, so a source misses its target by half a document
    at most. Draws depend on id, text and ``seed`` only: reruns agree, also for
    repeated and missing ids, and equal rows are interchangeable. NULL and
    empty texts have size 0 and are taken with their epoch. A NULL source is a
    source of its own.
    """
    quality = symbol_quality(F.col(text)) if quality is None else quality
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), quality.cast("double").alias("quality"),
                              F.xxhash64(id_column, text).alias("row_hash")), "sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs),
                     "targets")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "row_hash"), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    keyed = (rows.join(targets, rows.source.eqNullSafe(targets.source)).drop(targets.source)
             .withColumn("draw", -F.log(uniform) / F.greatest("quality", F.lit(1e-9))))
    placed = running_total(keyed, "size", [F.col("draw"), F.col("doc_id"), F.col("row_hash")], by="source_rank")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    copies = whole + (F.col("before") + F.col("size") / 2 <= rest).cast("long") * (rest > 0).cast("long")
    return (placed.withColumn("copies", F.least(copies, F.lit(epochs)).cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies", "source", "row_hash"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` takes it.

    Rows that agree in id and text are taken equally often: as often as the
    luckiest of them.
    """
    copies = (mix(docs, id_column, text, **options).groupBy("row_hash").agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.xxhash64(docs[id_column], docs[text]).alias("row_hash"))
    # The decisions grow with the corpus, so they are merged at every size and never broadcast.
    return (rows.join(copies.hint("merge"), "row_hash")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
