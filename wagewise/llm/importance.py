"""Quality classifier by importance resampling: documents drawn by how much likelier good text makes them.

Two generative models of hashed n-grams are counted, one over texts labelled
good and one over the whole corpus. A document's log weight is the log of the
ratio of its likelihoods for each word, times a fixed amount of evidence: a sum
over all words would also sum up the models' errors, which are larger the
smaller the corpus is, and reject long texts for them. Adding Gumbel noise and
taking the largest keys samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.shared import pieces, running_total, stored, sums_by_text, words

#: Buckets of each of the three kinds of n-grams.
BUCKETS = 1 << 15
#: Bytes of text that a task looks at together; n-grams take some fifteen times as much.
PIECE = 3_000_000


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the texts' n-grams, three for each word, and the end of each text's words.

    Kinds: single words, pairs of neighbours, and the last two characters of a
    word, which show the shape of words too rare to be known. A word that
    repeats the one before it counts as a repeat mark.
    """
    codes, distinct, ends = words(texts)
    raw = [w.encode() for w in distinct]
    word = np.fromiter((crc32(w) for w in raw), np.uint32, len(raw))[codes]
    shape = np.fromiter((crc32(w[-2:]) for w in raw), np.uint32, len(raw))[codes]
    first = np.zeros(len(codes), bool)
    first[np.concatenate([[0], ends])[:-1][np.diff(ends, prepend=0) > 0]] = True
    if len(codes):
        again = np.concatenate([[False], codes[1:] == codes[:-1]]) & ~first
        word[again] = shape[again] = 1
    before = np.where(first, np.uint32(0), np.roll(word, 1))
    pair = (before * np.uint32(0x9E3779B1)) ^ word
    mixed = pair ^ (pair >> np.uint32(15))
    found = np.stack([word % BUCKETS, BUCKETS + mixed % BUCKETS, 2 * BUCKETS + shape % BUCKETS], axis=1)
    return found.astype(np.int64), ends


def log_ratios(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text: str = "text",
               examples: int = 20_000, smoothing: float = 20.0) -> np.ndarray:
    """Log ratio of each bucket's share in good text to its share in the whole corpus.

    ``good`` holds ids of good documents; at most ``examples`` of them, picked
    by hash, model good text. The corpus is counted whole. Every task counts
    its documents and only bucket counts, a fixed number, reach the driver.
    """
    ids = (good.select(F.col(id_column).alias("good_id")).where("good_id IS NOT NULL").distinct()
           .orderBy(F.xxhash64("good_id"), "good_id").limit(examples))
    marked = (docs.select(docs[id_column].alias("id"), docs[text].alias("text"))
              .join(F.broadcast(ids), F.col("id") == F.col("good_id"), "left")
              .select("text", F.col("good_id").isNotNull().alias("good")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 3 * BUCKETS), np.int64)
        for batch in pieces(batches, "text", PIECE):
            found, ends = ngrams(batch.column("text"))
            good = np.repeat(batch.column("good").to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
            totals[0] += np.bincount(found.ravel(), minlength=3 * BUCKETS)
            totals[1] += np.bincount(found[good].ravel(), minlength=3 * BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)], ["bucket", "raw", "good"])

    counted = (marked.mapInArrow(count, "bucket long, raw long, good long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas())
    raw, target = np.zeros(3 * BUCKETS), np.zeros(3 * BUCKETS)
    raw[counted.bucket], target[counted.bucket] = counted.raw, counted.good
    kinds = lambda c: np.maximum(c.reshape(3, -1).sum(1), 1).repeat(BUCKETS)
    # What good text would count in each bucket if it were like the corpus. Smoothing both sides
    # leaves rare n-grams neutral: good documents hold many that no example happens to have.
    expected = raw * kinds(target) / kinds(raw)
    return np.log((target + smoothing) / (expected + smoothing)) if target.any() else np.zeros(3 * BUCKETS)


def weigh(docs: DataFrame, ratios: np.ndarray, text: str = "text", neutral: int = 10) -> DataFrame:
    """Every row of ``docs`` in the struct ``doc``, with ``log_weight``: the mean log ratio of its words.

    Each text counts as if it had ``neutral`` more words that say nothing, so
    a few words decide little. A text without words weighs 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The text is taken from the struct. A column of its own would have tasks hold it twice.
        with_text = (pa.RecordBatch.from_arrays([b.column("doc"), pc.struct_field(b.column("doc"), text)], ["doc", "text"])
                     for b in batches)
        for batch in pieces(with_text, "text", PIECE):
            found, ends = ngrams(batch.column("text"))
            weights = sums_by_text(model.value[found].sum(1), ends) / (np.diff(ends, prepend=0) + neutral)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(weights)], ["doc", "log_weight"])

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    return rows.mapInArrow(score, rows.select("doc", F.lit(0.0).alias("log_weight")).schema)


def resample(docs: DataFrame, labels: DataFrame, keep: list[str], id_column: str = "doc_id", text: str = "text",
             count: int | None = None, evidence: float = 16.0, doubt: float = 0.7, seed: int = 29) -> DataFrame:
    """Judge every row of ``docs``: ``doc`` (its columns ``keep``), log_weight, key and kept.

    ``labels`` (id, quality) teaches what good text looks like; without good
    labels every weight is 0. A document's mean log ratio counts for
    ``evidence`` words, however long it is. ``count`` documents are kept, by
    default as many as are likely good: each counts as its weight, but as one
    at most, and as one while its mean is no further than ``doubt`` below 0,
    where clean texts lie whose language or subject has few examples. Noise depends on the id and ``seed``, so
    reruns agree; documents whose keys tie at the border stay together.
    """
    ratios = log_ratios(docs, labels.where("quality = 1"), id_column, text)
    scored = weigh(docs, ratios, text)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(f"doc.{id_column}")), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    keyed = stored(scored.withColumn("log_weight", F.col("log_weight") * evidence)
                   .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
                   .withColumn("doc", F.struct(*(F.col(f"doc.{c}").alias(c) for c in keep))), "weights")
    if count is None:
        count = round(keyed.agg(F.sum(F.least(F.lit(1.0), F.exp(F.least(F.lit(0.0), F.col("log_weight") + evidence * doubt))))).first()[0] or 0)
    return keyed.withColumn("kept", F.col("key") >= kth_largest(keyed, "key", count))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of ``column``, found without gathering or fully sorting the rows in one place."""
    total = rows.count()
    if k < 1:
        return float("inf")
    ranked = running_total(rows.select(column).withColumn("one", F.lit(1)), "one", [F.col(column)])
    found = ranked.where(F.col("before") == max(0, total - k)).agg(F.min(column)).first()[0]
    return float("-inf") if found is None else found


def keep_likely_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that importance resampling keeps, with all their columns."""
    return resample(docs, labels, docs.columns, **options).where("kept").select("doc.*")
