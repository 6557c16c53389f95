"""Frequent phrases whose words belong together, for each language.

A phrase that occurs ``least`` times somewhere in a huge corpus cannot be found
by counting all phrases: most occur once. A first pass keeps Misra-Gries
summaries. Phrases are dealt by hash into parts, and the summary of a part holds
more counters than the part's occurrences divided by ``least``, so every frequent
phrase survives in it, whatever the order in which summaries were merged. A
second pass counts the survivors, and only them, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagewise.llm.shared import pieces, stored, words

#: Slots of the map of surviving phrases that every task gets: 16 MB, however large the corpus.
SLOTS = 1 << 27
#: Bytes of text that are taken apart at once. Each word takes about 200 bytes on the way.
PIECE = 2_500_000
#: Counted phrases that a task holds before it hands them on.
MOST_HELD = 600_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Word number of every word, the different words, and the end of each text's words.

    A-Z become lower case. Every mark that parts phrases, and the end of a text,
    is a word "." of its own, which no other word can equal.
    """
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    marked = pc.replace_substring_regex(lower, r"[.,;:!?\n-\r]", " . ")
    return words(pc.binary_join_element_wise(marked, ".", " "))


class Phrases:
    """All phrases of 1 to ``longest`` words in a batch of texts, with a 64-bit hash of language and words each."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.codes, self.words, ends = tokens(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(ends, prepend=0))
        self.inside = (np.array([w != "." for w in self.words], bool)[self.codes] if len(self.codes)
                       else np.zeros(0, bool))
        self.longest = longest
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.words), np.uint64, len(self.words))
        self.seeds = np.fromiter((xxhash.xxh64_intdigest(x, 1) for x in self.langs), np.uint64, len(self.langs))

    def by_length(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the length, where its phrases start, and their hashes."""
        at = np.flatnonzero(self.inside)
        found = self.seeds[self.lang[at]]
        for length in range(1, self.longest + 1):
            if length > 1:
                # The last word of a text is a mark, so the next place always exists.
                goes_on = self.inside[at + length - 1]
                at, found = at[goes_on], found[goes_on]
            found = (found ^ self.hashes[self.codes[at + length - 1]]) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(29)
            yield length, at, found

    def number(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Tell equal phrases among those starting at ``at`` by their words: (one place of each, how many)."""
        ids = self.lang[at].astype(np.int64)
        for step in range(length):
            _, first, ids, counts = np.unique(ids * len(self.words) + self.codes[at + step], return_index=True,
                                              return_inverse=True, return_counts=True)
        return at[first], counts


def slot(part: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each phrase in the map of survivors."""
    return (key.astype(np.int64) ^ part.astype(np.int64) * 0x5BD1E995) % SLOTS


def placed(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Part and 32-bit key of each phrase. Parts are in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), hashes.astype(np.uint32)


def merge(summary: tuple[np.ndarray, np.ndarray, int], keys: np.ndarray, counts: np.ndarray,
          capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters into a Misra-Gries summary (keys, counts, lost) of at most ``capacity`` counters.

    ``lost`` is how much the count of any key may be too low. Each time it grows
    by x, more than ``capacity`` counters lose x, so it never exceeds the
    number of occurrences divided by ``capacity``.
    """
    keys, at = np.unique(np.concatenate([summary[0], keys]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([summary[1], counts]), len(keys)).astype(np.int64)
    lost = summary[2]
    if len(keys) > capacity:
        cut = int(np.partition(counts, -capacity - 1)[-capacity - 1])
        keys, counts, lost = keys[counts > cut], counts[counts > cut] - cut, lost + cut
    return keys, counts, lost


def survivors(rows: DataFrame, least: int, longest: int, capacity: int) -> tuple[np.ndarray, int]:
    """Map of slots that hold every phrase with ``least`` occurrences, and the number of parts.

    Two phrases that share a key or a slot count together, which lets more
    phrases survive but never loses one.
    """
    # No text holds more words than half its bytes and one, so this bounds all occurrences.
    most = rows.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    parts = int(longest * most / least / capacity) + 1

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            hashes, counts = np.unique(np.concatenate([h for _, _, h in Phrases(batch, longest).by_length()]),
                                       return_counts=True)
            part, keys = placed(hashes, parts)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, int)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]].astype(np.int64)),
                 *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                   for x in (keys, counts.astype(np.uint32)))], ["part", "keys", "counts"])

    def frequent(table: pa.Table) -> pa.Table:
        summary = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        for batch in table.to_batches():
            for start in range(0, batch.num_rows, 64):
                keys, counts = (np.frombuffer(b"".join(batch.column(c).slice(start, 64).to_pylist()), np.uint32)
                                for c in ("keys", "counts"))
                summary = merge(summary, keys, counts, capacity)
        keys, counts, lost = summary
        found = np.unique(slot(table.column("part").to_numpy()[:1], keys[counts + lost >= least]))
        return pa.table({"slot": pa.array(found + 1, pa.int64())})

    found = (rows.mapInArrow(summarize, "part long, keys binary, counts binary").groupBy("part")
             .applyInArrow(frequent, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())
    survive = np.zeros(SLOTS // 8, np.uint8)
    for bucket, bits in zip(found.column("bucket").to_pylist(), found.column("bits").to_pylist()):
        # Spark's buckets hold 32,768 numbers each and count from 1, as the numbers do.
        survive[4096 * (bucket - 1):4096 * bucket] = np.frombuffer(bits, np.uint8)
    return survive, parts


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang",
                  capacity: int = 250_000) -> DataFrame:
    """(lang, length, phrase, n) of every phrase with ``least`` occurrences; length 0 counts all words."""
    rows = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].alias("text"))
    bits, parts = survivors(rows, least, longest, capacity)
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def summed(tables: list[pa.Table]) -> pa.Table:
        keys = ["lang", "length", "phrase"]
        return (pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum")])
                .select([*keys, "n_sum"]).rename_columns([*keys, "n"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in pieces(batches, "text", PIECE):
            phrases = Phrases(batch, longest)
            names = np.array([*phrases.words, ""], object)
            totals = np.bincount(phrases.lang[phrases.inside], minlength=len(phrases.langs))
            found = [(phrases.langs, [0] * len(totals), [""] * len(totals), totals)]
            for length, at, hashes in phrases.by_length():
                part, key = placed(hashes, parts)
                place = slot(part, key)
                at, counts = phrases.number(at[(known.value[place >> 3] >> (place & 7) & 1).astype(bool)], length)
                text = [" ".join(p) for p in zip(*(names[phrases.codes[at + step]] for step in range(length)))]
                found.append(([phrases.langs[k] for k in phrases.lang[at]], [length] * len(at), text, counts))
            held += [pa.table({"lang": pa.array(langs, pa.string()), "length": pa.array(lengths, pa.int32()),
                               "phrase": pa.array(text, pa.string()), "n": pa.array(counts, pa.int64())})
                     for langs, lengths, text, counts in found]
            if sum(t.num_rows for t in held) > MOST_HELD:
                held = [summed(held)]
                if held[0].num_rows > MOST_HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    return (rows.mapInArrow(count, "lang string, length int, phrase string, n long")
            .groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where(f"length = 0 OR n >= {int(least)}"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text",
                 lang: str = "lang", **options) -> DataFrame:
    """The ``top`` phrases of each language by how much likelier their parts come together than by chance.

    Returns (lang, rank, phrase, a, l, r, n, score). A phrase of 2 to
    ``longest`` words with a >= ``least`` occurrences is cut in two where its
    parts, with l and r occurrences among the language's n words, explain it
    best: score is the lowest floor(1000 * a * n / (l * r)), at the first cut
    among equals. A phrase that never occurs outside a longer one is left out.
    Phrases end at punctuation and line ends; A-Z count as lower case. NULL
    texts are empty and a NULL language is ``und``. Languages without such a
    phrase have no rows.
    """
    counts = stored(phrase_counts(docs, least, longest, text, lang, **options), "phrases")
    total = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    known = counts.where("length > 0").select("lang", "phrase", "n")
    split = F.split("phrase", " ")
    candidates = counts.where("length > 1").withColumnRenamed("n", "a").withColumn("words", split)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                    part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(total, "lang"))
    # Products of counts pass 64 bits on large corpora; decimals hold them exactly.
    exact = cuts.select("*", *(F.col(c).cast("decimal(19,0)").alias(f"{c}_") for c in ("a", "total", "l", "r")))
    scored = exact.withColumn("score", F.expr("(a_ * total_ * 1000) div (l_ * r_)"))
    best = (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("best"))
            .select("lang", "phrase", "best.*"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: part(start, size)))))
    within = (candidates.where("length > 2").select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = best.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    # Every language's phrases are thinned out in 64 groups first, so that no task ranks them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    ahead = free.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
