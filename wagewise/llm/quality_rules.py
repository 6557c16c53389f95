"""Quality rules whose limits follow the data: fences from quantile sketches for each language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.shared import WHITE_SPACE, stored

#: What the rules watch: each measure is a count for each word or line of a text.
WATCHED = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "doubled_word_share": ("n_doubled", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


def measured(docs: DataFrame, keep: Sequence[str], text: str = "text", lang: str = "lang", source: str = "source",
             window: int = 8) -> DataFrame:
    """Measure every text; the columns ``keep`` of ``docs`` travel in the struct ``doc``.

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words inside a ``window``-word
    passage that occurs again in the text, the first time included),
    base_failed and the watched measures. Passages are compared by 64-bit hash.
    """
    rows = docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), F.coalesce(docs[text], F.lit("")).alias("text"),
                       docs[lang].alias("lang"), docs[source].alias("source"))
    split = rows.withColumn("words", F.array_remove(F.split(F.btrim("text", F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    without = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    counted = split.select(
        "doc", "lang", "source", "words", F.size("words").alias("n_words"), lines.alias("lines"),
        (F.length("text") - without(WHITE_SPACE)).alias("word_chars"), without("#*$%&|<>").alias("n_symbols"),
        F.size(F.filter("words", lambda w: w != F.lower(w))).alias("n_capital_words"),
        F.when(F.size("words") >= window,
               F.transform(F.sequence(F.lit(1), F.size("words") - window + 1),
                           lambda i: F.xxhash64(F.slice("words", i, window)))).alias("passages"))
    again = F.size("passages") > F.size(F.array_distinct("passages"))
    sorted_passages = counted.select(
        "doc", "lang", "source", *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_capital_words")),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))).alias("n_doubled"),
        F.when(again, F.sort_array(F.transform("passages", lambda p, i: F.struct(p.alias("p"), i.alias("i")))))
        .alias("found"))
    repeated = sorted_passages.withColumn("starts", F.when(F.col("found").isNotNull(), F.sort_array(F.transform(
        F.filter("found", lambda x, k: F.coalesce(x.p == F.get("found", k - 1).p, F.lit(False))
                 | F.coalesce(x.p == F.get("found", k + 1).p, F.lit(False))), lambda x: x.i))))
    # Each repeated passage covers its words up to the start of the next one.
    covered = F.aggregate(F.transform("starts", lambda at, k: F.least(
        F.lit(window), F.coalesce(F.get("starts", k + 1) - at, F.lit(window)))), F.lit(0), lambda a, b: a + b)
    sized = repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return sized.select(
        "doc", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        "n_capital_words", "n_doubled", "n_lines",
        *((F.col(count) / F.greatest(unit, F.lit(1))).alias(m) for m, (count, unit) in WATCHED.items()))


def limits(rated: DataFrame, spread: float = 3.0, prior: int = 100, accuracy: int = 2048) -> DataFrame:
    """Upper limit of each watched measure for each (lang, source), set by the texts that pass the base rules.

    A limit is the upper quartile plus ``spread`` times the distance between
    the quartiles, the usual fence for far outliers, plus one occurrence in a
    text of median length: most texts cannot show a smaller share. Quartiles
    come from KLL sketches; those of a language's sources merge into its own. A source's
    quartiles are blended with its language's, which weigh as much as
    ``prior`` texts, so limits move smoothly from the language's to the
    source's own as texts come in. What a source lies above its language adds
    to the distance as in a mixture of both: otherwise sound sources that
    differ much from their language would be cut off until they are huge.
    Texts of a source with equal counts, such as copies, count once; a page
    copied a million times would else be all that is usual there.
    """
    counts = sorted({c for pair in WATCHED.values() for c in pair})
    different = rated.where("NOT base_failed").select("lang", "source", *counts, *WATCHED).distinct()
    sketched = [*WATCHED, *sorted({unit for _, unit in WATCHED.values()})]
    own = different.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(m).cast("double"), accuracy).alias(m) for m in sketched))
    own = stored(own, "sketches")
    merged = own.groupBy(F.col("lang").alias("of")).agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in sketched))
    share = F.col("n") / (F.col("n") + prior)
    blend = lambda source, language: share * source + (1 - share) * language
    quantiles = lambda sketch, *ranks: [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in ranks]

    def limit(measure: str):
        (low, high), (all_low, all_high) = (quantiles(sketch, 0.25, 0.75) for sketch in (measure, f"all_{measure}"))
        distance = blend(high - low, all_high - all_low) + share * (1 - share) * F.greatest(high - all_high, F.lit(0.0))
        unit = WATCHED[measure][1]
        once = 1 / F.greatest(blend(*quantiles(unit, 0.5), *quantiles(f"all_{unit}", 0.5)), F.lit(1.0))
        return (blend(high, all_high) + spread * distance + once).alias(f"{measure}_limit")

    return own.join(merged, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(limit(m) for m in WATCHED))


def surely(measure: str, doubt: float) -> Column:
    """What ``measure`` is at least, allowing for chance.

    The square root of a count scatters by about a half whatever is counted,
    so ``doubt`` = 1.5 allows for three standard deviations. One odd line in a
    short text thus proves nothing, a hundred in a long one do.
    """
    count, unit = WATCHED[measure]
    return F.pow(F.greatest(F.sqrt(count) - doubt, F.lit(0.0)), 2) / F.greatest(unit, F.lit(1))


def rate(docs: DataFrame, keep: Sequence[str], doubt: float = 1.5, **columns: str) -> DataFrame:
    """Measures, limits and verdict (``kept``) for every row of ``docs``; ``doc`` holds the columns ``keep``.

    A text is kept if it passes the base rules (20 words or more, at most 30 %
    of them in repeated passages) and no watched measure is surely above the limit of
    its language and source. NULL texts count as empty and fail the base
    rules; a NULL language or source is a group of its own.
    """
    rated = stored(measured(docs, keep, **columns), "measures")
    fences = stored(limits(rated), "limits")
    fine = F.lit(True)
    for measure in WATCHED:
        fine &= surely(measure, doubt) <= F.col(f"{measure}_limit")
    return (rated.join(fences, rated.lang.eqNullSafe(fences.of_lang) & rated.source.eqNullSafe(fences.of_source), "left")
            .drop("of_lang", "of_source").withColumn("kept", ~F.col("base_failed") & fine))


def keep_good(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return rate(docs, docs.columns, **columns).where("kept").select("doc.*")
