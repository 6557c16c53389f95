"""Text jobs against brute-force versions over small tables made up for the tests, odd rows included."""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wagewise.llm import chats, importance, language_model, mixing, packing, quality_rules, simhash
from wagewise.llm.shared import components, running_total, word_count

SCHEMA = "doc_id long, text string, lang string, source string, slice string, before long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "su", "po") for b in ("n", "ra", "ti", "s", "lem", "vo")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, copies, near copies, junk, and rows with NULLs, blanks and a very long text."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(20, 120)) for _ in range(150)]
    texts += [texts[0]] * 20 + [texts[1] + " extra"] + [texts[2].upper()]
    texts += ["", " \t\n", None, "one", "two words", "Ünï\x0bcode\x0c İ é", "a\nb\n\na\nb", sentence(rng, 12) * 9,
              sentence(rng, 30_000), "### $$$ %%% " * 15]
    found = [(i, t, ("en", "de", None)[i % 3], ("web", "books", None, "chat")[i % 4], "x", i) for i, t in enumerate(texts)]
    return found + [(None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def test_quality_measures_equal_brute_force(docs, rows, empty):
    rated = quality_rules.rate(docs, ["doc_id", "slice"]).select("doc.doc_id", "*")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    expected = {}
    for doc_id, text, *_ in rows:
        found, seen, repeated = words(text), set(), set()
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        counts = Counter(windows)
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated.update(range(i, i + 8))
        duplicates = 0
        for line in (text or "").split("\n"):
            if words(line):
                duplicates += line in seen
                seen.add(line)
        n = len(found)
        expected[doc_id] = (n, sum(len(w.decode()) for w in found), sum((text or "").count(c) for c in "#*$%&|<>"),
                            duplicates, len(repeated), n < 20 or 100 * len(repeated) > 30 * n)
    assert by_id(rated, *names) == expected
    assert rated.where("base_failed AND kept").count() == 0
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert set(range(150)) <= kept and len(rows) - 2 not in kept
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.rate(empty, ["doc_id"]).count() == 0


def test_limits_of_small_sources_come_from_their_language(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 50), "en", "large") for i in range(250)] + [(900, sentence(rng, 50), "en", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    fences = {r.of_source: r for r in quality_rules.limits(quality_rules.measured(docs, ["doc_id"])).collect()}
    assert abs(fences["small"].word_length_limit - fences["large"].word_length_limit) < 0.05


def test_limits_move_smoothly_with_the_size_of_a_source(spark):
    rng = random.Random(6)
    symbols = lambda: " ".join(w + rng.choice(["$", "$$", "&&$"]) for w in sentence(rng, 25).split())
    rows = [(i, sentence(rng, 25), "en", "prose") for i in range(1_500)]
    found = {}
    for n in (199, 200):
        # Made-up texts that stand for code and formulas.
        docs = spark.createDataFrame(rows + [(5_000 + i, symbols(), "en", "code") for i in range(n)],
                                     "doc_id long, text string, lang string, source string")
        rated = quality_rules.rate(docs, ["doc_id"]).where("source = 'code'")
        assert rated.where("kept").count() == n
        found[n] = rated.first().symbols_per_word_limit
    assert abs(found[199] - found[200]) < 0.1 * found[200]


def quartiles(values: list[float]) -> tuple[float, float]:
    return tuple(sorted(values)[max(0, math.ceil(q * len(values)) - 1)] for q in (0.25, 0.75))


def test_one_word_of_many_capitals_proves_nothing(spark):
    rng = random.Random(13)
    texts = [sentence(rng, 40).capitalize() for _ in range(300)]
    # Both are made up: a text that holds a long code, and one that shouts.
    texts += [sentence(rng, 30) + " QZXWVKJHGFDSPLMNBTRC", sentence(rng, 30).upper()]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).select("doc_id").collect()} == set(range(301))


def test_limits_and_verdicts_equal_brute_force(spark):
    rng = random.Random(12)
    odd = lambda w: w + rng.choice(["", "", "", "$", "&&"])
    # Made-up texts of one source, so that its quartiles are its language's too; the last ones are junk and copies.
    texts = [" ".join(odd(w) for w in sentence(rng, rng.randint(20, 200)).split()) for _ in range(400)]
    texts += [" ".join(w + "$|$|$" for w in sentence(rng, 60).split()) for _ in range(20)] + [texts[0]] * 500
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    judged = quality_rules.rate(docs, ["doc_id"]).select("doc.doc_id", "*").collect()
    different = {tuple(r[c] for c in ("n_words", "n_symbols", "word_chars", "n_capital_words", "n_doubled", "n_dup_lines", "n_lines")): r
                 for r in judged if not r.base_failed}.values()
    fine = {r.doc_id: not r.base_failed for r in judged}
    for measure, (count, unit) in quality_rules.WATCHED.items():
        low, high = quartiles([r[measure] for r in different])
        middle = sorted(r[unit] for r in different)[math.ceil(len(different) / 2) - 1]
        limit = high + 3 * (high - low) + 1 / middle
        assert judged[0][f"{measure}_limit"] == pytest.approx(limit, rel=0.02), measure
        for r in judged:
            fine[r.doc_id] &= max(r[count] ** 0.5 - 1.5, 0) ** 2 / max(r[unit], 1) <= r[f"{measure}_limit"]
    assert {r.doc_id: r.kept for r in judged} == fine
    assert all(fine[i] for i in range(400)) and not any(fine[i] for i in range(400, 420))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_limits_keep_clean_texts_and_catch_junk(spark, size):
    docs, labels = (spark.read.parquet(f"{data_dir(size)}/{name}.parquet") for name in ("documents", "labels"))
    rows = (quality_rules.rate(docs, ["doc_id"]).select("doc.doc_id", "base_failed", "kept").where("NOT base_failed")
            .join(labels, "doc_id").collect())
    clean, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(clean) >= 0.999 * len(clean) - 1 and sum(junk) <= 0.02 * len(junk)


def level_targets(sizes: list[int], weights: list[int], epochs: int) -> list[float]:
    """Shares by weight; what a full source frees is shared again until none is above its bound."""
    target, left, still = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while still:
        unit = left / sum(weights[i] for i in still)
        full = {i for i in still if unit * weights[i] > epochs * sizes[i]}
        if not full:
            for i in still:
                target[i] = unit * weights[i]
            break
        for i in full:
            target[i] = float(epochs * sizes[i])
            left -= target[i]
        still -= full
    return target


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(11)
    for count in (1, 2, 7, 23):
        sizes = [rng.choice([0, 1, 10, 400, 9_000]) for _ in range(count)]
        names = sorted(f"s{i:02}" for i in range(count))
        frame = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
        expected = level_targets(sizes, [(1, 2, 3)[i % 3] for i in range(count)], 3)
        assert [got[n] for n in names] == pytest.approx(expected)


def test_mix_meets_targets_and_repeats_itself(docs, rows, empty):
    mixed = mixing.mix(docs)
    first = sorted(map(repr, mixed.collect()))
    assert first == sorted(map(repr, mixing.mix(docs.repartition(2)).collect())) and len(first) == len(rows)
    longest = defaultdict(int)
    taken, target = Counter(), {}
    for r in mixed.collect():
        longest[r.source] = max(longest[r.source], r["size"])
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
    for source, want in target.items():
        assert abs(taken[source] - want) <= longest[source] / 2 + 1e-6
    drawn = Counter(r.doc_id for r in mixing.mixed_documents(docs.where("doc_id IS NOT NULL")).collect())
    copies = by_id(mixing.mix(docs.where("doc_id IS NOT NULL")), "copies")
    assert drawn == Counter({k: c for k, (c,) in copies.items() if c})
    assert mixing.mix(empty).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_sampling_prefers_quality(spark):
    rows = [(i, sentence(random.Random(i), 20), "a" if i < 4_000 else "b") for i in range(4_100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, weights=(1, 1), epochs=1, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    half = mixing.mix(docs, weights=(1, 40), epochs=20, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    assert mixed.where("copies != 1").count() == 0
    even, odd = (half.where(f"source = 'a' AND copies > 0 AND doc_id % 2 = {k}").count() for k in (0, 1))
    assert even > 1.3 * odd > 0


def test_conversations_collapse_to_the_longest(spark):
    # Made-up chat turns.
    logs = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "other"],
            6: ["", "x"], 7: [None, "x", "y"], 8: ["hello", "hi"], 9: ["x" * 200_000]}
    turns = [(c, 10 * t, ("user", "assistant")[t % 2], text, "z") for c, log in logs.items() for t, text in enumerate(log)]
    turns.append((None, 0, "user", "lost", "z"))
    schema = "conv_id long, turn long, role string, text string, place string"
    got = {r.conv_id: r for r in chats.format_conversations(spark.createDataFrame(turns, schema)).collect()}
    plain = {c: [t or "" for t in log] for c, log in logs.items()}
    expected = {c for c, log in plain.items()
                if not any(d != c and other[:len(log)] == log and (len(other) > len(log) or d < c) for d, other in plain.items())}
    assert set(got) == expected == {3, 5, 7, 8, 9}
    assert got[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n" and got[5].n_turns == 2
    assert chats.format_conversations(spark.createDataFrame([], schema)).count() == 0


def test_resampling_separates_held_out_junk(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        junk = i % 6 == 0
        text = " ".join(w.upper() + "!!" for w in sentence(rng, 60).split()) if junk else sentence(rng, 60)
        rows.append((i, text, int(not junk)))
    rows += [(700, None, 1), (701, "", 1), (702, "", None), (None, "no id", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] is not None and r[0] % 2 == 0], "doc_id long, quality int")
    judged = importance.resample(docs, labels, ["doc_id"]).select("doc.doc_id", "kept")
    kept = {r.doc_id for r in judged.where("kept").collect()}
    held_out = [r for r in rows if r[0] is not None and r[0] % 2 and r[0] < 600]
    assert all(r[0] not in kept for r in held_out if not r[2])
    assert sum(r[0] in kept for r in held_out if r[2]) > 0.9 * sum(r[2] for r in held_out)
    assert importance.resample(docs, labels, ["doc_id"], count=100).where("kept").count() == 100
    assert importance.keep_likely_good(docs, labels).columns == docs.columns
    none = spark.createDataFrame([], docs.schema)
    assert importance.keep_likely_good(none, labels).count() == 0
    assert importance.keep_likely_good(docs, spark.createDataFrame([], labels.schema)).count() > 0


def test_inclusion_rates_equal_brute_force_gumbel_draws(spark):
    # Made-up texts of five kinds, each with fewer of the words that good text has.
    kinds = [" ".join(["kan"] * k + ["lora"] * (12 - k) + ["miti", "rus"] * 4) for k in (12, 9, 6, 3, 0)]
    docs = spark.createDataFrame([(i, kinds[i % 5]) for i in range(4_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 400, 5)], "doc_id long, quality int")
    judged = importance.resample(docs, labels, ["doc_id"], count=1_000, evidence=8.0).select("doc.doc_id", "*").collect()
    weights = np.array([r.log_weight for r in sorted(judged, key=lambda r: r.doc_id)])
    assert np.ptp(weights) > 0.5
    draws, noise = np.zeros(5), np.random.default_rng(4)
    for _ in range(100):
        draws += np.bincount(np.argsort(weights + noise.gumbel(size=4_000))[-1_000:] % 5, minlength=5) / 80_000
    kept = np.bincount([r.doc_id % 5 for r in judged if r.kept], minlength=5) / 800
    assert round(kept.sum() * 800) == 1_000 and np.ptp(draws) > 0.1
    assert np.abs(kept - draws).max() < 0.06


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clean_texts_of_every_length_stay(spark, size):
    docs, labels = (spark.read.parquet(f"{data_dir(size)}/{name}.parquet") for name in ("documents", "labels"))
    held_out = labels.where("doc_id % 5 = 0")
    judged = importance.resample(docs.withColumn("n", word_count(F.col("text"))), labels.where("doc_id % 5 != 0"), ["doc_id", "n"])
    rows = judged.select("doc.*", "kept").join(held_out, "doc_id").collect()
    for low, high in ((20, 100), (100, 300), (300, 1_000), (1_000, 1_000_000)):
        clean = [r.kept for r in rows if r.quality == 1 and low < r.n <= high]
        assert clean and sum(clean) >= 0.99 * len(clean)
    assert not any(r.kept for r in rows if r.quality == 0 and r.n > 20)


def test_packing_places_every_word_once(docs, rows, empty):
    capacities = (64, 256, 1024)
    placed = packing.pack_documents(docs, word_count(F.col("text")), capacities=capacities, pool=60).collect()
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append(r)
        pieces[r.doc_id].append((r.piece_start, r.length))
    for contents in bins.values():
        at = 0
        for r in sorted(contents, key=lambda r: (r.start, r.length)):
            assert r.start == at
            at += r.length
        assert contents[0].capacity == min(c for c in capacities if c >= at)
    for doc_id, text, *_ in rows:
        assert sum(n for _, n in pieces[doc_id]) == len(words(text))
        assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(sorted(pieces[doc_id])))
    assert packing.pack_documents(empty, word_count(F.col("text"))).count() == 0


def test_packing_is_best_fit():
    bins, starts, sizes = packing.pack([60, 50, 40, 30, 4, 0], [64, 100], cost=lambda c: c)
    assert sizes == [64, 100, 64] or sum(sizes) <= 264
    rng = random.Random(2)
    lengths = [rng.randint(1, 900) for _ in range(2_000)]
    bins, starts, sizes = packing.pack(lengths, [256, 512, 1024])
    assert sum(lengths) / sum(sizes) > 0.97


def brute_fingerprint(text):
    found = (text or "").encode().lower().split()
    grams = [b" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([b" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    prints = {doc_id: brute_fingerprint(text) for doc_id, text, *_ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{v:016x}" for k, v in prints.items()}
    known = [k for k in prints if k is not None]
    root = {k: k for k in known}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(known, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == {k: find(k) for k in known}
    left = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 5")))
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({find(k) for k in known})
    assert left.columns == docs.columns and simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    # Two different texts share id 1, one of them a copy of id 0; copies without an id come in two groups.
    rows = [(0, a), (1, a), (1, b), (1, b), (None, b)] + [(None, c)] * 50 + [(None, d), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    left = simhash.drop_near_duplicates(docs)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(0, a), (1, b), (None, c), (7, d)], key=str)


def test_near_pairs_find_every_close_fingerprint(spark):
    rng = random.Random(4)
    prints = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.add(base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6))))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    for distance in (1, 3, 5):
        got = sorted((r.a, r.b) for r in simhash.near_pairs(frame, distance).collect())
        assert got == sorted(tuple(sorted((signed(a), signed(b)))) for a, b in itertools.combinations(prints, 2)
                             if (a ^ b).bit_count() <= distance)


def test_near_pairs_are_not_broadcast(spark, tmp_path):
    # 20 KB of fingerprints unfold to 64 index rows each; a broadcast would gather these at the driver.
    spark.range(2000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    pairs = simhash.near_pairs(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_are_joined_without_broadcast(spark, docs):
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_kept_rows_are_joined_without_broadcast(spark, docs):
    plan = simhash.drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5), (3, 2), (2, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 7 for k in [7, *range(200, 260)]}, 2: 2, 3: 2}


def test_running_total_equals_a_plain_one(spark):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), rng.random(), rng.randint(0, 9)) for _ in range(500)]
    got = running_total(spark.createDataFrame(rows, "g string, x double, n long"), "n", [F.col("x")], by="g")
    sums = Counter()
    for g, x, n, before in sorted((r.g, r.x, r.n, r.before) for r in got.collect()):
        assert before == sums[g]
        sums[g] += n


def test_language_model_base_scores_and_gain(spark, docs, rows, empty):
    scored = language_model.score_documents(docs).collect()
    held_out = {k: k is not None and zlib.crc32(str(k).encode()) % 5 == 1 for k, *_ in rows}
    lower = lambda text: (text or "").encode().lower().split()
    counts = Counter(w for k, text, *_ in rows if not held_out[k] for w in lower(text))
    ends = sum(not h for h in held_out.values())
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    logp = lambda c: math.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
    texts = {k: text for k, text, *_ in rows}
    for r in scored:
        found = lower(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(found) + 1, total)
        assert r.n_known == sum(counts[w] > 0 for w in found) + 1
        assert r.base_score == pytest.approx(sum(logp(counts[w]) for w in found) + logp(ends))
        assert r.score < 0
    assert language_model.score_documents(empty).count() == 0


def test_language_model_learns_what_follows(spark):
    # Texts in one of two made-up languages; word counts alone cannot tell which.
    rng = random.Random(9)
    tongues = [WORDS[::2], WORDS[1::2]]
    rows = [(i, " ".join(rng.choice(tongues[i % 2]) for _ in range(60))) for i in range(400)]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out")
    gain, tokens = scored.agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
    assert gain / tokens > 0.15


def test_weighing_hands_each_text_to_python_once(spark, capsys):
    docs = spark.sql("SELECT 1L AS doc_id, 'some words' AS text")
    weighed = importance.weigh(docs, np.zeros(3 * importance.BUCKETS))
    weighed.explain()
    assert re.search(r"score\(doc#\d+\)", capsys.readouterr().out)
    assert weighed.select("doc.text", "log_weight").collect() == [("some words", 0.0)]
