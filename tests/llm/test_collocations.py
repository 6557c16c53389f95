"""Collocations against a count of all phrases, with summaries small enough to lose counters."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from wagewise.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    total, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in range(1, 6):
                f[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        dropped = {p[i:i + size] for p, a in candidates.items() for size in range(2, len(p))
                   for i in range(len(p) - size + 1) if 100 * a >= 100 * counts[p[i:i + size]]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result += [(lang, n, p.decode(), -a, left, right, total[lang], -score)
                   for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_a_count_of_all_phrases(spark):
    rng = random.Random(12)
    vocabulary = ["Alpha", "beta", "gAmma", "École", "x\x1cy", "d-e", "#", "zeta", "eta", "theta", " "]
    rows = []
    for k in range(600):
        found = [rng.choice(vocabulary) if rng.random() < 0.9 else f"rare{rng.random()}" for _ in range(rng.randint(0, 60))]
        found[5:5] = ["New", "York", "city", "hall"] if k % 3 else ["New", "York"]
        rows.append((rng.choice([" ", "  ", "\t"]).join(found) + rng.choice([".", "", "\n", "!?"]) + "end here, ok",
                     ("en", "de", None, "und")[k % 4]))
    rows += [(None, "en"), ("", "fr"), (" . , ", "fr"), ("one two", "es"), ("so so " * 40_000, "en")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(7)
    for options in ({}, {"capacity": 40}):
        found = collocations.collocations(docs, least=20, top=60, **options).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, 20, 60)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 1 << 32, 50_000, np.uint32), np.repeat(np.arange(40, dtype=np.uint32), 120)])
    rng.shuffle(keys)
    capacity = len(keys) // 100 + 1
    summary = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.array_split(keys, 30):
        summary = collocations.merge(summary, *np.unique(part, return_counts=True), capacity)
    found, counts, lost = summary
    assert len(found) <= capacity and lost <= len(keys) / capacity
    assert set(range(40)) <= set(found[counts + lost >= 100].tolist())
