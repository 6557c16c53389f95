"""The whole pipeline over a small corpus made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from wagewise.llm import mixing, simhash

WORDS = ["river", "stone", "walks", "under", "bright", "tree", "house", "sings", "slowly", "green", "old", "water", "light", "paper"]


def test_all_stages_over_one_corpus(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: ". ".join(" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(9)) for _ in range(n)) + "."
    good = [prose(rng.randint(4, 30)) for _ in range(300)]
    junk = [" ".join(rng.choice(["$$#", "|<>", "%%&", "**"]) for _ in range(60)) for _ in range(30)]
    texts = [*good, *junk, *[good[0]] * 10, None, ""]
    rows = [(k, x, "en", f"s{k % 3}", len(x or ""), "row", 1) for k, x in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string, mix_copy int"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 300), 0) for k in range(0, 330, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in kept.collect()}
    assert ids == set(range(300))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= ids
    assert packed.groupBy("sequence_id").agg((F.sum("length") <= F.max("capacity")).alias("fits")).where("NOT fits").count() == 0
    # A mix of whole epochs and samples takes about as many words as it was given.
    assert packed.count() > 200


def test_rows_without_ids_and_columns_of_any_name(spark):
    rng = random.Random(2)
    rows = [(None if k % 2 else k % 40, " ".join(rng.choices(WORDS, k=rng.randint(1, 40))), f"s{k % 3}", k, k) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_key long, mix_copy long")
    mixed = lambda df: sorted(map(repr, mixing.mix(df).collect()))
    assert mixed(docs.repartition(7)) == mixed(docs.repartition(2, "text"))
    drawn = mixing.mixed_documents(docs)
    assert drawn.columns == docs.columns and {(r.row_key, r.mix_copy) for r in drawn.collect()} <= {(k, k) for k in range(500)}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {(r.row_key, r.mix_copy) for r in left.collect()} <= {(k, k) for k in range(500)}
