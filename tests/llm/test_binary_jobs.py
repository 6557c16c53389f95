"""Archives, token shards and vectors: round trips and brute force over small tables made up for the tests."""

import base64
import hashlib
import io
import itertools
import os
import random
import zlib
from collections import Counter
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wagewise.llm import embeddings, files, queries, repair, warc

PAGES = "page_id long, url string, html string, refers_to long, sha1 string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://example.com/{i}", f"<p>page {i % 7}</p>" if i % 3 else "<b>same</b>", 1, "x") for i in range(60)]
    rows += [(70, None, None, 1, "x"), (71, "http://example.com/a b\r\nX: y", "", 1, "x"), (72, "u", "é" * 300_000, 1, "x"),
             (None, "u", "no id", 1, "x")]
    archives = warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(4), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    first = {}
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        owner = page_id if page_id is None else first.setdefault(data, page_id)
        r = got[page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if owner == page_id else ("revisit", owner))
        assert r.payload == (data if owner == page_id else None)
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "e"))).count() == 0


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(i, "u", "tiny" if i % 2 else "long enough", None, None) for i in range(10)]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "w"), least=6))
    assert found.where("record_type = 'revisit'").count() == 4


def test_damaged_records_are_refused():
    # The records are damaged on purpose for this test.
    good = warc.record("response", "urn:page:1", "http://example.com", "2025-01-01T00:00:00Z", b"payload")
    content = next(warc.members(io.BytesIO(good)))
    assert warc.parse(content)[1].endswith(b"payload")
    for bad in (content.replace(b"payload", b"paylord"), content[:-3], content + b"x"):
        with pytest.raises(ValueError):
            warc.parse(bad)
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(good[:-5])))
    assert len(list(warc.members(io.BytesIO(good * 3), chunk=7))) == 3


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = ["", None, "  \t", "A\x00b \x00 c", "Ünï-Çôdé... İstanbul ΑΣ. don't it's. 'S x's!! 3.14, 2,5?! a.b. ... ?",
             "é. Å,  x　y. ½. ²! กิ.", "<|endoftext|> <|startoftext|>. \x0b\x0c\rz", "\x1c a\x85b"]


def test_word_encoder_equals_the_tokenizer(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    for most in (0, 1_000):
        encoder = repair.WordEncoder(tokenizer, most)
        for _ in range(2):
            assert [ids.tolist() for ids in encoder.encode(pa.array(ODD_TEXTS))] == expected


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 50, 6) for _ in range(9)]
    texts = [np.concatenate([phrases[k] for k in rng.integers(0, 9, n)]) if n else np.zeros(0, int) for n in (40, 0, 300, 1, 90)]
    texts += [np.zeros(500, int), np.tile([1, 2], 200)]
    out = io.BytesIO()
    repair.write_block(out, [5, None, 7, 8, 9, 10, 11], texts, 51, 1)
    out.seek(0)
    (block,) = repair.blocks(out)
    assert block.doc_ids == [5, None, 7, 8, 9, 10, 11] and len(block.symbols) < sum(map(len, texts)) / 3
    for k in (2, 0, 6, 1, 3, 5, 4):
        assert block.document(k).tolist() == [*texts[k], 1]
    assert [ids.tolist() for ids in block.documents()] == [[*text, 1] for text in texts]
    sizes = [1] * 51
    for (a, b), n in zip(block.rules, block.expansion):
        sizes.append(sizes[a] + sizes[b])
        assert n == sizes[-1]


def test_token_shards_hold_the_corpus_in_order(spark, tokenizer, tmp_path):
    rng = random.Random(7)
    texts = ODD_TEXTS + [" ".join(rng.choice(["alpha", "Beta,", "gamma.", "delta"]) for _ in range(rng.randint(1, 400))) for _ in range(80)]
    rows = [(i * 3, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, part int").repartition(6)
    shards = repair.write_shards(docs, str(tmp_path / "t"), tokenizer, block_tokens=3_000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in repair.read_shards(shards).collect()}
    plain, start = Tokenizer.from_file(tokenizer), 0
    for doc_id, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = repair.write_shards(docs.limit(0), str(tmp_path / "n"), tokenizer)
    assert repair.read_shards(none).count() == 0


def test_sequences_are_packed_by_tokens_with_their_end(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer))
    texts = [*ODD_TEXTS, "unforeseeable circumstances, " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    plain = Tokenizer.from_file(tokenizer)
    expected = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for placed in (queries.packed_sequences(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        found, filled = Counter(), Counter()
        for r in placed.collect():
            found[r.doc_id] += r.length
            filled[r.sequence_id, r.capacity] += r.length
        assert found == expected and all(n <= capacity for (_, capacity), n in filled.items())


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for center in rng.normal(size=(12, 20)):
        for _ in range(12):
            rows.append([float(x) for x in center + rng.normal(size=20) * rng.choice([0.05, 0.2, 0.35])])
    rows += [rows[0]] * 15 + [[2 * x for x in rows[1]], [0.0] * 20, [float("nan")] + [1.0] * 19, [float("inf")] + [1.0] * 19,
                              [None] + [1.0] * 19, None, [], [1.0, 2.0], [2.0, 4.0]]
    table = [(i, v, None if i % 50 == 49 else i % 2, 0, 0) for i, v in enumerate(rows)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, block int, key int").repartition(4)
    usable = {i: np.array(v, np.float32).astype(float) for i, v, label, *_ in table
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in usable if j != i and table[i][2] == table[j][2] and len(usable[i]) == len(usable[j])
                 and usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= 0.93} for i in usable}

    def least(i):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links.get(todo.pop(), set()) - seen)
            seen |= new
        return min(seen)

    expected = {i: (len(links.get(i, ())), least(i), least(i) == i) for i in range(len(rows))}
    for block in (16, 8_192):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(frame, block=block).collect()}
        assert got == expected
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_every_letter_is_encoded_as_by_the_tokenizer():
    """Every assigned character alone, inside words and beside marks, many in one batch with plain words."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), repair.WordEncoder(path, most=5_000)
    shapes = itertools.cycle(["a{}b", "{}", "{}.", "x{}", "{}9", "{}'s", ".{}", "{}{}", "plain {} words"])
    characters = [c for c in map(chr, range(0x110000)) if category(c) not in ("Cn", "Cs", "Co")]
    texts = [" ".join(next(shapes).replace("{}", c) for c in characters[k:k + 50]) for k in range(0, len(characters), 50)]
    texts += ["a <|endoftext|>b <|ENDOFTEXT|>", "x<|startoftext|> It'S", "", None, "a\xa0b\x85c \u0301d"]
    for batch in (texts[:1000], texts[1000:]):
        for text, ids in zip(batch, encoder.encode(pa.array(batch)), strict=True):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_places_are_named_as_arrow_names_them(spark, tmp_path):
    assert files.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b" and files.arrow_uri("hdfs://host:9000/x") == "hdfs://host:9000/x"
    assert files.arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert files.shared(spark, str(tmp_path)) == f"file://{tmp_path}"
