"""Token ids in binary shards, compressed by a Re-Pair grammar that decodes any document on its own.

A shard file is a sequence of blocks. Each block holds a run of documents in
ascending id order::

    magic      8 bytes   b"REPAIR01"
    counts     7 x u64   documents, rules, symbols, tokens, first rule, bytes of a symbol, end id
    doc_ids    i64 x documents
    has_id     u8  x documents        0 where the id is NULL
    symbol_end u64 x documents        end of each document's symbols
    token_end  u64 x documents        end of each document's tokens
    rules      u32 x 2 x rules        what a rule's symbol stands for
    expansion  u32 x rules            how many tokens that is in the end
    symbols    u16 or u32 x symbols

All numbers are little-endian. Symbols below ``first rule`` - 1 are token ids,
``first rule`` - 1 is the end of a document, and higher ones are rules.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import batched, islice
from typing import BinaryIO
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from wagewise.llm import files
from wagewise.llm.shared import pieces, stored, words
from wagewise.session import job_dir

MAGIC = b"REPAIR01"


#: What the tokenizer takes apart ahead of its merges: short forms, runs of letters, single digits, runs of anything else.
#: Each of these parts ends in a token with an end mark. Line ends part the words of a list.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and merges nothing beyond the ``PARTS`` of a word.

    Every different word of a batch is looked up once, and every different part
    of unknown words is encoded once. Up to ``most`` words and as many parts are
    remembered, about 50 MB.
    """

    def __init__(self, path: str, most: int = 100_000):
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Parts need not be taken apart again.
        self.tokenizer.normalizer = normalizers.Lowercase()
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.most = most
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text, without special tokens; a NULL text has none."""
        codes, ids, sizes, ends = self.by_word(texts)
        tokens, token_ends = strung(np.frombuffer(b"".join(ids), "<u4"), sizes, codes)
        return np.split(tokens, np.concatenate([[0], token_ends])[ends[:-1]])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of every text, without stringing them together."""
        codes, _, sizes, ends = self.by_word(texts)
        return np.diff(np.concatenate([[0], np.cumsum(sizes[codes])])[ends], prepend=0)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Word number of every word, ids of each different word and how many, and the end of each text's words."""
        # Tokens such as an end mark are found in texts as they are written, so their words stay whole.
        marked = any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.added)
        codes, distinct, ends = words(texts if marked else pc.ascii_lower(texts))
        ids = list(map(self.words.get, distinct))
        new = [k for k, found in enumerate(ids) if found is None]
        room = max(0, self.most - len(self.words))
        for k, found in zip(new, self.learn([distinct[k].lower() if marked and distinct[k].isascii() else distinct[k] for k in new])):
            ids[k] = found
        if marked:
            for k, word in enumerate(distinct):
                if any(token in word for token in self.added):
                    ids[k] = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if not marked:
            self.words.update((distinct[k], ids[k]) for k in new[:room])
        return codes, ids, np.fromiter(map(len, ids), np.int64, len(ids)) // 4, ends

    def learn(self, new: list[str]) -> Iterator[bytes]:
        """Ids, as bytes, of each of the words ``new``."""
        # Composed and with small letters as the tokenizer has them: both can turn a letter into a letter and a mark.
        found = PARTS.findall(normalize("NFC", "\n".join(new)).replace("\u0130", "i\u0307"))
        known = self.encode_parts(set(found).difference(self.parts, "\n"))
        start = 0
        for at in [*(k for k, part in enumerate(found) if part == "\n"), len(found)][:len(new)]:
            yield b"".join([known[part] if part in known else self.parts[part] for part in found[start:at]])
            start = at + 1
        self.parts.update(islice(known.items(), max(0, self.most - len(self.parts))))

    def encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Ids, as bytes, of each of ``parts``, of which a thousand are encoded as one text."""
        found: dict[str, bytes] = {}
        groups = list(batched(parts, 1_000))
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, ids in zip(groups, (np.array(e.ids, "<u4") for e in encoded)):
            raw, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_part[ids]) + 4).tolist()
            found.update((part, raw[a:b]) for part, a, b in zip(group, [0, *ends[:-1]], ends, strict=True))
        return found

    @cached_property
    def whole(self) -> Tokenizer:
        """The tokenizer as it is, for the rare words that hold one of its added tokens."""
        return Tokenizer.from_file(self.path)

    @property
    def size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)


def strung(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String sequences together in the order of ``codes``; returns them and where each one ends.

    ``values`` holds all sequences in a row, sequence ``k`` with ``sizes[k]`` values.
    """
    counts = sizes[codes]
    ends = np.cumsum(counts)
    at = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + counts, counts)
    at += np.arange(len(at))
    return values[at], ends


@cache
def encoder_of(path: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share, with the words they have met."""
    return WordEncoder(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of token ids of ``text``, as BIGINT, without special tokens; a NULL text has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = encoder_of(tokenizer)
        parts = pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 3_000_000)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(encoder.count(p.column("text")) for p in parts)]))

    return count(text)


def compress(symbols: np.ndarray, first: int, least: int = 32, at_once: int = 2_000,
             most: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by rules: (symbols, rules).

    Rule ``k`` has the symbol ``first + k``. Each round counts all pairs and
    replaces the most frequent ones together, chosen so that no symbol is the
    left half of one and the right half of another: then no two occurrences
    overlap. A symbol that closes a document, as ``first - 1`` does, is never a
    left half, so no rule reaches into the next one. It ends when no pair occurs
    ``least`` times, a round shortens the text by under 1 %, or there are
    ``most`` symbols.
    """
    rules: list[tuple[int, int]] = []
    closes = np.zeros(max(most, first), bool)
    closes[first - 1] = True
    kind = np.uint32 if most <= 1 << 16 else np.uint64
    symbols = symbols.astype(kind)
    while len(symbols) > 1 and first + len(rules) < most:
        size = first + len(rules)
        pairs = symbols[:-1] * kind(size) + symbols[1:]
        ordered = np.sort(pairs[~closes[symbols[:-1]]])
        bounds = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        counts = np.diff(bounds)
        frequent = np.flatnonzero(counts >= least)
        if len(frequent) > 4 * at_once:
            frequent = frequent[np.argpartition(-counts[frequent], 4 * at_once)[:4 * at_once]]
        ranked = ordered[bounds[frequent[np.lexsort((ordered[bounds[frequent]], -counts[frequent]))]]]
        lefts: dict[int, int] = {}
        rights: dict[int, int] = {}
        chosen = []
        for pair in ranked.tolist():
            a, b = divmod(pair, size)
            if a != b and a not in rights and b not in lefts:
                chosen.append((lefts.setdefault(a, len(lefts) + 1), rights.setdefault(b, len(rights) + 1), a, b))
                if len(chosen) == min(at_once, most - size):
                    break
        if not chosen:
            break
        left, right = np.zeros(size, np.int32), np.zeros(size, np.int32)
        left[list(lefts)], right[list(rights)] = list(lefts.values()), list(rights.values())
        rule = np.full((len(lefts) + 1, len(rights) + 1), -1, np.int32)
        for k, (i, j, a, b) in enumerate(chosen):
            rule[i, j] = size + k
            closes[size + k] = closes[b]
            rules.append((a, b))
        found = rule[left[symbols[:-1]], right[symbols[1:]]]
        at = np.flatnonzero(found >= 0)
        symbols[at] = found[at]
        symbols = np.delete(symbols, at + 1)
        if len(at) < 0.01 * len(symbols):
            break
    return symbols, np.array(rules, np.int64).reshape(-1, 2)


def expansions(rules: np.ndarray, first: int) -> np.ndarray:
    """Number of tokens that each rule stands for."""
    sizes = [1] * first
    for a, b in rules.tolist():
        sizes.append(sizes[a] + sizes[b])
    return np.array(sizes[first:], np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """Undo the rules."""
    symbols = symbols.astype(np.int64)
    while (deep := symbols >= first).any():
        places = np.cumsum(deep + 1) - deep - 1
        out = np.empty(len(symbols) + deep.sum(), np.int64)
        out[places] = np.where(deep, 0, symbols)
        pairs = rules[symbols[deep] - first]
        out[places[deep]], out[places[deep] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def write_block(out: BinaryIO, doc_ids: list[int | None], texts: list[np.ndarray], first: int, end_id: int) -> None:
    """Compress documents' ids and append them as one block."""
    end = np.array([first - 1])
    symbols, rules = compress(np.concatenate([x for text in texts for x in (text, end)]), first)
    width = 2 if first + len(rules) <= 1 << 16 else 4
    tokens = np.cumsum([len(t) + 1 for t in texts])
    out.write(MAGIC)
    for array, kind in (
        ([len(doc_ids), len(rules), len(symbols), tokens[-1], first, width, end_id], "<u8"),
        ([d or 0 for d in doc_ids], "<i8"), ([d is not None for d in doc_ids], "u1"),
        (np.flatnonzero(ends_document(symbols, rules, first)) + 1, "<u8"), (tokens, "<u8"),
        (rules, "<u4"), (expansions(rules, first), "<u4"), (symbols, f"<u{width}"),
    ):
        out.write(np.asarray(array).astype(kind).tobytes())


def ends_document(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """Whether each symbol is, or ends in, the end of a document."""
    last = [*range(first)]
    for _, b in rules.tolist():
        last.append(last[b])
    return np.array(last)[symbols] == first - 1


class Block:
    """One block of a shard file; decodes single documents."""

    def __init__(self, stream: BinaryIO):
        take = lambda kind, n: np.frombuffer(stream.read(np.dtype(kind).itemsize * int(n)), kind)
        documents, rules, symbols, self.tokens, self.first, width, self.end_id = map(int, take("<u8", 7))
        ids, known = take("<i8", documents), take("u1", documents)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known)]
        self.symbol_end, self.token_end = take("<u8", documents), take("<u8", documents)
        self.rules = take("<u4", 2 * rules).reshape(-1, 2).astype(np.int64)
        self.expansion, self.symbols = take("<u4", rules), take(f"<u{width}", symbols)

    def document(self, k: int) -> np.ndarray:
        """Ids of the block's ``k``-th document, its end id included."""
        start = int(self.symbol_end[k - 1]) if k else 0
        ids = expand(self.symbols[start:int(self.symbol_end[k])], self.rules, self.first)
        ids[-1] = self.end_id
        return ids.astype("<u4")

    def documents(self) -> list[np.ndarray]:
        """Ids of all documents in sequence; every rule is expanded once for all of them."""
        rules = expand(np.arange(self.first, self.first + len(self.rules)), self.rules, self.first)
        ids, _ = strung(np.concatenate([np.arange(self.first), rules]).astype("<u4"),
                        np.concatenate([np.ones(self.first, np.int64), self.expansion]), self.symbols)
        ends = self.token_end.astype(np.int64)
        ids[ends - 1] = self.end_id
        return np.split(ids, ends[:-1])


def blocks(stream: BinaryIO) -> Iterator[Block]:
    """The blocks of a shard file, in sequence."""
    while magic := stream.read(len(MAGIC)):
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        yield Block(stream)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                 end_id: int = 1, block_tokens: int = 1_000_000) -> DataFrame:
    """Encode every text and write the ids in ascending document order; returns (path, part, tokens).

    Documents are dealt by range of their ids, so the files, in order of
    ``part``, hold the corpus in sequence. NULL ids come first; a NULL text
    has the end id only.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        first = encoder.size + 1
        path, out = files.create(folder, ".repair")
        ids, texts, held, total = [], [], 0, 0
        with out:
            for batch in pieces(batches, "text"):
                for doc_id, found in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"))):
                    ids.append(doc_id)
                    texts.append(found)
                    held += len(found) + 1
                    if held >= block_tokens:
                        write_block(out, ids, texts, first, end_id)
                        ids, texts, held, total = [], [], 0, total + held
            if ids:
                write_block(out, ids, texts, first, end_id)
        yield pa.RecordBatch.from_pydict({"path": [path], "part": [TaskContext.get().partitionId()], "tokens": [total + held]},
                                         pa.schema([("path", pa.string()), ("part", pa.int64()), ("tokens", pa.int64())]))

    os.stat(tokenizer)
    folder = files.shared(docs.sparkSession, folder)
    # Rows of one id, or without any, are spread by their texts.
    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(write, "path string, part long, tokens long"), "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            start = row["start"]
            with files.read(row["path"]) as stream:
                for block in blocks(stream):
                    ends = block.token_end.astype(np.int64)
                    sizes = np.diff(ends, prepend=0)
                    sums = [crc32(ids) for ids in block.documents()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block.doc_ids, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    start += int(ends[-1])

    return (placed.repartition(max(1, shards.count()), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_and_read(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the corpus to fresh shards in the session's shared folder and read them back."""
    return read_shards(write_shards(docs, job_dir(docs.sparkSession, "tokens"), tokenizer))
