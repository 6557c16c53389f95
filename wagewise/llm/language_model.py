"""Language-model scores from a hidden Markov model trained over the whole corpus.

Words are emitted in two steps: a hidden state emits a word class, and the
class emits the word by its frequency. Frequent words have classes of their
own; the others share classes by hash. The model's tables are therefore of
fixed size, while word counts, which grow with the corpus, stay in a table
that the documents' rarer words are joined with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.shared import pieces, stored

#: At most so many words have classes of their own, and the other words share so many by hash.
OWN, SHARED = 16_384, 4_096
#: At most so many frequent words are sent to every task with their counts.
FREQUENT = 131_072
#: The class that holds only the end of a text, and one that fills up short rows and changes nothing.
END, FILL = OWN + SHARED, OWN + SHARED + 1


def text_words(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z in lower case."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over the texts of ``docs``, counted within every task before the shuffle."""
    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in pieces(batches, "text"):
            for text in batch.column("text"):
                counts.update(text_words(text.as_py()))
            if len(counts) > 300_000:
                yield table(counts)
                counts.clear()
        yield table(counts)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Word statistics of bounded size: totals, frequent words, and what the shared classes hold."""

    tokens: int
    distinct: int
    texts: int
    #: Frequent words, those with classes of their own first, and their counts.
    words: list[bytes]
    counts: np.ndarray
    own: int
    #: Tokens and different words of each shared class.
    shared: np.ndarray

    def base(self, count: np.ndarray | float) -> np.ndarray:
        """Log10 probability of a token by its count alone."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def classes(self) -> np.ndarray:
        """Share of each class in the training tokens, never 0."""
        counts = np.zeros(FILL)
        counts[:self.own], counts[OWN:END], counts[END] = self.counts[:self.own], self.shared[:, 0], self.texts
        return (counts + 0.5) / (counts + 0.5).sum()


def shared_class(word: Column) -> Column:
    return F.crc32(word) % SHARED


def lexicon(vocabulary: DataFrame, texts: int) -> Lexicon:
    """Gather from (word, n) what every task needs; nothing of it grows with the vocabulary."""
    level = F.floor(8 * F.log2("n"))
    levels = sorted(vocabulary.groupBy(level.alias("level")).agg(F.count("*"), F.sum("n")).collect(), reverse=True)
    sizes = np.cumsum([words for _, words, _ in levels])
    least = lambda most: min((row[0] for row, size in zip(levels, sizes) if size <= most), default=1 << 30)
    known = sorted(((n, word) for word, n in vocabulary.where(level >= least(FREQUENT)).collect()), reverse=True)
    own = int(sizes[sum(sizes <= OWN) - 1]) if len(sizes) and sizes[0] <= OWN else 0
    shared = np.zeros((SHARED, 2))
    for place, tokens, words in (vocabulary.where(level < least(OWN)).groupBy(shared_class(F.col("word")))
                                 .agg(F.sum("n"), F.count("*")).collect()):
        shared[place] = tokens, words
    return Lexicon(sum(n for _, _, n in levels) + texts, (int(sizes[-1]) if len(sizes) else 0) + bool(texts), texts,
                   [bytes(w) for _, w in known], np.array([n for n, _ in known], float), own, shared)


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add to each text its classes, scores of its frequent words, and its other words as ``rare``."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, within double, classes binary, rare array<binary>"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex: Lexicon = sent.value
        place = {word: i for i, word in enumerate(lex.words)}
        class_of = np.arange(len(lex.words) + 1)
        class_of[lex.own:-1] = [OWN + crc32(w) % SHARED for w in lex.words[lex.own:]]
        base = np.append(lex.base(lex.counts), 0.0)
        within = np.zeros(len(lex.words) + 1)
        tokens, distinct = lex.shared[class_of[lex.own:-1] - OWN].T
        within[lex.own:-1] = np.log10((lex.counts[lex.own:] + 0.5) / (tokens + 0.5 * (distinct + 1)))
        end = float(lex.base(lex.texts))
        for batch in pieces(batches, "text"):
            rows = []
            for text in batch.column("text"):
                words = text_words(text.as_py())
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                unknown = np.flatnonzero(at < 0)
                rare = [words[i] for i in unknown.tolist()]
                classes = np.append(class_of[at], END).astype("<u2")
                classes[unknown] = [OWN + crc32(w) % SHARED for w in rare]
                rows.append((len(words) + 1, len(words) - len(rare) + (lex.texts > 0), base[at].sum() + end,
                             within[at].sum(), classes.tobytes(), rare))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                                                                  pa.binary(), pa.list_(pa.binary())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "base", "within", "classes", "rare"])

    return docs.mapInArrow(each, schema).withColumn("row", F.monotonically_increasing_id())


def rare_scores(encoded: DataFrame, vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Scores of each row's rare words, by their exact counts: (row, rare_known, rare_base, rare_within)."""
    shared = encoded.sparkSession.createDataFrame(
        [(i, float(n), float(v)) for i, (n, v) in enumerate(lexicon.shared)], "place long, tokens double, distinct double")
    count = F.coalesce("n", F.lit(0)) + 0.5
    return (encoded.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
            .withColumn("place", shared_class(F.col("word"))).join(F.broadcast(shared), "place")
            .groupBy("row").agg(
                F.count("n").alias("rare_known"),
                F.sum(F.log10(count / (lexicon.tokens + 0.5 * (lexicon.distinct + 1)))).alias("rare_base"),
                F.sum(F.log10(count / (F.col("tokens") + 0.5 * (F.col("distinct") + 1)))).alias("rare_within")))


@dataclass
class Model:
    """Start, transition and class emission probabilities; ``emit`` has a row for each class and one of ones."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(shares: np.ndarray, states: int, seed: int) -> Model:
    """States that stay for a while and emit randomly different mixes of the classes."""
    noise = np.random.default_rng(seed).lognormal(0, 1, (len(shares), states))
    emit = shares[:, None] * noise
    return Model(np.full(states, 1 / states), 0.9 * np.eye(states) + 0.1 / states,
                 np.vstack([emit / emit.sum(0), np.ones(states)]))


def expected_counts(rows: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of equally long rows of classes: (starts, moves, emissions)."""
    steps, states = rows.shape[1], len(model.start)
    emit = model.emit[rows.T]
    forward, scale = np.empty_like(emit), np.empty(emit.shape[:2] + (1,))
    now = model.start * emit[0]
    for t in range(steps):
        if t:
            now = (forward[t - 1] @ model.move) * emit[t]
        scale[t] = now.sum(1, keepdims=True)
        forward[t] = now / scale[t]
    moves, backward = np.zeros((states, states)), np.ones_like(forward[0])
    for t in range(steps - 1, 0, -1):
        ahead = emit[t] * backward / scale[t]
        real = rows[:, t] != FILL
        moves += forward[t - 1][real].T @ ahead[real]
        forward[t] *= backward
        backward = ahead @ model.move.T
    forward[0] *= backward
    flat = rows.T.ravel()
    emissions = np.stack([np.bincount(flat, forward[:, :, k].ravel(), FILL + 1)[:FILL] for k in range(states)], axis=1)
    return forward[0].sum(0), moves * model.move, emissions


def train(encoded: DataFrame, shares: np.ndarray, states: int = 12, rounds: int = 6, strength: float = 1_000.0,
          length: int = 128, seed: int = 5) -> Model:
    """Fit the model to all texts of ``encoded`` by Baum-Welch.

    Texts are cut into rows of ``length`` tokens, each taken as a sequence of
    its own. Every task adds up the expected counts of its rows; their sums,
    of fixed size, make the next model. ``strength`` tokens drawn by the
    classes' overall shares are added to every state's emissions.
    """
    model = first_model(shares, states, seed)
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        sent = encoded.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((FILL + states + 1, states))
            for batch in pieces(batches, "classes", 500_000):
                texts = [np.frombuffer(c.as_py(), "<u2") for c in batch.column("classes")]
                padded = [np.pad(t, (0, -len(t) % length), constant_values=FILL) for t in texts]
                starts, moves, emissions = expected_counts(np.concatenate(padded).reshape(-1, length), sent.value)
                totals += np.vstack([emissions, moves, starts])
            seen = np.flatnonzero(totals.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in totals[seen].T)], ["cell", *names])

        sums = (encoded.select("classes").mapInArrow(count, ", ".join(["cell long", *(f"{n} double" for n in names)]))
                .groupBy("cell").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        totals = np.zeros((FILL + states + 1, states))
        totals[sums.cell] = sums[names]
        emissions = totals[:FILL] + strength * shares[:, None]
        moves, starts = totals[FILL:-1] + 1, totals[-1] + 1
        model = Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True),
                      np.vstack([emissions / emissions.sum(0), np.ones(states)]))
    return model


def likelihoods(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Exact log10 likelihood of every text's classes, by the scaled forward recursion over its whole length."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    flat = np.concatenate([texts[i] for i in order])
    result = np.zeros(len(texts))
    now = np.tile(model.start, (len(texts), 1))
    for t in range(lengths[0]):
        running = int(np.searchsorted(-lengths, -t, "left"))
        now = (now[:running] @ model.move if t else now[:running]) * model.emit[flat[starts[:running] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        result[:running] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = result
    return out


def score_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text of ``docs`` in log10.

    Trains on the documents whose id, as text, has a CRC-32 that leaves another
    rest than 1 by 5; the others are ``held_out``. Returns doc_id, held_out,
    n_tokens (words and one end), n_known (of them seen in training),
    train_tokens, base_score (by word counts alone) and score (by the model).
    A NULL text is empty: only its end is scored. A NULL id is trained on.
    """
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 1, F.lit(False))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), held_out.alias("held_out"),
                       F.col(text).cast("binary").alias("text"))
    training = rows.where("NOT held_out")
    vocabulary = stored(count_words(training), "vocabulary")
    known = lexicon(vocabulary, training.count())
    encoded = stored(encode(rows, known), "classes")
    model = train(encoded.where("NOT held_out"), known.classes())
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "classes", 4_000_000):
            found = likelihoods([np.frombuffer(c.as_py(), "<u2") for c in batch.column("classes")], sent.value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found)], ["row", "states"])

    states = encoded.select("row", "classes").mapInArrow(score, "row long, states double")
    zero = lambda name: F.coalesce(name, F.lit(0))
    return (encoded.drop("classes", "rare").join(states, "row")
            .join(rare_scores(encoded, vocabulary, known), "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("rare_known")).alias("n_known"),
                    F.lit(known.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + zero("rare_base")).alias("base_score"),
                    (F.col("states") + F.col("within") + zero("rare_within")).alias("score")))
