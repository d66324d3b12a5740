"""A hidden Markov language model over the words of a corpus.

Words are lower-cased (A-Z), and one end token closes each text.  The
most frequent tokens are symbols of their own and all others share one
symbol.  Latent states, trained by Baum-Welch, explain which symbols follow
each other; which word stands behind the shared symbol is left to smoothed
word counts.  So a text's probability is that of its symbols under the
Markov model, by the scaled forward recursion over the whole text, times
that of each word given its symbol.

Word counts cover the whole training text.  The frequent words' counts go
to every task in a table of fixed size; the rest are looked up by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.text import map_arrow, slices, words

STATES = 8
SYMBOLS = 8192
# Counts that are sent to every task.
FREQUENT = 65_536
SMOOTHING = 0.1
END = np.uint64(0x5EED)
# Expectation passes over all training text, after a warm start on a sample of at most so many texts.
PASSES = 2
WARM_TEXTS = 1500
WARM_WORDS = 2000
WARM_PASSES = 25
SEGMENT = 128


def token_stream(texts: pa.Array):
    """For each slice of rows: start, stop, token hashes with an end after each text, and the bounds of each row."""
    for part in slices(texts):
        rows = part.stop - part.start
        found = words(part)
        bounds = found.bounds(rows)
        yield part.start, part.stop, np.insert(found.hashes, bounds[1:], END), bounds + np.arange(rows + 1)


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` (its hash) and its count ``c``, summed within each batch first."""
    def counted(batch: pa.RecordBatch):
        parts = [np.unique(hashes, return_counts=True) for _, _, hashes, _ in token_stream(batch.column("text"))]
        token, where = np.unique(np.concatenate([t for t, _ in parts]), return_inverse=True)
        count = np.bincount(where, np.concatenate([c for _, c in parts]), len(token)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(count)], ["token", "c"])

    return map_arrow(texts.select("text"), counted, "token long, c long").groupBy("token").agg(F.sum("c").alias("c"))


@dataclass
class Frequent:
    """The most frequent tokens, sorted by hash, with their counts and symbols (0: the shared one)."""

    token: np.ndarray
    count: np.ndarray
    symbol: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place, and whether it is there at all."""
        if not len(self.token):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.token, hashes), len(self.token) - 1)
        return at, self.token[at] == hashes


def symbols_of(documents: DataFrame, held_out: Column, frequent: Frequent, norm: float) -> DataFrame:
    """For each row: its symbols as 16-bit integers, what frequent tokens add to its base score, and its rare tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def coded(batch: pa.RecordBatch):
        for start, stop, hashes, bounds in token_stream(batch.column("text")):
            at, known = shared.value.find(hashes)
            symbol = np.where(known, shared.value.symbol[at], 0).astype(np.uint16) if len(shared.value.token) else np.zeros(len(hashes), np.uint16)
            value = np.where(known, np.log10((shared.value.count[at] + SMOOTHING) / norm), 0.0) if len(shared.value.token) else np.zeros(len(hashes))
            rare = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
            one = lambda name: batch.column(name).slice(start, stop - start)
            binary = pa.Array.from_buffers(pa.binary(), stop - start, [None, pa.py_buffer((bounds * 2).astype(np.int32)), pa.py_buffer(symbol)])
            yield pa.RecordBatch.from_arrays(
                [one("row"), one("doc_id"), one("held_out"), pa.array(np.diff(bounds)), binary, pa.array(np.add.reduceat(value, bounds[:-1])),
                 pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1])), pa.ListArray.from_arrays(rare, hashes[~known].view(np.int64))],
                ["row", "doc_id", "held_out", "n_tokens", "symbols", "frequent_score", "frequent_known", "rare"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    return map_arrow(rows, coded, "row long, doc_id long, held_out boolean, n_tokens long, symbols binary, "
                                  "frequent_score double, frequent_known long, rare array<long>")


@dataclass
class Markov:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def random(weight: np.ndarray) -> Markov:
        """States that differ from the symbols' overall shares by chance."""
        random = np.random.default_rng(11)
        emit = weight[None, :] * random.gamma(2.0, size=(STATES, len(weight)))
        move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return Markov(np.full(STATES, 1 / STATES), move, emit / emit.sum(1, keepdims=True))

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each sequence: one step of all sequences at a time, longest first."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, longest_first = bounds[:-1][order], lengths[order]
        emit = np.ascontiguousarray(self.emit.T)
        total = np.zeros(len(order))
        state = np.broadcast_to(self.start, (len(order), STATES))
        active = len(order)
        for t in range(int(longest_first[0]) if len(order) else 0):
            while longest_first[active - 1] <= t:
                active -= 1
            state = (state[:active] @ self.move if t else state[:active]) * emit[symbols[first[:active] + t]]
            scale = state.sum(1)
            total[:active] += np.log(scale)
            state = state / scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected(self, symbols: np.ndarray, begin: np.ndarray, length: int, counts: np.ndarray) -> None:
        """Add the expected starts, moves and emissions of segments of one length to ``counts``."""
        seen = symbols[begin[:, None] + np.arange(length)]
        likely = np.ascontiguousarray(self.emit.T)[seen]
        forward, scale = np.empty_like(likely), np.empty(seen.shape)
        for t in range(length):
            now = (forward[:, t - 1] @ self.move if t else self.start) * likely[:, t]
            scale[:, t] = now.sum(1)
            forward[:, t] = now / scale[:, t, None]
        moves, back = np.zeros((STATES, STATES)), np.ones((len(seen), STATES))
        for t in range(length - 1, -1, -1):
            both = forward[:, t] * back
            ahead = likely[:, t] * back / scale[:, t, None]
            if t:
                moves += forward[:, t - 1].T @ ahead
            forward[:, t] = both
            back = ahead @ self.move.T
        width = self.emit.shape[1]
        counts[:STATES] += forward[:, 0].sum(0)
        counts[STATES:STATES * (STATES + 1)] += (moves * self.move).ravel()
        for k in range(STATES):
            at = STATES * (STATES + 1) + k * width
            counts[at:at + width] += np.bincount(seen.ravel(), forward[:, :, k].ravel(), width)

    def count(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected counts over sequences, which are cut into segments of at most 128 tokens."""
        counts = np.zeros(STATES * (STATES + 1) + self.emit.size)
        begin = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(bounds[:-1], bounds[1:])])
        length = np.minimum(SEGMENT, np.repeat(bounds[1:], -(-np.diff(bounds) // SEGMENT)) - begin)
        for size in np.unique(length):
            some = begin[length == size]
            for part in np.array_split(some, -(-len(some) // 1024)):
                self.expected(symbols, part, int(size), counts)
        return counts

    def updated(self, counts: np.ndarray, weight: np.ndarray) -> Markov:
        """The model that the counts ask for, with a little of the symbols' overall shares mixed in."""
        share = lambda x: x / x.sum(-1, keepdims=True)
        start, move = counts[:STATES] + 0.1, counts[STATES:STATES * (STATES + 1)].reshape(STATES, STATES) + 0.1
        return Markov(share(start), share(move), share(counts[STATES * (STATES + 1):].reshape(STATES, -1) + 10 * weight))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a batch in a row, and the bounds of each text."""
    values = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    return np.concatenate(values), np.concatenate([[0], np.cumsum([len(v) for v in values])])


def train(coded: DataFrame, weight: np.ndarray) -> Markov:
    """Baum-Welch: a warm start on a bounded sample, then passes over all training texts.

    Each batch sums its expected counts before they are shuffled by place.
    """
    training = coded.filter("not held_out").select("doc_id", "n_tokens", "symbols")
    sample = training.filter(F.col("n_tokens") <= WARM_WORDS).orderBy(F.xxhash64("doc_id"), "n_tokens").limit(WARM_TEXTS).select("symbols").toArrow()
    model = Markov.random(weight)
    if not len(sample):
        return model
    symbols, bounds = flat(sample.column("symbols").combine_chunks())
    for _ in range(WARM_PASSES):
        model = model.updated(model.count(symbols, bounds), weight)
    for _ in range(PASSES):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def expected(batch: pa.RecordBatch, shared=shared):
            counts = shared.value.count(*flat(batch.column("symbols")))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])

        sums = map_arrow(training.select("symbols"), expected, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(STATES * (STATES + 1) + model.emit.size)
        counts[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
        model = model.updated(counts, weight)
    return model


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of each row's text, learnt from the rows where ``held_out`` is false.

    ``base_score`` is that of smoothed word counts alone, ``score`` that of
    the Markov model.  A null or empty text is its end token only.
    """
    counts = stored(token_counts(documents.filter(~held_out)), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    norm = total + SMOOTHING * (distinct + 1)
    top = counts.orderBy(F.desc("c"), "token").limit(FREQUENT).toArrow()
    token, count = top.column("token").to_numpy().view(np.uint64), top.column("c").to_numpy()
    symbol = np.where(np.arange(len(token)) < SYMBOLS - 1, np.arange(len(token)) + 1, 0)
    order = np.argsort(token)
    frequent = Frequent(token[order], count[order], symbol[order])
    own = (count[:SYMBOLS - 1] + SMOOTHING) / norm
    weight = np.concatenate([[max(SMOOTHING / norm, 1 - own.sum())], own])
    coded = stored(symbols_of(documents, held_out, frequent, norm), "symbols")
    model = train(coded, weight)
    shared = documents.sparkSession.sparkContext.broadcast((model, np.log(weight)))

    def likelihoods(batch: pa.RecordBatch):
        model, log_weight = shared.value
        symbols, bounds = flat(batch.column("symbols"))
        gain = (model.log_likelihoods(symbols, bounds) - np.add.reduceat(log_weight[symbols], bounds[:-1])) / np.log(10)
        yield pa.RecordBatch.from_arrays([*batch.select(batch.schema.names[1:]).columns, pa.array(gain)], [*batch.schema.names[1:], "gain"])

    per_text = map_arrow(coded.select("symbols", "row", "doc_id", "held_out", "n_tokens", "frequent_score", "frequent_known"), likelihoods,
                         "row long, doc_id long, held_out boolean, n_tokens long, frequent_score double, frequent_known long, gain double")
    c = F.coalesce("c", F.lit(0))
    rare = coded.select("row", F.explode("rare").alias("token")).join(counts, "token", "left") \
        .groupBy("row").agg(F.sum(F.log10((c + SMOOTHING) / norm)).alias("rare_score"), F.sum((c > 0).cast("long")).alias("rare_known"))
    base = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))
    return per_text.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
