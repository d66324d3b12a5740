"""Quality of a text from the company its words keep.

Random indexing: every token has a fixed sparse random vector, and a
token's meaning is the sum of the vectors of its neighbours over the whole
corpus, added to a direction of its own.  A document is the mean of its tokens' vectors.
A network with one hidden layer turns that into a probability, and a
temperature fitted on labelled documents it has not seen keeps the
probability honest.

Tokens are runs of letters, whatever their case, and runs of other marks.
A word in capitals and an immediate repetition are each followed by a token
that says so.  Every token has a vector of its own.  The most frequent
tokens' vectors go to every task; the rest are looked up by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.text import IS_SPACE, LOWER, Slice, hash_runs, map_arrow, mix, runs, slices

DIMENSIONS = 32
NONZERO = 4
REACH = 2
CAPITALS, REPEATED = np.uint64(0xCA95), np.uint64(0x2E9EA7)
# A token seen so many times has half its weight.
DOUBTED = 5
# Vectors that are sent to every task, at 44 bytes each.
FREQUENT = 524_288
# Tokens seen up to so many times keep their neighbours' codes, at most 24 bytes, in place of 32 sums.
FEW = 3
WIDTHS = (np.int8, np.int16, np.int64)
# Contexts that a task holds before it passes them on.
HELD = 400_000
# Steps of a vector's bytes in a length of one.
UNIT = 100
# The network learns from at most so many labelled documents, a fifth of them for the temperature.
MAX_LABELLED = 20_000
HIDDEN = 24
STEPS = 4000
BATCH = 256
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each token in reading order."""
    letters = _LETTER[part.data]
    marks = ~letters & ~IS_SPACE[part.data]
    lower = LOWER[part.data]
    begin, end = runs(letters, part.offsets)
    word = hash_runs(lower, letters, begin, end)
    row = np.searchsorted(part.offsets, begin, "right") - 1
    capitals = begin[(end - begin > 1) & _UPPER[part.data[np.minimum(begin + 1, end - 1)]]]
    repeated = begin[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])]
    other, other_end = runs(marks, part.offsets)
    begin = np.concatenate([begin, other, capitals, repeated])
    hashed = np.concatenate([word, hash_runs(lower, marks, other, other_end), np.full(len(capitals), CAPITALS), np.full(len(repeated), REPEATED)])
    order = np.argsort(begin, kind="stable")
    return hashed[order], np.searchsorted(part.offsets, begin[order], "right") - 1


def codes(token: np.ndarray) -> np.ndarray:
    """Each token's random vector as 16 bits: place and sign of one entry in each quarter of the dimensions."""
    bits = mix(token, 17)
    return sum((bits >> np.uint64(16 * k) & np.uint64(15)) << np.uint64(4 * k) for k in range(NONZERO)).astype(np.uint16)


def binary(parts: list[tuple[np.ndarray, np.ndarray]], lengths: np.ndarray) -> pa.Array:
    """Values of ``lengths`` bytes; each part is a mask of values and their bytes, one after another."""
    data = np.empty(int(lengths.sum()), np.uint8)
    for mask, filled in parts:
        data[np.repeat(mask, lengths)] = filled.reshape(-1).view(np.uint8)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def read_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each value, and the bytes of all."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.diff(ends), np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]


def added(owner: np.ndarray, code: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the random vectors ``code`` of each owner."""
    total = np.zeros(rows * DIMENSIONS)
    for k in range(NONZERO):
        entry = code >> np.uint16(4 * k) & np.uint16(15)
        place = owner * DIMENSIONS + k * (DIMENSIONS // NONZERO) + (entry >> np.uint16(1))
        total += np.bincount(place, np.where(entry & np.uint16(1), 1.0, -1.0), len(total))
    return total.astype(np.int64).reshape(rows, DIMENSIONS)


def context_batch(token: np.ndarray, n: np.ndarray, near: np.ndarray, near_bytes: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """``token``, ``n`` and ``context``: the neighbours' codes of tokens seen at most ``FEW`` times, the sums of others.

    Sums take one, two or eight bytes a dimension, as they need; codes always take fewer bytes in all.
    """
    most = np.zeros(len(token), np.int64)
    most[n > FEW] = np.abs(sums).max(1, initial=0)
    size = np.where(n <= FEW, 0, np.where(most < 1 << 7, 1, np.where(most < 1 << 15, 2, 8)))
    parts = [(size == 0, near)] + [(size == kind().itemsize, sums[size[n > FEW] == kind().itemsize].astype(kind)) for kind in WIDTHS]
    context = binary(parts, np.where(size == 0, near_bytes, size * DIMENSIONS))
    return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n.astype(np.int64)), context], ["token", "n", "context"])


def context_sums(column: pa.Array) -> np.ndarray:
    """The sums that contexts stand for."""
    lengths, data = read_binary(column)
    few = lengths < DIMENSIONS
    total = added(np.repeat(np.arange(len(lengths)), np.where(few, lengths // 2, 0)), data[np.repeat(few, lengths)].view(np.uint16), len(lengths))
    for kind in WIDTHS:
        this = lengths == kind().itemsize * DIMENSIONS
        total[this] = data[np.repeat(this, lengths)].view(kind).reshape(-1, DIMENSIONS)
    return total


def contexts_in(part: Slice) -> pa.RecordBatch:
    """The contexts of one slice's tokens."""
    hashed, row = tokens(part)
    token, at, n = np.unique(hashed, return_inverse=True, return_counts=True)
    of, by = [at[:0]], [at[:0]]
    for step in range(1, REACH + 1):
        together = row[step:] == row[:-step]
        left, right = at[:-step][together], at[step:][together]
        of += [left, right]
        by += [right, left]
    of, near = np.concatenate(of), codes(token)[np.concatenate(by)]
    few = n[of] <= FEW
    order = np.argsort(of[few], kind="stable")
    often = np.cumsum(n > FEW) - 1
    return context_batch(token, n, near[few][order], 2 * np.bincount(of[few], minlength=len(token)),
                         added(often[of[~few]], near[~few], int((n > FEW).sum())))


def add_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each token of a batch ordered by token."""
    token = batch.column("token").to_numpy()
    first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    n = np.add.reduceat(batch.column("n").to_numpy(), first)
    lengths, data = read_binary(batch.column("context"))
    many = np.repeat(n > FEW, np.diff(np.append(first, len(token))))
    sums = context_sums(batch.column("context").filter(pa.array(many)))
    start = np.flatnonzero(np.append(True, token[many][1:] != token[many][:-1])) if many.any() else np.empty(0, np.int64)
    sums = np.add.reduceat(sums, start, axis=0) if len(start) else sums
    # Codes of one token lie side by side already.
    return context_batch(token[first], n, data[np.repeat(~many, lengths)], np.add.reduceat(lengths, first), sums)


def one_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def add_up(df: DataFrame, key: str, add, *order) -> DataFrame:
    """One row for each ``key``: ``add(batch)`` merges the neighbouring rows of a key within a batch.

    Rows are ordered by ``key``, then ``order``, so a task holds one batch whatever the size of its keys.
    """
    def over(batches):
        last = None
        for batch in batches:
            if batch.num_rows:
                whole = add(one_batch([last, batch]) if last else batch)
                yield whole.slice(0, whole.num_rows - 1)
                last = whole.slice(whole.num_rows - 1)
        if last:
            yield last

    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(over, df.schema)


def token_contexts(documents: DataFrame) -> DataFrame:
    """``token`` (its hash), its count ``n`` and ``context``, the packed sum of its neighbours' random vectors.

    Each task adds up its own, about ``HELD`` rows at a time, before they are shuffled by token.
    """
    def merged(held):
        batch = one_batch(held)
        return add_contexts(batch.take(pa.array(np.argsort(batch.column("token").to_numpy(), kind="stable"))))

    def neighbours(batches):
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch.column("text")):
                found = contexts_in(part)
                if found.num_rows:
                    held.append(found)
                    rows += found.num_rows
                if rows > HELD:
                    held = [merged(held)]
                    rows = held[0].num_rows
                    if rows > HELD // 2:
                        yield held.pop()
                        rows = 0
        if held:
            yield merged(held)

    return add_up(documents.select("text").mapInArrow(neighbours, "token long, n long, context binary"), "token", add_contexts)


def token_vectors(contexts: pa.RecordBatch, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Direction of each token's context, added to a random one of its own, in bytes; and its weight.

    Frequent tokens weigh less, and so do tokens too rare for their neighbours to say much.
    """
    context = context_sums(contexts.column("context")).astype(float)
    bits = mix(contexts.column("token").to_numpy().view(np.uint64), 29)[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64)
    own = np.where(bits & np.uint64(1), 1.0, -1.0) / np.sqrt(DIMENSIONS)
    unit = context / np.maximum(1e-9, np.linalg.norm(context, axis=1, keepdims=True))
    n = contexts.column("n").to_numpy()
    return np.rint((unit + own) * UNIT).astype(np.int8), (n / (n + DOUBTED) / np.sqrt(1 + 50 * n / max(1, total)) / UNIT).astype(np.float32)


def vector_array(vectors: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, DIMENSIONS, np.int32), vectors.ravel())


def same_length(values: np.ndarray) -> pa.Array:
    """Rows of an array as binary values."""
    return binary([(np.ones(len(values), bool), values)], np.full(len(values), values.itemsize * DIMENSIONS))


def add_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each document of a batch ordered by ``row``: the weighted sum of its vectors of bytes or floats."""
    row = batch.column("row").to_numpy()
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    lengths, data = read_binary(batch.column("vector"))
    vectors = np.empty((len(row), DIMENSIONS))
    for kind in (np.int8, np.float32):
        this = lengths == kind().itemsize * DIMENSIONS
        vectors[this] = data[np.repeat(this, lengths)].view(kind).reshape(-1, DIMENSIONS)
    vectors *= batch.column("weight").to_numpy()[:, None]
    kept = batch.take(pa.array(first))
    return pa.RecordBatch.from_arrays(
        [*(kept.column(name) for name in ("row", "doc_id", "n_tokens")), pa.array(np.ones(len(first), np.float32)),
         same_length(np.add.reduceat(vectors, first, axis=0).astype(np.float32))], batch.schema.names)


def least_frequent(contexts: DataFrame) -> int:
    """The count from which on at most ``FREQUENT`` tokens are as frequent, found from a few hundred levels of counts."""
    levels = contexts.groupBy(F.floor(20 * F.log("n"))).agg(F.min("n").alias("n"), F.count("*").alias("tokens")).collect()
    least, tokens = 1 << 62, 0
    for level in sorted(levels, key=lambda level: -level.n):
        tokens += level.tokens
        if tokens > FREQUENT:
            break
        least = level.n
    return least


def document_vectors(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``vector``, the mean over the text's tokens; zeros for a text without any."""
    contexts = stored(token_contexts(documents), "contexts")
    total = contexts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") >= least_frequent(contexts)

    def frequent_vectors(batch: pa.RecordBatch):
        direction, weight = token_vectors(batch, total)
        yield pa.RecordBatch.from_arrays([batch.column("token"), pa.array(weight), same_length(direction)], ["token", "weight", "vector"])

    top = map_arrow(contexts.filter(often), frequent_vectors, "token long, weight float, vector binary").toArrow()
    token = top.column("token").to_numpy().view(np.uint64)
    order = np.argsort(token)
    directions = np.frombuffer(b"".join(top.column("vector").to_pylist()), np.int8).reshape(-1, DIMENSIONS)
    shared = documents.sparkSession.sparkContext.broadcast((token[order], top.column("weight").to_numpy()[order], directions[order]))

    def summed(batch: pa.RecordBatch):
        known, weights, directions = shared.value
        for part in slices(batch.column("text")):
            hashed, row = tokens(part)
            rows = part.stop - part.start
            at = np.minimum(np.searchsorted(known, hashed), max(0, len(known) - 1))
            frequent = known[at] == hashed if len(known) else np.zeros(len(hashed), bool)
            total = np.zeros((rows, DIMENSIONS), np.float32)
            filled, first = np.unique(row[frequent], return_index=True)
            if len(filled):
                at = at[frequent]
                total[filled] = np.add.reduceat(directions[at] * weights[at][:, None], first, axis=0)
            # Each rare token of a document once, with its count.
            order = np.lexsort((hashed[~frequent], row[~frequent]))
            rare, of = hashed[~frequent][order], row[~frequent][order]
            first = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (of[1:] != of[:-1]))[:len(rare)])
            ends = np.searchsorted(of[first], np.arange(rows + 1)).astype(np.int32)
            times = np.diff(np.append(first, len(rare))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).slice(part.start, rows) for name in ("row", "doc_id")), pa.array(np.bincount(row, minlength=rows)), same_length(total),
                 pa.ListArray.from_arrays(ends, rare[first].view(np.int64)), pa.ListArray.from_arrays(ends, times)],
                ["row", "doc_id", "n_tokens", "vector", "rare", "times"])

    def rare_vectors(batch: pa.RecordBatch):
        direction, weight = token_vectors(batch, total)
        weight *= batch.column("times").to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(weight), same_length(direction)], ["row", "weight", "vector"])

    def mean(batch: pa.RecordBatch):
        _, data = read_binary(batch.column("vector"))
        vectors = data.view(np.float32).reshape(-1, DIMENSIONS) / np.maximum(1, batch.column("n_tokens").to_numpy())[:, None]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), vector_array(vectors.astype(np.float32))], ["doc_id", "vector"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    coded = stored(map_arrow(rows, summed, "row long, doc_id long, n_tokens long, vector binary, rare array<long>, times array<int>"), "coded")
    pairs = coded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("of")).select("row", F.col("of.rare").alias("token"), "of.times")
    rare = map_arrow(pairs.join(contexts.filter(~often), "token"), rare_vectors, "row long, weight float, vector binary")
    both = coded.select("row", "doc_id", "n_tokens", F.lit(1.0).cast("float").alias("weight"), "vector").unionByName(
        rare.withColumns({"doc_id": F.lit(None).cast("long"), "n_tokens": F.lit(0).cast("long")}))
    # A document's own row comes first: only it can have tokens.
    return map_arrow(add_up(both, "row", add_vectors, F.desc("n_tokens")), mean, "doc_id long, vector array<float>")


@dataclass
class Network:
    """Two layers of weights over standardised inputs, and the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh((x - self.mean) / self.scale @ w1 + b1)
        return (hidden @ w2 + b2)[:, 0], hidden

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x)[0] / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the rest."""
    random = np.random.default_rng(3)
    scale = x.std(0) + 1e-6 if len(x) else np.ones(x.shape[1])
    layers = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, (HIDDEN, 1)), np.zeros(1)]
    net = Network(x.mean(0) if len(x) else np.zeros(x.shape[1]), scale, layers)
    held = np.arange(len(x)) % 5 == 0
    fit_x, fit_y = x[~held], y[~held]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1 if len(fit_x) else 1):
        rows = random.integers(0, len(fit_x), BATCH)
        logit, hidden = net.logits(fit_x[rows])
        error = ((1 / (1 + np.exp(-np.clip(logit, -50, 50)))) - fit_y[rows])[:, None] / BATCH
        back = error @ layers[2].T * (1 - hidden ** 2)
        inputs = (fit_x[rows] - net.mean) / scale
        slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(0)]
        for w, m, v, g in zip(layers, first, second, slopes):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        logit, target = net.logits(x[held])[0], y[held]
        loss = lambda t: np.logaddexp(0, np.where(target == 1, -logit, logit) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for each row of ``documents``.

    ``labels(doc_id, quality)`` names the documents to learn from; null
    labels are left out.  Token vectors come from all documents.  With no
    labels at all every score is near 0.5.
    """
    pooled = stored(document_vectors(documents), "document-vectors")
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    sample = pooled.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELLED).select("vector", "quality").toArrow()
    x = sample.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS).astype(float)
    shared = documents.sparkSession.sparkContext.broadcast(train(x, sample.column("quality").to_numpy().astype(float)))

    def scored(batch: pa.RecordBatch):
        vectors = batch.column("vector").flatten().to_numpy().reshape(-1, DIMENSIONS)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.probability(vectors))], ["doc_id", "score"])

    return map_arrow(pooled, scored, "doc_id long, score double")
