"""Language of a text from the n-grams that each language is known to use.

For each language, the four-byte letter sequences that make up at least a
hundred-thousandth of its training text go into a Bloom filter.  The
filters of all languages are stored bit by bit side by side: the word at a
position says which languages have that bit set.  Combining the words at an
n-gram's three positions gives all languages that know it at once.  A
text's language is the one that knows most of its n-grams, after taking off
what its filter lets through by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.tables import stored
from tillroll.llm.text import LOWER, Slice, map_arrow, mix, slices

GRAM = 4
# No more than 1 / MIN_SHARE n-grams of a language can reach this share, which bounds the filters.
MIN_SHARE = 1e-5
HASHES = 3
BITS_PER_GRAM = 8
UNKNOWN = "und"
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LETTER = _ASCII_LETTER | (np.arange(256) >= 128)


def grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The four-byte sequences of each row, lower case, anything but letters as a space; and their rows."""
    if len(part.data) < GRAM:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    letters = np.where(_LETTER[part.data], LOWER[part.data], 32).astype(np.uint64)
    n = len(letters) - GRAM + 1
    code = letters[:n] << np.uint64(24) | letters[1:n + 1] << np.uint64(16) | letters[2:n + 2] << np.uint64(8) | letters[3:]
    row = np.repeat(np.arange(part.stop - part.start), np.diff(part.offsets))
    # Within one text, and with at least two letters in the middle or at either end.
    whole = (row[:n] == row[GRAM - 1:]) & ((letters[1:n + 1] != 32) | (letters[2:n + 2] != 32))
    return code[whole], row[:n][whole]


def gram_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and their number ``n``, summed within each batch."""
    def counted(batch: pa.RecordBatch):
        langs = batch.column("lang").dictionary_encode()
        of_row, names = langs.indices.to_numpy().astype(np.uint64), langs.dictionary
        keys, sums = [], []
        for part in slices(batch.column("text")):
            code, row = grams(part)
            key, number = np.unique(code | of_row[part.start:part.stop][row] << np.uint64(32), return_counts=True)
            keys.append(key)
            sums.append(number)
        key, where = np.unique(np.concatenate(keys), return_inverse=True)
        number = np.bincount(where, np.concatenate(sums), len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([names.take(pa.array((key >> np.uint64(32)).astype(np.int32))),
                                          pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(number)], ["lang", "gram", "n"])

    return map_arrow(texts.select("lang", "text"), counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilters:
    """Bit-sliced Bloom filters: ``table[w, p]`` has bit ``l`` if language ``64 * w + l`` has position ``p`` set."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray):
        self.langs = langs
        most = int(np.bincount(lang).max()) if len(lang) else 1
        self.size = 1 << int(np.ceil(np.log2(max(1024, BITS_PER_GRAM * most))))
        self.table = np.zeros((-(-max(1, len(langs)) // 64), self.size), np.uint64)
        for place in self.positions(gram.astype(np.uint64)):
            np.bitwise_or.at(self.table, (lang // 64, place), np.uint64(1) << (lang % 64).astype(np.uint64))
        fill = np.array([self.has(self.table, i).mean() for i in range(len(langs))])
        self.by_chance = fill ** HASHES

    def positions(self, gram: np.ndarray):
        return ((mix(gram, seed) % np.uint64(self.size)).astype(np.int64) for seed in range(1, HASHES + 1))

    @staticmethod
    def has(words: np.ndarray, lang: int) -> np.ndarray:
        return (words[lang // 64] >> np.uint64(lang % 64) & np.uint64(1)).astype(bool)

    def shares(self, part: Slice) -> np.ndarray:
        """For each row and language, the share of the row's n-grams that the language knows, net of chance."""
        code, row = grams(part)
        known = None
        for place in self.positions(code):
            known = self.table[:, place] if known is None else known & self.table[:, place]
        rows = part.stop - part.start
        total = np.maximum(1, np.bincount(row, minlength=rows))
        hits = np.stack([np.bincount(row[self.has(known, i)], minlength=rows) for i in range(len(self.langs))], 1)
        return np.clip((hits / total[:, None] - self.by_chance) / (1 - self.by_chance), 0, 1)


def learn(texts: DataFrame) -> LanguageFilters:
    """Filters from ``texts(lang, text)``; rows without a language are left out.  The commonest language comes first."""
    counts = stored(gram_counts(texts.filter("lang is not null")), "gram-counts")
    total = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    kept = counts.join(bounded_broadcast(total), "lang").filter(F.col("n") >= MIN_SHARE * F.col("all")).select("lang", "gram").toArrow()
    order = [r["lang"] for r in total.orderBy(F.desc("all"), "lang").collect()]
    lang = pc.index_in(kept.column("lang"), pa.array(order, pa.string())).to_numpy().astype(np.int64)
    return LanguageFilters(order, lang, kept.column("gram").to_numpy())


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row.

    A text that is null or has no letter is ``und`` with score 0.  On a tie
    the language with more training text wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def identified(batch: pa.RecordBatch):
        known = shared.value
        for part in slices(batch.column("text")):
            rows = part.stop - part.start
            best, score = np.full(rows, -1), np.zeros(rows)
            if known.langs:
                share = known.shares(part)
                best, score = share.argmax(1), share.max(1)
            plain = np.concatenate([[0], np.cumsum(_ASCII_LETTER[part.data])])[part.offsets]
            for row in np.flatnonzero(plain[1:] == plain[:-1]):
                text = part.data[part.offsets[row]:part.offsets[row + 1]].tobytes().decode()
                if not any(map(str.isalpha, text)):
                    best[row], score[row] = -1, 0
            names = [known.langs[i] if i >= 0 else UNKNOWN for i in best]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.start, rows), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), identified, "doc_id long, lang_pred string, score double")
