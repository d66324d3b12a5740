"""SentencePiece encoding and decoding with one pass over shared word beginnings.

A text becomes marked words: spaces are written as the mark U+2581, and a
word takes the marks before it along.  No piece of the vocabulary holds a
mark after another character, so marked words can be encoded one by one,
and each distinct word only once.  Sorted, the distinct words are a trie
in depth-first order: from one word to the next, the forward table up to
their common beginning stays valid and only the rest is computed.

The model is of the byte-pair kind, whose encoding is not the
highest-scoring path of a plain Viterbi search.  The forward table
therefore keeps, for each prefix, the last piece of its encoding.  That
piece is the only one for which the encoding of what comes before it and
the piece itself stand side by side without merging across the border.
"""

from __future__ import annotations

import itertools
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import map_arrow, slices
from tillroll.llm.vocabularies import PIECES, vocabulary_path

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Distinct words, and characters of them, that a task remembers from one batch to the next.
REMEMBERED = 150_000
REMEMBERED_CHARS = 4 << 20
# Words are gathered for one trie from so much text.
TRIE_BYTES = 4 << 20
NO_MERGE = 1 << 30


class PieceModel:
    """Pieces in order of merging, and for each piece the two that merged into it."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {model.id_to_piece(i): i for i in range(size) if model.is_byte(i)}
        self.surface = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                        else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # Pieces are numbered by rank here: single characters first, then merges from the best score down.
        normal.sort(key=lambda i: (len(model.id_to_piece(i)) > 1, -model.get_score(i), i))
        self.ids = normal
        self.pieces = [model.id_to_piece(i) for i in normal]
        self.rank = {piece: r for r, piece in enumerate(self.pieces)}
        self.halves: list[tuple[int, int]] = []
        self.merges: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.suffixes: dict = {}
        for r, piece in enumerate(self.pieces):
            parts = self._halves(piece)
            self.halves.append(parts or (r, r))
            if parts:
                self.merges[parts] = r
            if parts or len(piece) == 1:
                node = self.suffixes
                for character in reversed(piece):
                    node = node.setdefault(character, {})
                node[""] = r
        self.forget()

    def _halves(self, piece: str) -> tuple[int, int] | None:
        """The last two pieces left when ``piece`` is merged from its characters; none if merging stops early."""
        parts = [self.rank.get(c, -1) for c in piece]
        while len(parts) > 2:
            merged = [self.rank.get(self.pieces[a] + self.pieces[b], NO_MERGE) if a >= 0 <= b else NO_MERGE
                      for a, b in itertools.pairwise(parts)]
            best = min(merged)
            if best == NO_MERGE:
                return None
            at = merged.index(best)
            parts[at:at + 2] = [best]
        return tuple(parts) if len(parts) == 2 and min(parts) >= 0 else None

    def stand_together(self, left: int, right: int) -> bool:
        """Whether encoding ``left`` and ``right`` as one string gives back these two pieces.

        Taken apart from the latest merge to the earliest, no two parts that
        meet at the border may merge sooner than the parts around them did.
        """
        limit = NO_MERGE
        while True:
            if self.merges.get((left, right), NO_MERGE) < limit:
                return False
            inner_left, inner_right = self.halves[left][1], self.halves[right][0]
            if inner_left == left and inner_right == right:
                return True
            if inner_right == right or (inner_left != left and left > right):
                limit, left = left, inner_left
            else:
                limit, right = right + 1, inner_right

    def encode_words(self, distinct: Iterable[str]) -> dict[str, bytes]:
        """Piece ids of each word, as 32-bit integers in a row."""
        suffixes, fits, ids, length = self.suffixes, self.fits, self.ids, [len(p) for p in self.pieces]
        out, before = {}, ""
        # For each prefix length: the last piece of the prefix's encoding (-1: a character that no piece has).
        last = [0]
        for word in sorted(distinct):
            common, shorter = 0, min(len(word), len(before))
            while common < shorter and word[common] == before[common]:
                common += 1
            del last[common + 1:]
            for end in range(common + 1, len(word) + 1):
                node, at, found = suffixes, end, []
                while at:
                    node = node.get(word[at - 1])
                    if node is None:
                        break
                    at -= 1
                    if "" in node:
                        found.append((at, node[""]))
                piece = -1
                for at, candidate in reversed(found):
                    if not at or last[at] < 0:
                        piece = candidate
                        break
                    pair = (last[at], candidate)
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.stand_together(*pair)
                    if fit:
                        piece = candidate
                        break
                last.append(piece)
            found, end = [], len(word)
            while end:
                piece = last[end]
                if piece < 0:
                    found.extend(self.bytes[f"<0x{b:02X}>"] for b in reversed(word[end - 1].encode()))
                    end -= 1
                else:
                    found.append(ids[piece])
                    end -= length[piece]
            out[word] = array("i", found[::-1]).tobytes()
            before = word
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        texts = [MARK + t.replace(" ", MARK) if t else "" for t in texts]
        distinct: set[str] = set()
        for text in texts:
            distinct.update(MARKED_WORD.findall(text))
        new = distinct.difference(self.words)
        self.chars += sum(map(len, new))
        if len(self.words) + len(new) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.words, new, self.chars = {}, distinct, sum(map(len, distinct))
        if len(self.fits) > 2 * REMEMBERED:
            self.fits = {}
        self.words |= self.encode_words(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, MARKED_WORD.findall(text))), np.int32) for text in texts]

    def forget(self) -> None:
        """Free the words: the process goes on to other tasks.  Which pieces fit together stays known."""
        self.words: dict[str, bytes] = {}
        self.chars = 0

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``piece_ids`` for each row of ``documents``; none for a null or empty text."""
    model = model or vocabulary_path(PIECES)

    def encoded(batch: pa.RecordBatch):
        for part in slices(batch.column("text"), TRIE_BYTES):
            rows = batch.slice(part.start, part.stop - part.start)
            ids = piece_model(model).encode([t or "" for t in rows.column("text").to_pylist()])
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(bounds, np.concatenate(ids))],
                                             ["doc_id", "piece_ids"])

    def over(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                yield from encoded(batch)
        piece_model(model).forget()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(over, "doc_id long, piece_ids array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` of its ``piece_ids``.

    The text is the one that was encoded, except that U+2581 comes back as
    a space; an empty text comes back for a null one.
    """
    model = model or vocabulary_path(PIECES)

    def decoded(batch: pa.RecordBatch):
        ids = batch.column("piece_ids")
        bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        texts = [piece_model(model).decode(values[a:b]) for a, b in itertools.pairwise(bounds.tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return map_arrow(encoded, decoded, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in encoded.schema)}, text string")
