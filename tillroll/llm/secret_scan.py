"""Secrets in texts: fixed patterns, and random strings that a tokenizer finds hard.

Ordinary words and identifiers are made of pieces that a byte-pair
vocabulary knows, so a token covers several characters of them.  A key or
password drawn at random is cut into tokens of one or two characters.  A
long unbroken string with few characters per token is taken for a secret,
unless it is a digest or identifier of a known form.  Letters alone need
fewer characters per token, as long compound words come close.  Where one of
the other patterns covers part of a string, the rest is tested by itself.

Kinds of spans: ``assign`` (a value given to a name such as password or
token), ``access`` (access key ids), ``hex`` (long lower-case hexadecimal
strings) and ``random``.  Positions count characters; the end is exclusive.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import LOWER, Slice, map_arrow, runs, slices
from tillroll.llm.vocabularies import BYTE_BPE, byte_encoding, vocabulary_path

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
MIN_VALUE = 8
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ACCESS = 16
MIN_HEX = 32
# Random strings: at least so long, and at most so many characters per token.
MIN_RANDOM = 20
MAX_CHARS_PER_TOKEN = 2.2
MAX_CHARS_PER_TOKEN_LETTERS = 2.0
# Forms that look random but identify something: digests by their lengths in hexadecimal, UUIDs, numbers.
KNOWN = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9+/_=-]+)")
MASK = "[secret]"
SPANS = "array<struct<kind: string, start: long, end: long>>"


def in_class(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


DIGITS = in_class("0123456789")
LETTERS = in_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = DIGITS | in_class("abcdef")
MARKS = in_class("+/_=-")
VALUE = DIGITS | LETTERS | MARKS


def long_runs(part: Slice, inside: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    begin, end = runs(inside, part.offsets)
    long = end - begin >= least
    return begin[long], end[long]


def rows_with(part: Slice, data: bytes, *names: bytes) -> set[int]:
    """Rows in which one of ``names`` may occur."""
    found = set()
    for name in names:
        at = data.find(name)
        while at >= 0:
            row = int(np.searchsorted(part.offsets, at, "right")) - 1
            found.add(row)
            at = data.find(name, int(part.offsets[row + 1]))
    return found


def outside(part: Slice, spans: dict[int, list[tuple[str, int, int]]]) -> np.ndarray:
    """Bytes that a random string may hold, without ``spans`` and one mark on either side that joins them to other strings."""
    free = VALUE[part.data]
    for row, found in spans.items():
        for _, begin, end in found:
            before, after = max(begin - 1, int(part.offsets[row])), min(end + 1, int(part.offsets[row + 1]))
            free[begin:end] = False
            free[before:begin] &= ~MARKS[part.data[before:begin]]
            free[end:after] &= ~MARKS[part.data[end:after]]
    return free


def find_spans(part: Slice, vocabulary: str) -> dict[int, list[tuple[str, int, int]]]:
    """Spans of each row that has any, in byte positions of the slice, by start and then kind."""
    spans: dict[int, list[tuple[str, int, int]]] = {}
    data = part.data.tobytes()

    def add(kind, begin, end):
        row = int(np.searchsorted(part.offsets, begin, "right")) - 1
        spans.setdefault(row, []).append((kind, int(begin), int(end)))

    for row in rows_with(part, LOWER[part.data].tobytes(), *ASSIGN_NAMES):
        for m in ASSIGN.finditer(data, part.offsets[row], part.offsets[row + 1]):
            if len(m[2]) >= MIN_VALUE:
                add("assign", *m.span())
    for row in rows_with(part, data, b"AKIA"):
        for m in ACCESS.finditer(data, part.offsets[row], part.offsets[row + 1]):
            if len(m[0]) >= MIN_ACCESS:
                add("access", *m.span())
    for begin, end in zip(*long_runs(part, HEX[part.data], MIN_HEX)):
        add("hex", begin, end)
    begin, end = long_runs(part, outside(part, spans), MIN_RANDOM)
    digits = np.concatenate([[0], np.cumsum(DIGITS[part.data])])
    letters = np.concatenate([[0], np.cumsum(LETTERS[part.data])])
    limit = np.where(digits[end] > digits[begin], MAX_CHARS_PER_TOKEN, MAX_CHARS_PER_TOKEN_LETTERS)
    lettered = letters[end] > letters[begin]
    for b, e, most in zip(begin[lettered].tolist(), end[lettered].tolist(), limit[lettered].tolist()):
        value = data[b:e].decode()
        if not KNOWN.fullmatch(value) and len(value) <= most * len(byte_encoding(vocabulary).encode_ordinary(value)):
            add("random", b, e)
    for found in spans.values():
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return spans


def scan(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``documents``; a null or empty text has no spans."""
    vocabulary = vocabulary or vocabulary_path(BYTE_BPE)

    def spans_of(batch: pa.RecordBatch):
        for part in slices(batch.column("text")):
            found = find_spans(part, vocabulary)
            out = [[] for _ in range(part.stop - part.start)]
            for row, spans in found.items():
                first = part.offsets[row]
                before = np.concatenate([[0], np.cumsum((part.data[first:part.offsets[row + 1]] & 0xC0) != 0x80)])
                out[row] = [{"kind": k, "start": int(before[b - first]), "end": int(before[e - first])} for k, b, e in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.start, part.stop - part.start), pa.array(out, kind)],
                                             ["doc_id", "spans"])

    return map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), spans_of, f"doc_id long, spans {SPANS}")


def mask(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``documents`` with every secret replaced by ``[secret]``; overlapping spans become one mask.

    Other columns stay as they are, but a column ``n_chars`` follows the new text.
    """
    vocabulary = vocabulary or vocabulary_path(BYTE_BPE)
    place = documents.columns.index("text")

    def masked(batch: pa.RecordBatch):
        for part in slices(batch.column(place)):
            rows = batch.slice(part.start, part.stop - part.start)
            found = find_spans(part, vocabulary)
            if found:
                texts = rows.column(place).to_pylist()
                for row, spans in found.items():
                    joined = []
                    for _, b, e in spans:
                        if joined and b < joined[-1][1]:
                            joined[-1][1] = max(joined[-1][1], e)
                        else:
                            joined.append([b, e])
                    edges = [int(part.offsets[row]), *[x for span in joined for x in span], int(part.offsets[row + 1])]
                    texts[row] = MASK.join(part.data[a:b].tobytes().decode() for a, b in list(pairwise(edges))[::2])
                rows = rows.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield rows

    out = map_arrow(documents, masked, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in out.columns else out
