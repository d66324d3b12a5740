"""Sets of hashed five-word shingles of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.text import mix, slices, words

SHINGLE_WORDS = 5
_PLACE = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of rows: start, stop, all sets one after another (each sorted), and where each set begins.

    A text of one to four words is a single shingle; one without words has
    an empty set.  The last bound is the end of the last set.
    """
    for part in slices(texts):
        rows = part.stop - part.start
        w = words(part)
        n = len(w.hashes)
        bounds = w.bounds(rows)
        full = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            full += w.hashes[k:k + len(full)] * _PLACE[k]
        full = mix(full)
        sets = []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                sets.append(np.unique(full[first:last - SHINGLE_WORDS + 1]))
            elif last > first:
                own = (w.hashes[first:last] * _PLACE[:last - first]).sum(keepdims=True)
                sets.append(mix(own, seed=last - first))
            else:
                sets.append(np.empty(0, np.uint64))
        lengths = np.fromiter(map(len, sets), np.int64, rows)
        yield part.start, part.stop, np.concatenate(sets), np.concatenate([[0], np.cumsum(lengths)])
