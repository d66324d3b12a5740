"""The best few rows of each of many groups, kept up to date as rows stream by."""

from __future__ import annotations

import numpy as np


class Heaps:
    """For each of ``groups`` groups, the ``size`` rows of highest score; equal scores go by smaller id.

    All groups are arrays side by side, so that one sort updates them all.
    A row offered twice is kept once.
    """

    def __init__(self, groups: int, size: int):
        self.size = size
        # Score below which a row can't enter a group any more.
        self.least = np.full(groups, np.iinfo(np.int64).min)
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, group: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        enter = score >= self.least[group]
        if not enter.any():
            return
        group, score, id = (np.concatenate([old, new[enter]]) for old, new in ((self.group, group), (self.score, score), (self.id, id)))
        order = np.lexsort((id, ~score, group))
        group, score, id = group[order], score[order], id[order]
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (id[1:] != id[:-1])
        group, score, id = group[new], score[new], id[new]
        first = np.searchsorted(group, group)
        place = np.arange(len(group)) - first
        keep = place < self.size
        self.group, self.score, self.id = group[keep], score[keep], id[keep]
        full = place == self.size - 1
        self.least[group[full]] = score[full]
