"""Token ids of recurring parts of texts, encoded once per worker and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from itertools import compress, repeat

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PartIds:
    """Ids by part. `encode(parts)` gives the ids of new parts one after another and how many each has.

    When more than `remembered` parts or eight times as many ids are known, only the parts that turned up most
    are kept, up to half of that. The others are encoded again when they turn up.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], remembered: int = 800_000):
        self.encode = encode
        self.remembered = remembered
        self.known: dict[Hashable, int] = {}
        self.pool = np.empty(0, dtype=np.uint32)
        self.starts = np.empty(0, dtype=np.int64)
        self.lengths = np.empty(0, dtype=np.int64)
        self.uses = np.empty(0, dtype=np.int64)

    def forget(self) -> None:
        """Keep the most used parts only. Their uses count half from then on, so parts that turn up no more go in time."""
        kept = np.argsort(-self.uses, kind="stable")[: self.remembered // 2]
        kept = np.sort(kept[np.cumsum(self.lengths[kept]) <= 4 * self.remembered])
        stays = np.zeros(len(self.known), dtype=bool)
        stays[kept] = True
        self.known = {part: at for at, part in enumerate(compress(self.known, stays.tolist()))}
        self.pool = self.pool[ranges(self.starts[kept], self.lengths[kept])]
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, parts: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts one after another, and the offsets of each part's ids."""
        if len(self.known) > self.remembered or len(self.pool) > 8 * self.remembered:
            self.forget()
        at = np.fromiter(map(self.known.get, parts, repeat(-1)), dtype=np.int64, count=len(parts))
        unknown = np.flatnonzero(at < 0)
        if fresh := list(dict.fromkeys(parts[k] for k in unknown.tolist())):
            ids, lengths = self.encode(fresh)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])
            self.uses = np.concatenate([self.uses, np.zeros(len(fresh), dtype=np.int64)])
            at[unknown] = [self.known[parts[k]] for k in unknown.tolist()]
        self.uses += np.bincount(at, minlength=len(self.uses))
        lengths = self.lengths[at]
        return self.pool[ranges(self.starts[at], lengths)], np.concatenate([[0], np.cumsum(lengths)])
