"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Every vector links to a few near ones in several directions. A search walks from
neighbour to neighbour towards the query and keeps the best vectors met, as many
as its beam is wide. Upper layers hold fewer vectors, so that a walk starts close.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

LINKS = 12  # of a new vector; a vector holds up to twice as many
BUILD_BEAM = 32
BATCH = 256
EXPAND = 4  # vectors of a beam that are followed at once
LAYER_SHARE = 16


def _best(ids: np.ndarray, near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-near, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, best first, those nearer to the row's vector than to one chosen before."""
    held = vectors[ids]
    between = np.einsum("qad,qbd->qab", held, held)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        blocked = (np.where(chosen, between[:, i], -2) >= near[:, i, None]).any(axis=1)
        chosen[:, i] = (near[:, i] > -2) & ~blocked & (chosen.sum(axis=1) < most)
    # Room that is left goes to the nearest of the others, which keeps groups of copies connected.
    rest = np.where(chosen, -1, np.where(near > -2, 0, 1))
    order = np.argsort(rest, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(rest, order, 1) < 1, np.take_along_axis(ids, order, 1), -1)


class SmallWorld:
    """Layers of (members, links); links are positions in ``vectors``, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        self.order = np.random.default_rng(n).permutation(n)
        self.sizes = [n]
        while self.sizes[-1] > 4 * BATCH:
            self.sizes.append(self.sizes[-1] // LAYER_SHARE)
        self.layers = layers or []
        if layers is None:
            for size in reversed(self.sizes):
                self.layers.insert(0, self._build(self.order[:size]))

    def _build(self, members: np.ndarray) -> np.ndarray:
        links = np.full((len(self.vectors), 2 * LINKS), -1, np.int32)
        for low in range(0, len(members), BATCH):
            new = members[low:low + BATCH]
            within = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(within, -2)
            ids, near = np.tile(new, (len(new), 1)), within
            if low:
                found = self._walk(self.vectors[new], links, self._entries(self.vectors[new], self.layers, members[:64]), BUILD_BEAM)
                ids, near = np.hstack([found[0], ids]), np.hstack([found[1], near])
            ids, near = _best(ids, near, BUILD_BEAM)
            chosen = _spread(self.vectors, np.maximum(ids, 0), near, LINKS)
            links[new, :chosen.shape[1]] = chosen
            self._link_back(links, new, chosen)
        return links

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        to, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        first = np.flatnonzero(np.diff(to, prepend=-1))
        rank = np.arange(len(to)) - np.repeat(first, np.diff(first, append=len(to)))
        for low in range(0, int(rank.max()) + 1 if len(rank) else 0, LINKS):  # many at once for a popular vector
            now = (rank >= low) & (rank < low + LINKS)
            target, row = np.unique(to[now], return_inverse=True)
            ids = np.full((len(target), 3 * LINKS), -1, np.int64)
            ids[:, :2 * LINKS] = links[target]
            ids[row, 2 * LINKS + rank[now] - low] = source[now]
            near = np.einsum("qcd,qd->qc", self.vectors[ids], self.vectors[target])
            near[ids < 0] = -2
            ids = np.sort(np.where(ids < 0, -1, ids), axis=1)
            repeated = np.zeros(ids.shape, bool)
            repeated[:, 1:] = ids[:, 1:] == ids[:, :-1]
            near = np.einsum("qcd,qd->qc", self.vectors[ids], self.vectors[target])
            near[(ids < 0) | repeated] = -2
            ids, near = _best(ids, near, 3 * LINKS)
            links[target] = _spread(self.vectors, np.maximum(ids, 0), near, 2 * LINKS)

    def _entries(self, queries: np.ndarray, upper: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """Where walks in a layer start: the nearest of a few vectors, moved closer in the layers above."""
        start = first[np.argmax(queries @ self.vectors[first].T, axis=1)][:, None]
        for links in reversed(upper):
            start = self._walk(queries, links, start, 4)[0][:, :1]
        return start

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int):
        """For each query the best ``beam`` vectors met, best first; -1 where there are fewer."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -2, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        new, live = start, np.arange(len(queries))
        while True:
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            fresh = ~seen[live[:, None], new]
            seen[live[:, None], new] = True
            at, column = np.nonzero(fresh)
            found = np.full(new.shape, -2, np.float32)
            found[at, column] = np.einsum("nd,nd->n", self.vectors[new[at, column]], queries[live[at]])
            all_near = np.hstack([near[live], found])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[live] = np.take_along_axis(all_near, order, 1)
            ids[live] = np.take_along_axis(np.hstack([ids[live], np.where(fresh, new, -1)]), order, 1)
            open_[live] = np.take_along_axis(np.hstack([open_[live], fresh]), order, 1)
            live = live[open_[live].any(axis=1)]
            if not len(live):
                break
            pick = np.argsort(~open_[live], axis=1, kind="stable")[:, :EXPAND]
            still = np.take_along_axis(open_[live], pick, 1)
            new = np.where(still[:, :, None], links[np.take_along_axis(ids[live], pick, 1)], -1).reshape(len(live), -1)
            open_[live[:, None], pick] = False
        return ids, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors met for each query, and their cosines."""
        queries = queries.astype(np.float32)
        start = self._entries(queries, self.layers[1:], self.order[:64])
        return self._walk(queries, self.layers[0], start, min(beam, len(self.vectors)))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
