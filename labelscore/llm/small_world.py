"""A hierarchical navigable small-world graph over unit vectors, on arrays.

Layers hold ever smaller prefixes of the (shuffled) vectors.  A search starts
in the smallest layer and goes down, keeping a beam of the best places seen.
Searches run for many queries at once, and vectors are added in batches.
"""

from __future__ import annotations

import numpy as np

NONE = -1


def best(sims: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` highest of each row, highest first."""
    if sims.shape[1] > keep:
        top = np.argpartition(-sims, keep - 1, axis=1)[:, :keep]
        sims, ids = np.take_along_axis(sims, top, 1), np.take_along_axis(ids, top, 1)
    order = np.argsort(-sims, axis=1, kind="stable")
    return np.take_along_axis(sims, order, 1), np.take_along_axis(ids, order, 1)


class SmallWorld:
    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 48, seed: int = 7):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.x = np.ascontiguousarray(vectors[self.order], np.float32)
        self.links = links
        self.layers: list[np.ndarray] = []
        sizes = [len(vectors)]
        while sizes[-1] > 4 * links:
            sizes.append(-(-sizes[-1] // links))
        for size in reversed(sizes):
            self._add_layer(size, beam)

    def _select(self, of: np.ndarray, sims: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` neighbours of each vector, best first, none of them
        nearer to a chosen neighbour than to the vector; rows end in ``NONE``."""
        near = self.x[ids]
        between = np.einsum("qad,qbd->qab", near, near, optimize=True)
        chosen = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            blocked = (chosen & (between[:, i] > sims[:, i, None])).any(axis=1)
            chosen[:, i] = (ids[:, i] != NONE) & ~blocked & (chosen.sum(axis=1) < keep)
        # what was passed over fills free places, best first
        rank = np.where(chosen, 0, np.where(ids == NONE, 2, 1))
        order = np.argsort(rank, axis=1, kind="stable")[:, :keep]
        return np.take_along_axis(ids, order, 1)

    def _add_layer(self, size: int, beam: int) -> None:
        wide = 2 * self.links
        graph = np.full((size, wide), NONE, np.int32)
        self.layers.append(graph)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(2 * done, 4 * self.links), done + 1024))
            own = self.x[new] @ self.x[new].T
            np.fill_diagonal(own, -2)
            sims, ids = best(own, np.broadcast_to(new.astype(np.int32), own.shape), min(self.links, len(new)))
            ids = np.where(sims > -2, ids, NONE)
            if done:
                old_sims, old_ids = self.search(self.x[new], beam, within=done)
                sims, ids = best(np.hstack([old_sims, sims]), np.hstack([old_ids, ids]), beam)
            chosen = self._select(new, sims, ids, self.links)
            graph[new, : chosen.shape[1]] = chosen
            self._link_back(graph, new, chosen)
            done = int(new[-1]) + 1

    def _link_back(self, graph: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        to, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
        source, to = source[to != NONE], to[to != NONE]
        sims = np.einsum("ed,ed->e", self.x[source], self.x[to])
        order = np.lexsort((-sims, to))
        source, to = source[order], to[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        room = graph.shape[1]
        fits = place < room
        incoming = np.full((len(nodes), room), NONE, np.int32)
        incoming[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(nodes), 1024):
            some = nodes[at : at + 1024]
            ids = np.sort(np.hstack([graph[some], incoming[at : at + 1024]]), axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = NONE
            sims = np.where(ids == NONE, -2, np.einsum("qmd,qd->qm", self.x[ids], self.x[some]))
            sims, ids = best(sims, ids, ids.shape[1])
            graph[some] = self._select(some, sims, ids, room)

    def search(self, queries: np.ndarray, beam: int, within: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places (``NONE`` past the last) of what the beam holds
        for each query, best first.  ``within`` limits the lowest layer."""
        first = self.layers[0]
        n = len(first) if len(self.layers) > 1 else within or len(first)
        sims, ids = best(queries @ self.x[:n].T, np.broadcast_to(np.arange(n, dtype=np.int32), (len(queries), n)), 4)
        for depth, graph in enumerate(self.layers):
            low = depth == len(self.layers) - 1
            size = within if low and within else len(graph)
            sims = np.where(ids < size, sims, -2)
            sims, ids = self._walk(graph, size, queries, sims, ids, beam if low else 8)
        return sims, ids

    def _walk(self, graph, size, queries, sims, ids, beam, step: int = 4):
        pad = max(0, beam - ids.shape[1])
        sims = np.pad(sims.astype(np.float32), ((0, 0), (0, pad)), constant_values=-2)
        ids = np.pad(np.where(sims[:, : ids.shape[1]] > -2, ids, NONE), ((0, 0), (0, pad)), constant_values=NONE)
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for NONE
        seen[:, size] = True
        np.put_along_axis(seen, np.where(ids == NONE, size, ids), True, 1)
        opened = ids == NONE
        live = np.arange(len(queries))
        while len(live):
            closed = np.where(opened[live], -3, sims[live])
            now = np.argpartition(-closed, step - 1, axis=1)[:, :step] if closed.shape[1] > step else np.tile(np.arange(closed.shape[1]), (len(live), 1))
            fresh = np.take_along_axis(closed, now, 1) > -2
            going = fresh.any(axis=1)
            live, now, fresh = live[going], now[going], fresh[going]
            if not len(live):
                break
            at = np.where(fresh, ids[live[:, None], now], NONE)
            opened[live[:, None], now] = True
            near = np.where(at[:, :, None] == NONE, NONE, graph[at]).reshape(len(live), -1)
            near = np.sort(np.where((near == NONE) | (near >= size), size, near), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = size
            near[seen[live[:, None], near]] = size
            seen[live[:, None], near] = True
            row, column = np.nonzero(near < size)
            found = np.full(near.shape, -2, np.float32)
            found[row, column] = np.einsum("ed,ed->e", self.x[near[row, column]], queries[live[row]])
            all_sims = np.hstack([sims[live], found])
            all_ids = np.hstack([ids[live], np.where(near < size, near, NONE)])
            all_open = np.hstack([opened[live], near == size])
            top = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            sims[live], ids[live], opened[live] = (np.take_along_axis(a, top, 1) for a in (all_sims, all_ids, all_open))
        return best(sims, ids, beam)
