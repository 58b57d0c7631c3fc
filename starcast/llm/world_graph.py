"""A hierarchical navigable small-world graph over vectors, held in flat arrays.

Vectors are numbered so that each upper layer is a prefix of the one below. A layer is one
integer array with a fixed number of neighbours per vector, padded with -1. Many vectors are
searched or inserted at once, each with its own beam, so the work runs in array operations.

The graph finds the largest inner products: one more coordinate gives all vectors the same
length, which turns the largest product into the nearest direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class GraphSettings:
    """``neighbours`` per vector; ``build_beam`` and ``search_beam`` candidates are kept on the way."""

    neighbours: int = 32
    build_beam: int = 64
    search_beam: int = 128
    layer_share: int = 16
    at_once: int = 256
    steps_at_once: int = 4


def same_length(vectors: np.ndarray) -> np.ndarray:
    """Append the coordinate that brings every vector to the length of the longest one."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0.0))]).astype(np.float32)


class Graph:
    """Layers of neighbours over ``vectors``; ``layers[0]`` covers them all."""

    def __init__(self, vectors: np.ndarray, settings: GraphSettings, layers: list[np.ndarray] | None = None):
        self.vectors, self.settings = vectors, settings
        self.layers = layers if layers is not None else []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > settings.at_once:
                sizes.append(max(1, sizes[-1] // settings.layer_share))
            for size in reversed(sizes):
                self.add_layer(size)

    def add_layer(self, size: int) -> None:
        """Insert the first ``size`` vectors in batches, each linked to what is there by then."""
        layer = np.full((size, self.settings.neighbours), -1, np.int32)
        self.layers.insert(0, layer)
        start = 0
        while start < size:
            new = np.arange(start, min(size, start + max(self.settings.at_once, min(start // 4, 1024))))
            for part in np.array_split(new, -(-len(new) // self.settings.at_once)):
                near, _ = self.nearest(part, start) if start else (np.empty((len(part), 0), np.int64), None)
                among = self.vectors[part] @ self.vectors[new].T
                among[np.arange(len(part)), part - start] = -np.inf
                width = min(self.settings.neighbours, len(new))
                beside = new[np.argpartition(-among, width - 1, axis=1)[:, :width]]
                beside[beside == part[:, None]] = -1
                layer[part] = self.chosen(part, np.concatenate([near, beside], axis=1))
            self.link_back(layer, new)
            start = new[-1] + 1

    def nearest(self, nodes: np.ndarray, inserted: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates for new nodes among those already in the lowest layer."""
        queries = self.vectors[nodes]
        entries = self.descend(queries)
        return self.search_layer(queries, self.layers[0], np.where(entries < inserted, entries, 0), self.settings.build_beam)

    def chosen(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Of each node's candidates, those nearer to it than to a better one already chosen.

        What is left over fills the remaining places, so links lead both near and far.
        """
        width = self.settings.neighbours
        scores = np.einsum("ad,acd->ac", self.vectors[nodes], self.vectors[candidates])
        scores[candidates < 0] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, : 3 * width]
        candidates, scores = np.take_along_axis(candidates, order, 1), np.take_along_axis(scores, order, 1)
        own = self.vectors[candidates]
        between = own @ own.transpose(0, 2, 1)
        closest = np.full(scores.shape, -np.inf, np.float32)  # to any chosen one
        keep = np.zeros(scores.shape, bool)
        for i in range(scores.shape[1]):
            keep[:, i] = (scores[:, i] > closest[:, i]) & (scores[:, i] > -np.inf)
            np.maximum(closest, np.where(keep[:, i, None], between[:, i], -np.inf), out=closest)
        rank = np.argsort(~keep, axis=1, kind="stable")[:, :width]
        out = np.take_along_axis(np.where(scores > -np.inf, candidates, -1), rank, 1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Give the neighbours of new nodes the chance to link to them too."""
        sources, targets = np.repeat(new, layer.shape[1]), layer[new].ravel()
        known = targets >= 0
        order = np.argsort(targets[known], kind="stable")
        sources, targets = sources[known][order], targets[known][order]
        nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
        width = 2 * layer.shape[1]
        for part in np.array_split(np.arange(len(nodes)), max(1, len(nodes) // self.settings.at_once)):
            place = first[part, None] + np.arange(width)
            arrived = np.where(np.arange(width) < counts[part, None], sources[np.minimum(place, len(sources) - 1)], -1)
            old = layer[nodes[part]]
            arrived[(arrived[:, :, None] == old[:, None, :]).any(axis=2)] = -1
            layer[nodes[part]] = self.chosen(nodes[part], np.concatenate([old, arrived], axis=1))

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Entry points for the lowest layer, found through the layers above it."""
        entries = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            entries = self.search_layer(queries, layer, entries, 8)[0]
            entries[entries < 0] = 0
        return entries

    def search_layer(self, queries: np.ndarray, layer: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, best first, and their scores."""
        n, each, steps = len(queries), np.arange(len(queries))[:, None], self.settings.steps_at_once
        seen = np.zeros((n, len(layer) + 1), bool)
        seen[:, -1] = True  # the padding
        ids = np.full((n, beam), -1, np.int64)
        scores = np.full((n, beam), -np.inf, np.float32)
        done = np.ones((n, beam), bool)
        found, active = entries, np.arange(n)
        while True:
            found = np.sort(found, axis=1)
            fresh = ~seen[active[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[active[:, None], found] = True
            new = np.einsum("ad,acd->ac", queries[active], self.vectors[found])
            new[~fresh] = -np.inf
            all_scores = np.concatenate([scores[active], new], axis=1)
            top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            scores[active] = np.take_along_axis(all_scores, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, found, -1)], axis=1), top, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), top, 1)
            active = np.flatnonzero(~done.all(axis=1))
            if not len(active):
                break
            waiting = np.where(done[active], -np.inf, scores[active])
            width = min(steps, beam)
            best = np.argpartition(-waiting, width - 1, axis=1)[:, :width]
            open_nodes = np.where(np.take_along_axis(done[active], best, 1), -1, np.take_along_axis(ids[active], best, 1))
            done[active[:, None], best] = True
            found = np.where(open_nodes[:, :, None] >= 0, layer[open_nodes], -1).reshape(len(active), -1).astype(np.int64)
        order = np.argsort(-scores, axis=1, kind="stable")
        return ids[each, order], scores[each, order]

    def search(self, queries: np.ndarray, n_found: int) -> np.ndarray:
        """Up to ``n_found`` nodes per query, best first, padded with -1."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        beam = max(self.settings.search_beam, n_found)
        parts = [queries[i : i + self.settings.at_once] for i in range(0, len(queries), self.settings.at_once)]
        found = [self.search_layer(part, self.layers[0], self.descend(part), beam)[0][:, :n_found] for part in parts]
        return np.concatenate(found) if found else np.empty((0, n_found), np.int64)
