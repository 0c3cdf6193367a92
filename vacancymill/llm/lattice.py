"""Segmentation lattices over byte strings and vocabulary pieces, with n-best path search.

A forward Viterbi pass computes the best prefix score at every position. That score is an exact
heuristic for a backward A* search, which therefore yields complete paths in descending score order
without exploring dead ends (Soong and Huang, 1991). Scores are integers, so that equally good
paths tie exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

from vacancymill.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)

NO_RUNNER_UP = 2**62
_UNREACHABLE_SCORE = -(2**61)


@dataclass(frozen=True)
class PieceTrie:
    """A trie of pieces stored in flat arrays for vectorised traversal from many positions.

    A node's child for a byte is ``slots[base[node] + byte]``, if its ``parent`` is that node.
    """

    base: np.ndarray
    slots: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, int]) -> PieceTrie:
        children: list[dict[int, int]] = [{}]
        parents, piece_ids = [-1], [-1]
        for piece_bytes, piece_id in pieces.items():
            node = 0
            for byte in piece_bytes:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    parents.append(node)
                    piece_ids.append(-1)
                node = children[node][byte]
            piece_ids[node] = piece_id
        base, slots = [], [0] * 256
        for transitions in children:
            min_byte, max_byte = min(transitions, default=0), max(
                transitions, default=-1
            )
            base.append(len(slots) - min_byte)
            slots += [
                transitions.get(byte, 0) for byte in range(min_byte, max_byte + 1)
            ]
        return cls(
            *(
                np.array(values, np.int32)
                for values in (base, slots + [0] * 256, parents, piece_ids)
            )
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, piece_ids)`` per length for matches ending within ``limits``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        for length in count(1):
            if not len(starts):
                return
            next_nodes = self.slots.take(
                self.base.take(nodes) + data.take(starts + (length - 1))
            )
            active = (self.parent.take(next_nodes) == nodes).nonzero()[0]
            starts = starts.take(active)
            nodes = next_nodes.take(active)
            piece_ids = self.piece.take(nodes)
            matched = (piece_ids >= 0).nonzero()[0]
            yield length, starts.take(matched), piece_ids.take(matched)
            active = (starts + length < limits.take(starts)).nonzero()[0]
            starts = starts.take(active)
            nodes = nodes.take(active)


class Lattices:
    """Segmentation lattices for a batch of non-empty UTF-8 strings, decoded together.

    ``ids`` holds each string's best path, delimited by ``offsets``. ``best`` is that path's score,
    and ``regret`` is its margin over the second-best path, or ``NO_RUNNER_UP`` if there is none.
    Out-of-vocabulary characters can fall back to ``byte_ids``. ``zero_cost_ids`` optionally gives,
    for each byte position, a piece that scores 0 when it starts there.
    """

    def __init__(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        trie: PieceTrie,
        scores: np.ndarray,
        byte_ids: np.ndarray,
        zero_cost_ids: np.ndarray | None = None,
    ) -> None:
        # A string of n bytes has n + 1 nodes, so node offsets shift by one per preceding string.
        node_offsets = byte_offsets + np.arange(len(byte_offsets))
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1
        self._lay_edges(data, byte_offsets, trie, byte_ids)
        self._gains = edge_scores = scores.take(self._piece)
        if zero_cost_ids is not None:
            zero_cost_by_node = np.insert(zero_cost_ids, byte_offsets[1:], -1)
            edge_scores[zero_cost_by_node.take(self._source) == self._piece] = 0

        self._forward = np.full(node_offsets[-1], _UNREACHABLE_SCORE)
        self._forward[self._first] = 0
        for low, high in pairwise(self._depth_bounds.tolist()):
            path_scores = (
                self._forward.take(self._source[low:high]) + edge_scores[low:high]
            )
            np.maximum.at(self._forward, self._target[low:high], path_scores)
        self.best = self._forward[self._last]

        slack = (
            self._forward.take(self._target)
            - self._forward.take(self._source)
            - edge_scores
        )
        tight_edges = np.flatnonzero(slack == 0)
        backpointers = np.full(node_offsets[-1], len(slack))
        np.minimum.at(backpointers, self._target.take(tight_edges), tight_edges)
        on_path = self._trace(backpointers)
        self.ids = self._piece.take(backpointers[on_path])
        self.offsets = lengths_to_offsets(sum_segments(on_path, node_offsets))

        slack[backpointers[on_path]] = NO_RUNNER_UP
        runner_up_slack = np.full(node_offsets[-1], NO_RUNNER_UP)
        np.minimum.at(runner_up_slack, self._target, slack)
        self.regret = np.minimum.reduceat(
            np.where(on_path, runner_up_slack, NO_RUNNER_UP), self._first
        )

    def _lay_edges(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        trie: PieceTrie,
        byte_ids: np.ndarray,
    ) -> None:
        """Build all edges, sorted by end position in the string, then by string, longest first."""
        string_ids = lengths_to_segment_ids(np.diff(byte_offsets))
        char_lengths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], data, side="right")
        needs_fallback = np.ones(len(data), bool)
        matches = list(trie.matches(data, byte_offsets[1:].take(string_ids)))[::-1]
        for length, starts, _ in matches[-4:]:
            needs_fallback[starts[char_lengths.take(starts) == length]] = False
        matches.append(
            (1, np.flatnonzero(needs_fallback), byte_ids[data[needs_fallback]])
        )

        starts = np.concatenate([starts for _, starts, _ in matches])
        ends = np.concatenate([starts + length for length, starts, _ in matches])
        piece_ids = np.concatenate([piece_ids for _, _, piece_ids in matches])
        string_ids = string_ids.take(starts)
        depths = ends - byte_offsets.take(string_ids)
        order = np.argsort(ends, kind="stable")
        downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = order.take(np.argsort(downcast_depths.take(order), kind="stable"))
        self._source, self._target = (starts + string_ids).take(order), (
            ends + string_ids
        ).take(order)
        self._piece = piece_ids.take(order)
        self._depth_bounds = lengths_to_offsets(np.bincount(depths))

    def _trace(self, backpointers: np.ndarray) -> np.ndarray:
        """Follow the backpointers and return a mask of the nodes where a best-path piece ends."""
        on_path = np.zeros(len(backpointers), bool)
        nodes, start_nodes = self._last, self._first
        while len(nodes):
            on_path[nodes] = True
            nodes = self._source.take(backpointers.take(nodes))
            unfinished = nodes != start_nodes
            nodes = nodes[unfinished]
            start_nodes = start_nodes[unfinished]
        return on_path

    def paths(self, string_index: int) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and ids of every path for one string, best first, using backward A*.

        Ties go to the hypothesis nearest the start, which avoids expanding them breadth-first.
        """
        start_node = int(self._first[string_index])
        end_node = int(self._last[string_index])
        tie_breaker = count()
        heap = [(-int(self.best[string_index]), end_node, next(tie_breaker), 0, None)]
        while heap:
            _, node, _, suffix_score, suffix = heapq.heappop(heap)
            if node == start_node:
                ids = []
                while suffix:
                    piece_id, suffix = suffix
                    ids.append(piece_id)
                yield suffix_score, ids
                continue
            for edge in self._edges_into(node, node - start_node):
                source = self._source.item(edge)
                piece_id = self._piece.item(edge)
                score = suffix_score + self._gains.item(edge)
                total_score = score + self._forward.item(source)
                if total_score > _UNREACHABLE_SCORE // 2:
                    extended_suffix = (piece_id, suffix)
                    heapq.heappush(
                        heap,
                        (
                            -total_score,
                            source,
                            next(tie_breaker),
                            score,
                            extended_suffix,
                        ),
                    )

    def _edges_into(self, node: int, depth: int) -> range:
        low, high = self._depth_bounds[depth : depth + 2].tolist()
        start, stop = self._target[low:high].searchsorted((node, node + 1)).tolist()
        return range(low + start, low + stop)
