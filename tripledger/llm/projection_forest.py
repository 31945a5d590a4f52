"""A forest of random-projection trees over unit vectors, searched with a priority queue shared by all trees."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, where node ``n`` has children ``2n`` and ``2n + 1``. Leaf ids are unique across trees."""

    normals: np.ndarray
    thresholds: np.ndarray
    sampled_per_leaf: list[int]

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int) -> "Forest":
        """Build a forest, splitting each node at the median projection onto the line through two random points."""
        rng = np.random.default_rng(0)
        normals = rng.normal(size=(trees, 2**depth, sample.shape[1])).astype(np.float32)
        thresholds = np.zeros((trees, 2**depth), np.float32)
        leaf_sizes = []
        for tree in range(trees):
            points_by_node = {1: sample}
            for node in range(1, 2**depth):
                points = points_by_node.pop(node)
                normal = normals[tree, node]
                if len(points) > 1:
                    point_a, point_b = rng.choice(points, 2, replace=False)
                    normal[:] = point_a - point_b + 1e-9 * normal
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                thresholds[tree, node] = np.median(projections) if len(points) else 0
                is_above = projections > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~is_above],
                    points[is_above],
                )
            leaf_sizes += map(len, points_by_node.values())
        return cls(normals, thresholds, leaf_sizes)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        num_trees, leaves_per_tree = self.thresholds.shape
        leaf_ids = np.empty((len(vectors), num_trees), np.int32)
        for tree in range(num_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaf_ids[:, tree] = tree * leaves_per_tree + nodes - leaves_per_tree
        return leaf_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-first, by the sum of squared distances to the hyperplanes crossed to reach them."""
        num_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    query @ self.normals[tree, node] - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin**2, tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree

    def visit(self, query: np.ndarray, probes: int, neighbours: int) -> list[int]:
        """Return the best ``probes`` leaves, plus any more needed to guarantee ``neighbours`` other vectors."""
        num_trees, leaves_per_tree = self.thresholds.shape
        visited, candidates_per_tree = [], [0] * num_trees
        for leaf in self.search(query):
            visited.append(leaf)
            candidates_per_tree[leaf // leaves_per_tree] += self.sampled_per_leaf[leaf]
            if len(visited) >= probes and max(candidates_per_tree) > neighbours:
                break
        return visited

    def probes_for(self, sample: np.ndarray, neighbours: int, recall: float) -> int:
        """Estimate how many leaves a search must probe to reach the target ``recall`` on the sample.

        In a dataset larger than the sample, neighbours are closer, so the same leaves give higher recall.
        """
        leaf_ids, probe_counts = self.leaves(sample), []
        for row in np.random.default_rng(0).permutation(len(sample))[
            :_CALIBRATION_QUERIES
        ]:
            nearest = np.argsort(-(sample @ sample[row]))[: neighbours + 1]
            missing = [
                set(leaf_set)
                for leaf_set in leaf_ids[nearest[nearest != row][:neighbours]].tolist()
            ]
            for num_probes, leaf in enumerate(self.search(sample[row]), 1):
                probe_counts += [num_probes for leaf_set in missing if leaf in leaf_set]
                if not (
                    missing := [
                        leaf_set for leaf_set in missing if leaf not in leaf_set
                    ]
                ):
                    break
        if len(probe_counts) < _CALIBRATION_QUERIES:
            return self.thresholds.size
        return max(len(self.thresholds), math.ceil(np.quantile(probe_counts, recall)))
