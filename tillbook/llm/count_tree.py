"""An R-tree over count vectors that finds candidate pairs for a Jaccard similarity threshold.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group
(Zhang et al., 2020). The overlap of two sets is at most the sum of their element-wise minima. The
upper corner of a bounding box gives the same bound for all its sets, so whole subtrees are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillbook.llm.ragged import Ragged

GROUPS = 256
FANOUT = 8

_PAIRS_PER_BATCH = 2048


@dataclass(frozen=True)
class Boxes:
    """The bounding boxes of one tree level: maximum counts, set size range and tile range."""

    counts: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray

    def parents(self) -> "Boxes":
        offsets = np.arange(0, len(self.counts), FANOUT)
        return Boxes(
            np.maximum.reduceat(self.counts, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
            np.minimum.reduceat(self.first_tile, offsets),
            np.maximum.reduceat(self.last_tile, offsets),
        )


class CountTree:
    """A bulk-loaded index of non-empty, sorted `sets`. Only sets in the same tile are paired."""

    def __init__(self, sets: Ragged, tiles: np.ndarray, threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        sizes = sets.sizes
        flat_indices = sets.owners * GROUPS + sets.values % GROUPS
        counts = np.bincount(flat_indices, minlength=len(sets) * GROUPS).reshape(
            -1, GROUPS
        )
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        # Similar sets tend to share their size class and smallest token, which keeps boxes tight.
        self.order = np.lexsort(
            (sizes, sets.values[sets.bounds[:-1]], np.frexp(sizes)[1], tiles)
        )
        self.levels = [
            Boxes(
                *(array[self.order] for array in (counts, sizes, sizes, tiles, tiles))
            )
        ]
        while len(self.levels[-1].counts) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield pairs of sets with different `labels` whose upper bound meets the threshold.

        The caller may merge labels during iteration to skip pairs that are already connected.
        """
        all_points = np.arange(len(self.sets))
        stack = [(len(self.levels) - 1, all_points, np.zeros_like(all_points))]
        while stack:
            depth, points, boxes = stack.pop()
            if depth == 0:
                labels_differ = labels[self.order[points]] != labels[self.order[boxes]]
                points, boxes = self._promising(
                    0, points[labels_differ], boxes[labels_differ]
                )
                pairs = zip(self.order[points].tolist(), self.order[boxes].tolist())
                yield from (
                    (left, right)
                    for left, right in pairs
                    if labels[left] != labels[right]
                )
                continue
            points, boxes = self._promising(depth, points, boxes)
            children = (FANOUT * boxes[:, None] + np.arange(FANOUT)).ravel()
            in_bounds = children < len(self.levels[depth - 1].counts)
            points = np.repeat(points, FANOUT)[in_bounds]
            children = children[in_bounds]
            for start in reversed(range(0, len(points), _PAIRS_PER_BATCH)):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((depth - 1, points[batch], children[batch]))

    def verified(self, left_index: int, right_index: int) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        left = self.sets[left_index]
        right = self.sets[right_index]
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self._suffices(overlap, len(left) + len(right))

    def _promising(
        self, depth: int, points: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the (point, box) pairs whose box may contain a match that sorts after the point."""
        leaves, level = self.levels[0], self.levels[depth]
        size = leaves.smallest[points]
        tile = leaves.first_tile[points]
        nearest_size = np.clip(size, level.smallest[boxes], level.largest[boxes])
        eligible = (
            ((boxes + 1) * FANOUT**depth > points + 1)
            & (level.first_tile[boxes] <= tile)
            & (tile <= level.last_tile[boxes])
            & self._suffices(np.minimum(size, nearest_size), size + nearest_size)
        )
        points = points[eligible]
        boxes = boxes[eligible]
        size = size[eligible]
        max_overlap = np.minimum(leaves.counts[points], level.counts[boxes]).sum(
            axis=1, dtype=np.int64
        )
        meets_threshold = self._suffices(
            max_overlap, size + np.maximum(max_overlap, level.smallest[boxes])
        )
        return points[meets_threshold], boxes[meets_threshold]

    def _suffices(self, overlap: np.ndarray | int, total_size: np.ndarray | int):
        threshold = self.threshold
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )
