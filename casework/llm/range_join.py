"""Low-dimensional range joins: spatial partitioning, and finding nearby pairs within a task."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

_LEAF_ROWS = 256
_PAIRS_PER_CHUNK = 8_192


class Tile(NamedTuple):
    """A spatial partition: the points in a half-open box where ``hash % parts == part``."""

    low: np.ndarray
    high: np.ndarray
    part: int
    parts: int

    def holds(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the points assigned to this tile."""
        in_box = ((self.low <= points) & (points < self.high)).all(axis=1)
        return in_box & (hashes % self.parts == self.part)


def partition_into_tiles(sample: np.ndarray, points_per_tile: float) -> list[Tile]:
    """Partition all space by median splits into tiles of at most ``points_per_tile`` sample points.

    A box that cannot be split further, because its points coincide or are too few to estimate a
    median, is hash-partitioned across several tiles instead.
    """

    def split_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[Tile]:
        if len(points) > max(points_per_tile, 16):
            axis = points.var(axis=0).argmax()
            median = np.median(points[:, axis])
            is_below = points[:, axis] < median
            axis_mask = np.arange(len(low)) == axis
            if is_below.any():
                lower = split_box(
                    points[is_below], low, np.where(axis_mask, median, high)
                )
                return lower + split_box(
                    points[~is_below], np.where(axis_mask, median, low), high
                )
        num_buckets = max(ceil(len(points) / points_per_tile), 1)
        return [Tile(low, high, bucket, num_buckets) for bucket in range(num_buckets)]

    unbounded = np.full(sample.shape[1], np.inf)
    return split_box(sample, -unbounded, unbounded)


def squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to a box."""
    deltas = points - np.clip(points, low, high)
    return np.einsum("ij,ij->i", deltas, deltas)


def find_pairs_within_distance(
    points: np.ndarray, left: np.ndarray, right: np.ndarray | None, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (left, right) row indices whose squared distance is at most ``max_sq_dist``.

    If ``right`` is None, self-join ``left`` and yield each pair once. The left rows are bisected
    recursively, and each half prunes the right rows that are too far from its bounding box.
    """
    if not len(left):
        return
    left_points = points[left]
    low = left_points.min(axis=0)
    high = left_points.max(axis=0)
    if right is not None:
        right = right[squared_distance_to_box(points[right], low, high) <= max_sq_dist]
        if not len(right):
            return
    if len(left) > _LEAF_ROWS:
        halves = np.array_split(
            left[left_points[:, (high - low).argmax()].argsort()], 2
        )
        for half in halves:
            yield from find_pairs_within_distance(points, half, right, max_sq_dist)
        if right is None:
            yield from find_pairs_within_distance(points, *halves, max_sq_dist)
        return

    candidates = left if right is None else right
    right_points = points[candidates]
    # One matrix product gives every squared distance, minus the squared norm of the left point.
    augmented = np.column_stack(
        [right_points, np.einsum("ij,ij->i", right_points, right_points)]
    )
    partial_dists = (
        np.column_stack(
            [-2 * left_points, np.ones(len(left_points), left_points.dtype)]
        )
        @ augmented.T
    )
    in_range = (
        partial_dists
        <= (max_sq_dist - np.einsum("ij,ij->i", left_points, left_points))[:, None]
    )
    matches = np.flatnonzero(np.triu(in_range, 1) if right is None else in_range)
    for start in range(0, len(matches), _PAIRS_PER_CHUNK):
        rows, columns = np.divmod(
            matches[start : start + _PAIRS_PER_CHUNK], len(candidates)
        )
        yield left[rows], candidates[columns]
