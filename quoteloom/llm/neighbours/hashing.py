"""p-stable LSH tables (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

Each hash quantizes a Gaussian projection into slots, and a table's bucket is a tuple of several hashes.
A neighbour outside the query's bucket most likely lies across the slot boundaries nearest to the
query, so buckets are probed in ascending order of the sum of squared distances to the boundaries crossed.
"""

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np

TABLES = 32
PERTURBATIONS = 96

_HASH_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20)
_WIDTH_PER_DISTANCE = 3.0
_MIN_WIDTH = 1e-3

# Looking up one bucket costs about as much as scoring this many candidates.
_PROBE_COST = 4


class HashTables:
    """`TABLES` LSH tables, each with `hashes` hashes of slot width `width`; a query probes `probes` buckets in total."""

    def __init__(
        self,
        centre: np.ndarray,
        hashes: int,
        width: float,
        probes: int = TABLES * PERTURBATIONS,
    ):
        rng = np.random.default_rng(hashes)
        self.hashes, self.probes = hashes, probes
        self._directions = rng.normal(size=(len(centre), TABLES * hashes)) / width
        self._offsets = rng.random(TABLES * hashes) - centre @ self._directions
        # A bucket's key is linear in its slots, so a perturbed key is the query's key plus a constant.
        self._strides = rng.integers(2**62, size=(TABLES, hashes))
        self._crossings = np.array(
            list(islice(_generate_perturbations(hashes), PERTURBATIONS))
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return (np.floor(self._positions(points)).astype(np.int64) * self._strides).sum(
            axis=-1
        )

    def probe_order(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for a query, starting with the most likely to contain a neighbour."""
        [positions] = self._positions(query[None])
        slots = np.floor(positions)
        boundary_distances = np.hstack([positions - slots, slots + 1 - positions])
        boundary_order = boundary_distances.argsort(axis=1)
        key_deltas = np.take_along_axis(
            np.hstack([-self._strides, self._strides]), boundary_order, axis=1
        )
        keys = (slots.astype(np.int64) * self._strides).sum(
            axis=1, keepdims=True
        ) + key_deltas @ self._crossings.T
        penalties = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ self._crossings.T
        )
        return keys.ravel()[penalties.argsort(axis=None)[: self.probes]]

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (points @ self._directions + self._offsets).reshape(
            len(points), TABLES, self.hashes
        )


def _generate_perturbations(hashes: int) -> Iterator[np.ndarray]:
    """Yield masks of slot boundaries to cross, by ascending expected penalty. Boundaries are indexed nearest first."""
    num_boundaries = 2 * hashes
    ranks = np.arange(1, hashes + 1)
    near_penalties = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_penalties = np.concatenate(
        [near_penalties, (1 - ranks / (hashes + 1) + near_penalties)[::-1]]
    )
    heap = [(0.0, ())]
    while heap:
        _, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            yield np.isin(np.arange(num_boundaries), crossed).astype(np.int64)
        next_idx = crossed[-1] + 1 if crossed else 0
        for successor in (
            {(*crossed, next_idx), (*crossed[:-1], next_idx)}
            if next_idx < num_boundaries
            else ()
        ):
            heapq.heappush(heap, (expected_penalties[list(successor)].sum(), successor))


def tune_hash_tables(
    ground_truth: list[tuple[np.ndarray, np.ndarray]],
    sample: np.ndarray,
    num_rows: int,
    recall: float,
) -> HashTables:
    """Return the tables that reach the target `recall` at the lowest estimated cost over `num_rows` points.

    `ground_truth` pairs each query with its true neighbours; `sample` is representative of all points. If no
    configuration reaches the target, the result has no hashes: all points share one bucket and the search is exact.
    """
    centre = sample.mean(axis=0)
    distances = np.concatenate(
        [
            np.linalg.norm(neighbours - query, axis=1)
            for query, neighbours in ground_truth
        ]
    )
    width = max(_MIN_WIDTH, _WIDTH_PER_DISTANCE * np.quantile(distances, recall))
    best_tables = HashTables(centre, 0, width, probes=1)
    min_cost = np.inf
    for hashes in _HASH_COUNTS:
        tables = HashTables(centre, hashes, width)
        probe_orders = [tables.probe_order(query) for query, _ in ground_truth]
        hit_positions = [
            _first_probe_positions(order, tables.buckets(neighbours))
            for order, (_, neighbours) in zip(probe_orders, ground_truth)
        ]
        tables.probes = max(
            TABLES,
            int(np.quantile(np.concatenate(hit_positions), recall, method="higher"))
            + 1,
        )
        if tables.probes > len(probe_orders[0]):
            break
        sample_buckets = tables.buckets(sample)
        scan_fraction = np.mean(
            [
                _first_probe_positions(order[: tables.probes], sample_buckets)
                < tables.probes
                for order in probe_orders
            ]
        )
        if (cost := scan_fraction * num_rows + _PROBE_COST * tables.probes) < min_cost:
            best_tables, min_cost = tables, cost
    return best_tables


def _first_probe_positions(probe_order: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the position in `probe_order` of each point's first probed bucket, or `len(probe_order)` if none."""
    keys, first_positions = np.unique(probe_order, return_index=True)
    key_indices = np.minimum(np.searchsorted(keys, buckets), len(keys) - 1)
    return np.where(
        keys[key_indices] == buckets, first_positions[key_indices], len(probe_order)
    ).min(axis=1)


class BucketIndex:
    """An inverted index from bucket key to points, for one shard."""

    def __init__(self, buckets: np.ndarray):
        order = buckets.argsort(axis=None)
        self._size = len(buckets)
        self._members = order // TABLES
        self._keys, self._starts, self._lengths = np.unique(
            buckets.ravel()[order], return_index=True, return_counts=True
        )

    def candidates(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return a mask of the points in any probed bucket, deduplicated across tables."""
        probe_keys = np.sort(probe_keys)
        key_indices = np.minimum(
            np.searchsorted(self._keys, probe_keys), len(self._keys) - 1
        )
        key_indices = key_indices[self._keys[key_indices] == probe_keys]
        lengths = self._lengths[key_indices]
        mask = np.zeros(self._size, bool)
        offsets = np.repeat(
            self._starts[key_indices] + lengths - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        mask[self._members[offsets]] = True
        return mask
