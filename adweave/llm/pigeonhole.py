"""Hamming-distance similarity self-join on 64-bit fingerprints.

Based on Qin et al., "GPH: Similarity search in Hamming space" (2018). Split the bits into m partitions
and assign each a threshold of at least -1, with the thresholds summing to distance - m + 1. By the
pigeonhole principle, two fingerprints within the distance are within the threshold in at least one
partition. Any such allocation finds every match, so each fingerprint uses the one that minimizes its
estimated candidate count. Grouping correlated bits skews the partitions, which increases the benefit.

Fingerprints are bucketed into cells keyed by the leading bits of a partition. A probe is shuffled once
per target cell and enumerates the remaining bits locally. Hot cells are split into tiles across tasks,
and each task returns a spanning forest of its matches, so the full set of pairs is never emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adweave.llm.arrays import iter_blocks, expand_ranges, lengths_to_offsets
from adweave.llm.tasks import map_batches, sum_counts

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
MAX_CELL_BITS = 20
CELL_ROWS = 512
TILE_ROWS = 2_048
PAIRS_PER_STEP = 1 << 19

_ENTRY_SENTINEL = -1


def find_spanning_edges(
    fingerprints_df: DataFrame, distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of fingerprints linked within `distance` bits.

    The input must be a single column of distinct, non-null fingerprints. It is scanned several times,
    so it should be read directly from storage. Statistics are fixed-size and computed over the full input.
    """
    count = fingerprints_df.count()
    cooccurrences = sum_counts(
        fingerprints_df,
        lambda batch: _count_bit_cooccurrences(_batch_to_uint64(batch)),
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
    )
    partitions = partition_bits_by_correlation(
        _compute_bit_correlation(cooccurrences, count),
        choose_bit_partition_count(count),
    )
    layout = BitLayout(
        partitions,
        min((count // CELL_ROWS).bit_length(), MAX_CELL_BITS, *map(len, partitions)),
    )
    histograms = sum_counts(
        fingerprints_df,
        lambda batch: layout.histograms(_batch_to_uint64(batch)),
        layout.histogram_shape,
    )
    planner = ProbePlanner(layout, histograms, count, distance)
    loads = sum_counts(
        fingerprints_df,
        lambda batch: planner.loads(_batch_to_uint64(batch)),
        (2, layout.cells),
    )
    rows_per_slice = np.maximum(
        tile_rows, 2 * loads.sum(axis=1, keepdims=True) >> MAX_CELL_BITS
    )
    slice_counts = fingerprints_df.sparkSession.sparkContext.broadcast(
        np.ceil(loads / rows_per_slice).astype(np.int32)
    )

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield _assign_tiles(
                *planner.routes(_batch_to_uint64(batch)), *slice_counts.value
            )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, layout, distance)

    routed_df = map_batches(
        fingerprints_df,
        route_to_tiles,
        "cell int, tile long, fingerprint long, radius byte",
    )
    return routed_df.groupBy("cell", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def choose_bit_partition_count(n_fingerprints: int) -> int:
    """Choose a partition count that gives each partition about as many possible values as there are fingerprints."""
    return max(2, round(FINGERPRINT_BITS / max(n_fingerprints.bit_length(), 16)))


def partition_bits_by_correlation(
    correlation: np.ndarray, count: int
) -> list[list[int]]:
    """Split the bits into `count` evenly sized partitions, greedily adding the most correlated bit to each."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(unassigned, count)):
        members = [
            unassigned.pop(
                int(
                    abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
                )
            )
        ]
        while len(members) < size:
            members.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, members)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds, indexed by [partition, probe], using dynamic programming over partitions.

    `costs[partition, units, probe]` is the cost of threshold `units - 1`. Units must sum to
    distance + 1 across partitions, which is the largest `units` index in `costs`.
    """
    n_partitions, n_levels, n_probes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    units = np.empty((n_partitions, n_probes), np.int64)
    remaining = np.full(n_probes, n_levels - 1)
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = choices[partition - 1][remaining, np.arange(n_probes)]
        remaining -= units[partition]
    units[0] = remaining
    return units - 1


@dataclass(frozen=True)
class BitLayout:
    """Bit positions of each partition. The first `cell_bits` positions form the cell key."""

    partitions: list[list[int]]
    cell_bits: int

    @property
    def cells(self) -> int:
        """The total number of cells across all partitions."""
        return len(self.partitions) << self.cell_bits

    @property
    def sections(self) -> list[tuple[int, list[int]]]:
        """(partition index, bits) pairs, with each partition split into sections small enough for a histogram."""
        splits = [
            np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
            for bits in self.partitions
        ]
        return [
            (partition, section.tolist())
            for partition, sections in enumerate(splits)
            for section in sections
        ]

    @property
    def histogram_shape(self) -> tuple[int, int]:
        """The shape of the array returned by `histograms`."""
        return len(self.sections), 1 << HISTOGRAM_BITS

    def histograms(self, values: np.ndarray) -> np.ndarray:
        """Return the value counts for each section."""
        counts = [
            np.bincount(_extract_bits(values, bits), minlength=1 << HISTOGRAM_BITS)
            for _, bits in self.sections
        ]
        return np.array(counts)


class ProbePlanner:
    """Plans which cells index each fingerprint, which cells it probes, and the radius of each probe."""

    def __init__(
        self, layout: BitLayout, histograms: np.ndarray, count: int, distance: int
    ) -> None:
        self._layout = layout
        self._count = count
        self._distance = distance
        self._sections = [
            (
                partition,
                bits,
                _compute_distance_distribution(
                    histogram / max(count, 1), len(bits), distance
                ),
            )
            for (partition, bits), histogram in zip(
                layout.sections, histograms, strict=True
            )
        ]

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate candidates plus lookups for `allocate_thresholds`, assuming sections are independent."""
        radii = range(self._distance + 1)
        probs = np.zeros((len(self._layout.partitions), len(radii), len(values)))
        probs[:, 0] = 1
        for partition, bits, distribution in self._sections:
            section_probs, partition_probs = (
                distribution[:, _extract_bits(values, bits)],
                probs[partition],
            )
            probs[partition] = [
                (section_probs[: radius + 1] * partition_probs[radius::-1]).sum(axis=0)
                for radius in radii
            ]
        lookups = np.array(
            [
                [math.comb(len(bits), radius) for radius in radii]
                for bits in self._layout.partitions
            ]
        )
        return np.pad(
            (self._count * probs + lookups[:, :, None]).cumsum(axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )

    def routes(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return target cells, fingerprints and remaining probe radii (`_ENTRY_SENTINEL` for index entries)."""
        width, routes = self._layout.cell_bits, []
        for partition, thresholds in enumerate(allocate_thresholds(self.costs(values))):
            entry_cells = partition << width | _extract_bits(
                values, self._layout.partitions[partition][:width]
            )
            flip_masks = _build_flip_masks(width, int(thresholds.max(initial=0)))
            flip_counts = np.bitwise_count(flip_masks).astype(np.int64)
            probe_idx, mask_idx = expand_ranges(
                0, np.searchsorted(flip_counts, thresholds, side="right")
            )
            routes.append((entry_cells, values, np.full(len(values), _ENTRY_SENTINEL)))
            routes.append(
                (
                    entry_cells[probe_idx] ^ flip_masks[mask_idx],
                    values[probe_idx],
                    thresholds[probe_idx] - flip_counts[mask_idx],
                )
            )
        cells, fingerprints, radii = map(np.concatenate, zip(*routes, strict=True))
        return cells, fingerprints, radii

    def loads(self, values: np.ndarray) -> np.ndarray:
        """Count the index entries and probes routed to each cell."""
        cells, _, radii = self.routes(values)
        n_cells = self._layout.cells
        return np.bincount(
            cells + n_cells * (radii != _ENTRY_SENTINEL), minlength=2 * n_cells
        ).reshape(2, n_cells)


def _assign_tiles(
    cells: np.ndarray,
    values: np.ndarray,
    radii: np.ndarray,
    entry_slices: np.ndarray,
    probe_slices: np.ndarray,
) -> list[np.ndarray]:
    """Tile each cell, replicating entries across a row and probes down a column so each pair shares exactly one tile."""
    height = entry_slices[cells]
    width = probe_slices[cells]
    is_entry = radii == _ENTRY_SENTINEL
    hashes = (values * np.uint64(0x9E3779B97F4A7C15) >> 33).astype(np.int64)
    route_idx, replica_idx = expand_ranges(0, np.where(is_entry, width, height))
    rows = np.where(
        is_entry[route_idx], hashes[route_idx] % height[route_idx], replica_idx
    )
    columns = np.where(
        is_entry[route_idx], replica_idx, hashes[route_idx] % width[route_idx]
    )
    return [
        cells[route_idx],
        rows * width[route_idx] + columns,
        values[route_idx].view(np.int64),
        radii[route_idx],
    ]


def _link_tile(tile: pa.Table, layout: BitLayout, distance: int) -> pa.Table:
    """Find and verify a tile's candidate pairs, then link each match to the minimum of its local component."""
    nodes, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    values = nodes.view(np.uint64)
    radii = tile["radius"].to_numpy()
    roots = np.arange(len(nodes))
    bits = layout.partitions[tile["cell"][0].as_py() >> layout.cell_bits][
        layout.cell_bits :
    ]
    signatures = _extract_bits(values, bits)
    entries = node_ids[radii == _ENTRY_SENTINEL]
    entries = entries[np.argsort(signatures[entries])]
    for radius in np.unique(radii[radii != _ENTRY_SENTINEL]):
        probes = node_ids[radii == radius]
        flip_masks = _build_flip_masks(len(bits), int(radius))
        for left, right in _iter_candidate_pairs(
            probes, entries, signatures, flip_masks
        ):
            is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
            roots = _union_sets(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def _iter_candidate_pairs(
    probes: np.ndarray,
    entries: np.ndarray,
    signatures: np.ndarray,
    flip_masks: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, entry) pairs whose signatures differ by one of `flip_masks`.

    `entries` must be sorted by signature.
    """
    entry_signatures = signatures[entries]
    for probe_batch in np.array_split(
        probes, len(probes) * len(flip_masks) // PAIRS_PER_STEP + 1
    ):
        probe_ids = np.repeat(probe_batch, len(flip_masks))
        lookup_keys = (signatures[probe_batch, None] ^ flip_masks).ravel()
        starts = np.searchsorted(entry_signatures, lookup_keys)
        counts = np.searchsorted(entry_signatures, lookup_keys, side="right") - starts
        for block in iter_blocks(lengths_to_offsets(counts), PAIRS_PER_STEP):
            lookup_idx, entry_idx = expand_ranges(starts[block], counts[block])
            yield probe_ids[block][lookup_idx], entries[entry_idx]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair and return each node's root, the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _batch_to_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy().view(np.uint64)


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits from each value and pack them into the low-order positions."""
    packed = np.zeros(len(values), np.uint64)
    for position, bit in enumerate(bits):
        packed |= (values >> bit & 1) << position
    return packed.astype(np.int64)


@cache
def _build_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set, in ascending order of popcount."""
    bit_combinations = (
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(width), n_bits)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _compute_distance_distribution(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each exact distance from each section value, as [distance, value]."""
    values = np.arange(1 << width)
    distribution = np.zeros((distance + 1, 1 << width))
    for mask in _build_flip_masks(width, distance):
        distribution[int(mask).bit_count()] += frequencies[values ^ mask]
    return distribution


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set in the same value."""
    bits = (values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64)


def _compute_bit_correlation(cooccurrences: np.ndarray, count: int) -> np.ndarray:
    joint_probs = cooccurrences / max(count, 1)
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    return (joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(stddev, stddev)
