"""Multi-index hashing to find all 64-bit fingerprints within a Hamming radius (Norouzi et al., 2012)."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tablewash.llm.text import ROLLING_BASE, concat_ranges, mix64


class KeyTable(NamedTuple):
    """Index of uniformly distributed 64-bit keys, with a bitmap prefilter for lookups that mostly miss."""

    keys: np.ndarray
    order: np.ndarray
    occupied: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        prefix_bits = len(keys).bit_length() + 5
        bitmap = np.zeros(1 << prefix_bits, bool)
        sort_order = np.argsort(keys)
        bitmap[keys >> np.uint64(64 - prefix_bits)] = True
        return cls(keys[sort_order], sort_order, bitmap, np.uint64(64 - prefix_bits))

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all exact matches."""
        candidates = np.flatnonzero(
            self.occupied.take((probes >> self.shift).view(np.int64))
        )
        starts, ends = (
            np.searchsorted(self.keys, probes[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, ends - starts),
            self.order[concat_ranges(starts, ends - starts)],
        )


class HammingIndex:
    """Index for finding fingerprints in the query's group within a Hamming distance of `radius`.

    The bits are split into `radius // 2 + 1` blocks. Fingerprints within the radius differ by at most one
    bit in some block, so probing each block and all its single-bit flips gives no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int
    ) -> None:
        self.fingerprints = fingerprints
        self.groups = groups
        self.radius = radius
        n_blocks = radius // 2 + 1
        blocks = [
            range(*bounds)
            for bounds in pairwise(
                64 * block // n_blocks for block in range(n_blocks + 1)
            )
        ]
        self.masks = np.array(
            [sum(1 << bit for bit in block) for block in blocks], np.uint64
        )
        self.flips = np.array(
            [flip for block in blocks for flip in (0, *(1 << bit for bit in block))],
            np.uint64,
        )
        self.flipped_blocks = np.repeat(
            np.arange(n_blocks), [len(block) + 1 for block in blocks]
        )
        self.table = KeyTable.of(
            self._keys(fingerprints, groups, np.arange(n_blocks), np.uint64(0))
        )

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and entry indices of all distinct same-group pairs within the radius."""
        probe_idx, key_idx = self.table.find(
            self._keys(fingerprints, groups, self.flipped_blocks, self.flips)
        )
        query_idx = probe_idx // len(self.flips)
        entry_idx = key_idx // len(self.masks)
        within_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self.fingerprints[entry_idx])
            <= self.radius
        )
        pair_keys = (query_idx * len(self.groups) + entry_idx)[
            within_radius & (groups[query_idx] == self.groups[entry_idx])
        ]
        return np.divmod(np.unique(pair_keys), max(1, len(self.groups)))

    def _keys(
        self,
        fingerprints: np.ndarray,
        groups: np.ndarray,
        blocks: np.ndarray,
        flips: np.ndarray,
    ) -> np.ndarray:
        block_values = (fingerprints[:, None] & self.masks[blocks]) ^ flips
        return (
            block_values * np.uint64(ROLLING_BASE)
            + mix64(groups)[:, None]
            + mix64(~blocks)
        ).reshape(-1)
