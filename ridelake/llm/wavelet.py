"""Wavelet matrix for storing a shard's token ids (Claude and Navarro, SPIRE 2012).

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after the ids
have been stably sorted by the previous bit. Queries use rank and select operations to traverse the planes,
in time proportional to the number of planes. Operations are vectorized over arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ridelake.llm.batches import sizes_to_offsets

BLOCK_WORDS = 8
_BLOCK_BITS = 64 * BLOCK_WORDS
_SELECT_BATCH_SIZE = 1 << 14
_SORT_BATCH_SIZE = 1 << 16


def num_blocks(length: int) -> int:
    """Return the number of blocks for a plane of ``length`` bits, including room for the one-past-the-end position."""
    return length // _BLOCK_BITS + 1


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in blocks of eight 64-bit words, with cumulative popcounts before each block and at the end."""

    words: np.ndarray
    ones_before: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(
            packed, (0, num_blocks(len(bits)) * _BLOCK_BITS // 8 - len(packed))
        )
        words = padded.view("<u8").reshape(-1, BLOCK_WORDS)
        return cls(
            words,
            sizes_to_offsets(np.bitwise_count(words).sum(axis=1)).astype("<u4"),
            len(bits),
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        popcounts = np.where(
            prefix_lengths > 0,
            np.bitwise_count(self.words[block] << (64 - prefix_lengths) % 64),
            0,
        )
        return self.ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each 0-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        matches = (
            np.unpackbits(self.words[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        is_before_target = (
            matches.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block])[:, None]
        )
        return block * _BLOCK_BITS + is_before_target.sum(axis=1)

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions in this plane to positions in the next plane, given their bits."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    def sort(self, ids: np.ndarray) -> np.ndarray:
        """Stably sort ids by this plane's bits, producing the next plane's order."""
        result = np.empty_like(ids)
        for chunk, indices, target in self._moves():
            ids[chunk].take(indices, out=result[target], mode="clip")
        return result

    def unsort(self, ids: np.ndarray) -> np.ndarray:
        """Invert :meth:`sort`."""
        result = np.empty_like(ids)
        for chunk, indices, target in self._moves():
            result[chunk][indices] = ids[target]
        return result

    def _moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield sort steps that fit in the CPU cache: (source chunk, indices of one bit value in it, target slice)."""
        bits, write_offsets = self.bits(), [0, self.zeros]
        for start in range(0, self.length, _SORT_BATCH_SIZE):
            chunk = slice(start, start + _SORT_BATCH_SIZE)
            for bit, indices in enumerate(
                map(np.flatnonzero, (~bits[chunk], bits[chunk]))
            ):
                yield chunk, indices, slice(
                    write_offsets[bit], write_offsets[bit] + len(indices)
                )
                write_offsets[bit] += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids stored at the bit width of the largest id, plus 1/16 overhead for the rank index."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            ids = planes[-1].sort(ids) if planes else ids
            planes.append(BitPlane.of(ids & (1 << shift) != 0))
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by inverting each plane's sort, from last to first."""
        *upper_planes, last_plane = self.planes
        ids = last_plane.bits().astype(np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(upper_planes), 1):
            ids[plane.zeros :] |= 1 << shift
            ids = plane.unsort(ids)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, stop)``."""
        return len(self._run(token_id, start, len(self) if stop is None else stop))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        token_range = self._run(token_id, 0, len(self))
        positions = np.arange(token_range.start, token_range.stop)
        for start in range(0, len(token_range), _SELECT_BATCH_SIZE):
            batch = positions[start : start + _SELECT_BATCH_SIZE]
            for plane, bit in reversed(self._path(token_id)):
                batch[:] = plane.select(bit, batch - plane.zeros * bit)
        return positions

    def _run(self, token_id: int, start: int, stop: int) -> range:
        """Map an id's occurrences in ``[start, stop)`` to their contiguous range after the last plane's sort."""
        if not 0 <= token_id < 1 << len(self.planes):
            return range(0)
        bounds = np.clip([start, stop], 0, len(self))
        for plane, bit in self._path(token_id):
            bounds = plane.descend(bounds, bit)
        return range(*bounds.tolist())

    def _path(self, token_id: int) -> list[tuple[BitPlane, bool]]:
        return [
            (plane, digit == "1")
            for plane, digit in zip(self.planes, f"{token_id:0{len(self.planes)}b}")
        ]
