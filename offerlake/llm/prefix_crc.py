"""Compute the CRC-32 of any substring from the running CRCs of two prefixes.

A CRC is linear over GF(2): ``crc(a + b) = shift(crc(a), len(b)) ^ crc(b)``, where the shift multiplies by
``x^(8 len(b))`` modulo the CRC polynomial. XORing the shorter prefix's shifted CRC with the longer prefix's
CRC therefore gives the substring's CRC without rescanning its bytes.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np

_LANE_BYTES = 128


class CrcShifter:
    """Multiplies CRCs by ``x^(8 n)``, using one linear map per hex digit of ``n``, stored as per-byte lookup tables."""

    def __init__(self) -> None:
        # CRC lookup table: the state of a register holding a single byte value after it processes a zero byte.
        self.byte_step = np.array(
            [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)],
            np.uint32,
        )
        identity = (
            (np.arange(256) << 8 * np.arange(4)[:, None]).astype(np.uint32).ravel()
        )
        base_shift = self.byte_step[identity & 0xFF] ^ (identity >> 8)
        self._digits = []
        for _ in range(8):
            powers = [identity]
            for _ in range(16):
                powers.append(_apply_linear_maps(base_shift, 0, powers[-1]))
            base_shift = powers.pop()
            self._digits.append(np.concatenate(powers))

    def __call__(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shifted = _apply_linear_maps(self._digits[0], (lengths & 15) << 10, crcs)
        active_indices = np.flatnonzero(lengths > 15)
        for digit_index, tables in enumerate(self._digits[1:], 1):
            remaining_digits = lengths[active_indices] >> 4 * digit_index
            shifted[active_indices] = _apply_linear_maps(
                tables, (remaining_digits & 15) << 10, shifted[active_indices]
            )
            active_indices = active_indices[remaining_digits > 15]
        return shifted


class PrefixCrcs:
    """The running CRC after every byte of a buffer.

    The computation is vectorised over fixed-size lanes, each seeded with the CRC of all preceding bytes.
    """

    def __init__(self, data: np.ndarray, shifter: CrcShifter) -> None:
        lanes = np.append(
            data, np.zeros(_LANE_BYTES - len(data) % _LANE_BYTES, np.uint8)
        ).reshape(-1, _LANE_BYTES)
        initial_crcs = accumulate(
            lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
        )
        self._shifts = shifter
        self._registers = np.empty(lanes.shape[::-1], np.uint32)
        register = ~np.fromiter(initial_crcs, np.uint32, len(lanes))
        for offset, values in enumerate(np.ascontiguousarray(lanes.T)):
            self._registers[offset] = register
            register = shifter.byte_step.take(register.astype(np.uint8) ^ values) ^ (
                register >> 8
            )

    def prefix(self, ends: np.ndarray) -> np.ndarray:
        """Return the CRC of ``data[:end]`` for each end offset."""
        lane, offset = np.divmod(ends, _LANE_BYTES)
        return ~self._registers[offset, lane]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the CRC of ``data[start:end]`` for each pair of offsets."""
        return self.prefix(ends) ^ self._shifts(self.prefix(starts), ends - starts)


def _apply_linear_maps(
    tables: np.ndarray, table_offsets: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    """Apply the linear maps whose four 256-entry lookup tables start at ``table_offsets``."""
    result = np.zeros_like(values)
    for byte_index in range(4):
        result ^= tables.take(
            table_offsets + 256 * byte_index + (values >> 8 * byte_index & 0xFF)
        )
    return result
