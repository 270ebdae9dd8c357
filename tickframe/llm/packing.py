"""Sorted keys with counts, packed into little space to be stored or shuffled."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted keys and their counts: differences of keys, all their lowest bytes first, compressed."""
    numbers = np.stack([np.diff(keys.astype(np.uint64), prepend=np.uint64(0)), times.astype(np.uint64)])
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)).tobytes(), 3)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What was packed: the keys, and their counts."""
    numbers = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(2, 8, -1).transpose(0, 2, 1)
    keys, times = np.ascontiguousarray(numbers).view(np.uint64)[..., 0]
    return np.cumsum(keys, dtype=np.uint64), times.astype(np.int64)
