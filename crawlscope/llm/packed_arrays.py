"""Number arrays as short byte strings, for what is shuffled or stored in bulk."""

from __future__ import annotations

import numpy as np
import zstandard


def planes(values: np.ndarray) -> bytes:
    """An array packed byte plane by byte plane, as high bytes are often alike."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def values_of(packed: bytes, kind: type) -> np.ndarray:
    """The array that `planes` packed."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def steps(values: np.ndarray) -> bytes:
    """An array in rising order, packed by the differences of neighbours; any other order works too."""
    return planes(np.diff(values, prepend=values.dtype.type(0)))


def from_steps(packed: bytes, kind: type) -> np.ndarray:
    """The array that `steps` packed."""
    return np.cumsum(values_of(packed, kind), dtype=kind)
