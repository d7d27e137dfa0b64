"""Vectorised polynomial hashing of array slices."""

from collections.abc import Callable

import numpy as np

# The base must be odd to be invertible modulo 2^64. This value is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def slice_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that takes `starts` and `ends` and hashes each slice of `values` in constant time.

    Equal slices have equal hashes regardless of position. Prefer the high bits, which are well mixed.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    inverse_powers = np.ones(len(values) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)) * values,
        out=prefix_sums[1:],
    )
    np.cumprod(
        np.full(len(values), _HASH_BASE_INVERSE, np.uint64), out=inverse_powers[1:]
    )
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )
