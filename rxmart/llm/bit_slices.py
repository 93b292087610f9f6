"""Exact cross-products of integer vectors, computed from their bit planes.

Bit `a` of one dimension is packed into one word per 64 rows. The popcount of its AND with bit `b`
of another dimension counts the rows with both bits set, each of which adds 2^(a + b) to the dot
product of the two dimensions. There is no rounding, so the sums are independent of row order.
"""

from __future__ import annotations

import numpy as np


def cross_products(values: np.ndarray) -> np.ndarray:
    """Sum the outer product of (1, v) with itself over all rows v, as Python integers.

    Entry [0, 0] is the row count, and the rest of row 0 holds the sum of each dimension.
    """
    mins = values.min(axis=0)
    # Subtracting the minimum makes values unsigned and limits the bit planes to their range.
    shifted = np.vstack(
        [np.ones(len(values), np.uint64), (values - mins).view(np.uint64).T]
    )
    products = _weighted_popcounts(_to_bit_planes(shifted), len(values))

    offsets = np.append(0, mins).astype(object)
    cross_terms = np.outer(products[0], offsets)
    return (
        products
        + cross_terms
        + cross_terms.T
        + len(values) * np.outer(offsets, offsets)
    )


def _to_bit_planes(dimensions: np.ndarray) -> np.ndarray:
    """Pack values into 64-bit words, indexed by bit, dimension and group of 64 rows."""
    padded = np.ascontiguousarray(
        np.pad(dimensions, ((0, 0), (0, -dimensions.shape[1] % 64)))
    )
    bits = range(int(padded.max()).bit_length())
    planes = [np.packbits(padded & np.uint64(1 << bit) != 0, axis=1) for bit in bits]
    return np.stack(planes).view(np.uint64)


def _weighted_popcounts(planes: np.ndarray, n_rows: int) -> np.ndarray:
    n_bits, n_dims, _ = planes.shape
    fits_64_bits = n_rows << 2 * n_bits < 1 << 63
    weights = np.array(
        [1 << bit for bit in range(n_bits)], np.int64 if fits_64_bits else object
    )
    products = np.zeros((n_dims, n_dims), weights.dtype)
    for dim in range(n_dims):
        common_bits = planes[:, None, dim, None] & planes[None, :, dim:]
        counts = (
            np.bitwise_count(common_bits)
            .sum(axis=-1, dtype=np.int64)
            .astype(weights.dtype)
        )
        products[dim, dim:] = products[dim:, dim] = weights @ (weights @ counts)
    return products.astype(object)
