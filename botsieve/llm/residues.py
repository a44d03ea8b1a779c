"""Exact integer matrix multiplication at float32 speed, using a residue number system.

A float32 represents every integer up to 2 ** 24 exactly. Residues modulo a prime below 256, centred between -125 and
125, can therefore be multiplied and summed 1,024 at a time, in any order, without rounding error. The results are
combined with Garner's algorithm for the Chinese remainder theorem. Its digits are also centred, so the sign needs no
separate handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
MAX_EXACT_TERMS = 1024


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - (values + prime // 2) // prime * prime


def select_primes(left: np.ndarray, right: np.ndarray) -> Sequence[int]:
    """Return the fewest primes that cover the Cauchy-Schwarz bound on inner products of ``left`` and ``right`` rows."""
    bound = 1.001 * math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    if bound >= 2**63:
        raise OverflowError(
            "The inner products may not fit 64 bits; use a smaller scale"
        )
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) > 2 * bound
    )


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Convert an integer matrix to a stack of float32 residue matrices, one per prime."""
    return np.stack(
        [_centred_mod(matrix, prime).astype(np.float32) for prime in primes]
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Compute the exact integer product ``left @ right.T`` of two matrices encoded with ``to_residues``."""
    result = np.zeros((left.shape[1], right.shape[1]), np.int64)
    modulus = 1
    for prime, left_residues, right_residues in zip(primes, left, right):
        delta = -result
        for start in range(0, left_residues.shape[1], MAX_EXACT_TERMS):
            chunk = slice(start, start + MAX_EXACT_TERMS)
            delta += (left_residues[:, chunk] @ right_residues[:, chunk].T).astype(
                np.int64
            )
        result += modulus * _centred_mod(
            _centred_mod(delta, prime) * pow(modulus, -1, prime), prime
        )
        modulus *= prime
    return result
