"""A keyed permutation of 0 to ``size - 1`` without a lookup table (Black and Rogaway, 2002).

A Feistel network permutes the integers below the next power of four. Cycle walking reapplies it to
out-of-range results until they are in range, which takes fewer than four iterations on average.
"""

import numpy as np
import xxhash

_ROUNDS = 8


def permute(
    values: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation to each of ``values``, or its inverse if ``inverse`` is set."""
    result = np.array(values).astype(np.uint64)
    if (result >= size).any():
        raise ValueError(f"Only the numbers from 0 to {size - 1} can be permuted")
    half_bits = ((size - 1).bit_length() + 1) // 2
    round_keys = [xxhash.xxh64_intdigest(f"{key} {i}".encode()) for i in range(_ROUNDS)]
    pending = np.arange(len(result))
    while len(pending):
        result[pending] = _apply_feistel_rounds(
            result[pending], half_bits, round_keys[::-1] if inverse else round_keys
        )
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


def _apply_feistel_rounds(
    values: np.ndarray, half_bits: int, round_keys: list[int]
) -> np.ndarray:
    mask = 2**half_bits - 1
    left, right = values >> half_bits, values & mask
    for key in round_keys:
        left, right = right, left ^ _splitmix64_finalize(right + np.uint64(key)) & mask
    return right << half_bits | left


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
