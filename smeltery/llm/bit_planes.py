"""Hamming-distance search over bit-sliced fingerprints.

Fingerprints are grouped into blocks of 64, and plane ``b`` of a block is one machine word holding
bit ``b`` of each fingerprint. A query is compared with all 64 lanes at once, and the distances are
accumulated in bit-sliced counters that take a few more words.
"""

from collections.abc import Iterator

import numpy as np

_ALL_LANES_MASK = np.uint64(2**64 - 1)
# Number of query-to-block comparisons per vectorized batch.
_COMPARISON_BATCH_SIZE = 2**14


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs ``i < j < ends[i]`` of unsigned fingerprints at most ``radius`` bits apart.

    Pairs are yielded in batches of bounded size, as arrays of shape ``(2, n)``.
    """
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    block_counts = (ends[queries] - 1) // 64 - (queries + 1) // 64 + 1
    boundaries = (
        np.flatnonzero(np.diff(block_counts.cumsum() // _COMPARISON_BATCH_SIZE)) + 1
    )
    for batch, counts in zip(
        np.split(queries, boundaries), np.split(block_counts, boundaries)
    ):
        query = batch.repeat(counts)
        block_offsets = np.arange(len(query)) - (counts.cumsum() - counts).repeat(
            counts
        )
        block = (query + 1) // 64 + block_offsets
        skip_low = np.maximum(query + 1 - 64 * block, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (block + 1) - ends[query], 0).astype(np.uint64)
        lanes = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        yield _compare_blocks(fingerprints, planes, query, block, lanes, radius)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by ``[bit, block]``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    planes = [
        np.packbits((padded >> bit) & 1 == 1, bitorder="little") for bit in range(64)
    ]
    return np.stack(planes).view("<u8")


def _compare_blocks(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Compare each query with the given lanes of its block and return pairs within ``radius``."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full_like(lanes, _ALL_LANES_MASK if bias >> i & 1 else 0)
        for i in range(width)
    ]
    value = fingerprints[query]
    for bit in range(0, 64, 2):
        a, b = (
            planes[p, block] ^ ((value >> p) & 1) * _ALL_LANES_MASK
            for p in (bit, bit + 1)
        )
        # A carry-save adder consumes two difference planes and propagates a single carry.
        half_sum = a ^ b
        counter_bits[0], carry = counter_bits[0] ^ half_sum, (a & b) | (
            counter_bits[0] & half_sum
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lanes)
            query, block, value, lanes = (
                query[active],
                block[active],
                value[active],
                lanes[active],
            )
            counter_bits = [counter_bit[active] for counter_bit in counter_bits]
    comparison, lane = np.nonzero(_unpack_bits(lanes))
    return np.stack([query[comparison], 64 * block[comparison] + lane])
