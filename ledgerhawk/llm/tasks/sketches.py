"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2020).

Each shingle is hashed into one of ``N_BUCKETS`` buckets. A 16-bit register encodes the bucket's
minimum hash as its leading zero count and the ``MANTISSA_BITS`` bits after the first set bit.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from ledgerhawk.llm.tasks.batches import to_bytes_list, iter_text_slices

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Hash bits used after the bucket prefix, limited to what a double can represent exactly.
_VALUE_BITS = 53
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of ``width``-word shingles (all words if fewer)."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    n_shingles = max(len(words) - width + 1, 1)
    hashes = _combine_hashes(
        word_hashes[i : i + n_shingles] for i in range(min(width, len(words)))
    )
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def compute_registers(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers of a sorted shingle set. Empty buckets are 0."""
    registers = np.zeros(N_BUCKETS, np.uint16)
    if len(shingles):
        buckets = shingles >> (64 - BUCKET_BITS)
        is_bucket_min = np.append(True, buckets[1:] != buckets[:-1])
        values = shingles[is_bucket_min] << BUCKET_BITS >> (64 - _VALUE_BITS) | 1
        fraction, exponent = np.frexp(values.astype(float))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers[buckets[is_bucket_min]] = (
            _VALUE_BITS - exponent + 1
        ) << MANTISSA_BITS | mantissa
    return registers


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading zero count in a register, for each set size."""
    bounds = 0.5 ** np.arange(_VALUE_BITS + 1) / N_BUCKETS
    return np.diff(np.exp(sizes[:, None] * np.log1p(-bounds)), axis=1)


def estimate_jaccard(
    registers: np.ndarray, probabilities: np.ndarray, row: int, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates for ``row`` against ``candidates``, and each one's bucket count.

    Truncated registers can match by chance, so the expected number of collisions between
    unrelated sets of these sizes is subtracted first.
    """
    row_sketch = registers[row]
    candidate_sketches = registers[candidates]
    n_used = np.count_nonzero(candidate_sketches | row_sketch, axis=1)
    n_equal = n_used - np.count_nonzero(candidate_sketches != row_sketch, axis=1)
    collisions = (
        probabilities[candidates]
        @ probabilities[row]
        * (N_BUCKETS / (1 << MANTISSA_BITS))
    )
    return (n_equal - collisions) / n_used, n_used


class LSHBandHasher:
    """Splits sketches into bands of ``rows`` registers and hashes each band.

    Short texts leave buckets empty, and empty bands would all collide. Densification fills each
    empty bucket from the first non-empty one in its own random probe order (Shrivastava, 2017).
    """

    def __init__(self, rows: int):
        self.rows, self.n_bands = rows, N_BUCKETS // rows
        sort_keys = np.random.default_rng(0).random((N_BUCKETS, N_BUCKETS)) - np.eye(
            N_BUCKETS
        )
        self._lenders = sort_keys.argsort(axis=0).astype(np.uint8)
        self._turns = self._lenders.argsort(axis=0).astype(np.uint8)

    def keys(self, sketches: list[np.ndarray]) -> np.ndarray:
        """Return one row of band keys per sketch."""
        dense = np.array(
            [self._densified(registers) for registers in sketches], np.uint64
        )
        bands = dense[:, : self.n_bands * self.rows].reshape(
            len(dense), self.n_bands, self.rows
        )
        bands |= np.arange(self.n_bands, dtype=np.uint64)[:, None] << 16
        return _combine_hashes(bands[:, :, row] for row in range(self.rows)).view(
            np.int64
        )

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        min_probe_rank = self._turns[registers > 0].min(axis=0, initial=N_BUCKETS - 1)
        return registers[self._lenders[min_probe_rank, np.arange(N_BUCKETS)]]


def sketch_batches(
    width: int, banding: LSHBandHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text) rows to (doc_id, n_shingles, digest, registers, bands)."""
    for batch in iter_text_slices(batches):
        sets = [shingle_set(text, width) for text in to_bytes_list(batch["text"])]
        sketches = [compute_registers(shingles) for shingles in sets]
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * banding.n_bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "registers": [registers.tobytes() for registers in sketches],
                "bands": pa.ListArray.from_arrays(
                    offsets, banding.keys(sketches).ravel()
                ),
            }
        )


def shingle_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (node, text) rows to (node, n_shingles, registers, shingles), keeping the full set."""
    for batch in iter_text_slices(batches):
        sets = [shingle_set(text, width) for text in to_bytes_list(batch["text"])]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": [len(shingles) for shingles in sets],
                "registers": [
                    compute_registers(shingles).tobytes() for shingles in sets
                ],
                "shingles": [shingles.tobytes() for shingles in sets],
            }
        )


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into an order-sensitive hash."""
    hashes = np.uint64(0)
    for part in parts:
        hashes = (hashes + part) * _MULTIPLIER
        hashes ^= hashes >> 29
    return hashes
