"""Find edges between similar documents within a tile, and contract edges into star graphs."""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhawk.llm.tasks.batches import to_bytes_list, iter_sorted_groups
from ledgerhawk.llm.tasks.sketches import (
    N_BUCKETS,
    estimate_jaccard,
    leading_zero_probabilities,
)

# Takes a row index and candidate row indices within a tile, and returns the matching candidates.
PairVerifier = Callable[[int, np.ndarray], np.ndarray]

# A pair is pruned only if its estimate is this many standard errors below the threshold.
MARGIN = 5.0


def judge_by_sketches(threshold: Fraction, tile: pa.RecordBatch) -> PairVerifier:
    """Build a verifier that accepts pairs whose estimated similarity could meet the threshold."""
    registers = _numbers(tile["registers"], np.uint16).reshape(-1, N_BUCKETS)
    probabilities = leading_zero_probabilities(tile["n_shingles"].to_numpy())
    min_jaccard = float(threshold)

    def filter_by_estimate(row: int, candidates: np.ndarray) -> np.ndarray:
        estimates, n_used = estimate_jaccard(registers, probabilities, row, candidates)
        tolerance = (
            MARGIN * np.sqrt(min_jaccard * (1 - min_jaccard) / n_used) + 1 / n_used
        )
        return candidates[estimates + tolerance >= min_jaccard]

    return filter_by_estimate


def judge_by_sets(threshold: Fraction, tile: pa.RecordBatch) -> PairVerifier:
    """Build a verifier that prefilters by sketch, then checks exact Jaccard with integer math."""
    filter_by_estimate = judge_by_sketches(threshold, tile)
    sizes = tile["n_shingles"].to_numpy()
    codes = (
        pa.array(_numbers(tile["shingles"], np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_freq = np.bincount(codes)
    # A shingle that occurs in only one document of the tile cannot be in any intersection.
    shared = [
        doc_codes[doc_freq[doc_codes] > 1]
        for doc_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    n_shared = np.array([len(doc_codes) for doc_codes in shared])
    shingle_mask = np.zeros(len(doc_freq), bool)

    def filter_by_overlap(
        row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = sizes[row] + sizes[candidates] - overlap
        return candidates[
            overlap * threshold.denominator >= union * threshold.numerator
        ]

    def verify_pairs(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_estimate(
            row,
            filter_by_overlap(
                row, candidates, np.minimum(n_shared[row], n_shared[candidates])
            ),
        )
        if not len(candidates):
            return candidates
        shingle_mask[shared[row]] = True
        hits = shingle_mask.take(
            np.concatenate([shared[candidate] for candidate in candidates])
        )
        shingle_mask[shared[row]] = False
        offsets = np.cumsum(n_shared[candidates]) - n_shared[candidates]
        return filter_by_overlap(
            row, candidates, np.add.reduceat(hits, offsets, dtype=np.int64)
        )

    return verify_pairs


def link_tiles(
    make_judge: Callable[[pa.RecordBatch], PairVerifier],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield (node, root) edges forming a spanning forest of each tile's verified pairs.

    A tile is either one block compared with itself or two blocks compared with each other.
    Pairs that are already connected, by their ``label`` or by edges found here, are skipped.
    """
    for (_, left, right), slices in iter_sorted_groups(
        batches, ["group", "left", "right"]
    ):
        tile = pa.concat_batches(list(slices))
        verifier, labels = make_judge(tile), tile["label"].to_numpy().copy()
        n_left = np.count_nonzero(tile["block"].to_numpy() == left)
        edges = []
        for row in range(n_left):
            start = row + 1 if left == right else n_left
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            if len(candidates) and (
                matched := set(labels[verifier(row, candidates)].tolist())
            ):
                edges += [(label, labels[row]) for label in matched]
                labels[np.isin(labels, list(matched))] = labels[row]
        if edges:
            yield pa.record_batch(list(np.array(edges, np.int64).T), ["node", "root"])


def rarest_shingles(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (node, label, keys, n_leading) rows such that matching nodes in a group share a key.

    Implements prefix filtering (Xiao et al., 2008). With all sets sorted in the same order, the
    first shingle common to two matching sets is in the ``keys`` prefix of both, and within the
    first ``n_leading`` of the smaller set. This holds for any ordering. The group's sample is
    only used to sort frequent shingles last, so that few nodes share a key.
    """
    for (group, _), slices in iter_sorted_groups(batches, ["group", "block"]):
        tile = pa.concat_batches(list(slices))
        members = tile.filter(pc.invert(tile["is_sample"]))
        if not members.num_rows:
            continue
        sample = _numbers(tile["shingles"].filter(tile["is_sample"]), np.uint64)
        # Append the maximum hash as a sentinel so searchsorted always returns a valid index.
        vocab, doc_freq = np.unique(
            np.append(sample, ~np.uint64(0)), return_counts=True
        )
        keys, n_leading = [], []
        for shingle_bytes in to_bytes_list(members["shingles"]):
            shingles = np.frombuffer(shingle_bytes, np.uint64)
            indices = vocab.searchsorted(shingles)
            freq_order = np.argsort(
                doc_freq[indices] * (vocab[indices] == shingles), kind="stable"
            )
            prefix_length = math.floor(len(shingles) * (1 - threshold)) + 1
            keys.append(shingles[freq_order[:prefix_length]].view(np.int64) ^ group)
            n_leading.append(
                math.floor(len(shingles) * (1 - threshold) / (1 + threshold)) + 1
            )
        columns = [members["node"], members["label"], keys, n_leading]
        yield pa.record_batch(columns, ["node", "label", "keys", "n_leading"])


def contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each node points to the minimum of its local component."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch([nodes[is_leaf], nodes[roots][is_leaf]], ["node", "root"])


def _numbers(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(to_bytes_list(column)), dtype)
