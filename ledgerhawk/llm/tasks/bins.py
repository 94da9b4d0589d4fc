"""Best-fit bin packing with conflict constraints, applied per shard."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from ledgerhawk.llm.tasks.batches import iter_sorted_groups


@dataclass
class _Bin:
    """Conflict state of a bin: bitmaps of its clusters and of the sources at their limit."""

    clusters: int = 0
    full_sources: int = 0
    sources: list[int] = field(default_factory=list)


def pack_best_fit(
    chunks: Iterable[tuple[int, int, int | None]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each (length, source index, cluster index or None), in order.

    Open bins are sorted by remaining capacity. The search starts at the tightest bin that fits
    the chunk and scans forward to the first one without a conflict.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source, cluster in chunks:
        source_bit = 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        for index in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[index][1]]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                remaining, bin_id = open_bins.pop(index)
                break
        else:
            remaining = capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)

        target_bin.clusters |= cluster_bit
        target_bin.sources.append(source)
        if target_bin.sources.count(source) == max_per_source:
            target_bin.full_sources |= source_bit
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
        yield bin_id, capacity - remaining


def pack_shards(
    capacity: int, max_per_source: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``sequence_id`` and ``offset`` to chunks sorted by shard, then by descending length."""
    for (shard,), slices in iter_sorted_groups(batches, ["shard"]):
        rows = pa.concat_batches(list(slices))
        sources = (
            rows["source"].dictionary_encode(null_encoding="encode").indices.to_pylist()
        )
        clusters = rows["cluster"].dictionary_encode().indices.to_pylist()
        chunks = zip(rows["n_tokens"].to_pylist(), sources, clusters, strict=True)
        bin_ids, offsets = np.array(
            list(pack_best_fit(chunks, capacity, max_per_source))
        ).T
        rows = rows.append_column("sequence_id", pa.array(bin_ids * n_shards + shard))
        yield rows.append_column("offset", pa.array(offsets))
