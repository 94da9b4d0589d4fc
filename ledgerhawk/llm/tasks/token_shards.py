"""Read and write shard files of bit-packed token ids.

A shard file contains data blocks, four index arrays and a trailer. All numbers are little-endian.

- A block stores the token ids of whole documents, ``bits`` bits each, least significant bit
  first. It is padded to a multiple of eight ids, and eight ids take exactly ``bits`` bytes.
- The int64 index arrays: document ids, document end offsets in tokens, block end offsets in
  tokens, and block start offsets in bytes.
- The trailer: ``bits``, the document count and the block count as int64, then ``MAGIC``.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast

from ledgerhawk.llm.tasks.batches import iter_sorted_groups, iter_text_slices
from ledgerhawk.llm.tasks.tokens import Encoder

MAGIC = b"LHTOKEN1"
_TRAILER = "<3q8s"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids. Ids must be below ``2 ** bits``, and ``bits`` at most 32."""
    id_groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed_rows = np.zeros((len(id_groups), bits + 8), np.uint8)
    for lane, (view, shift) in enumerate(_lanes(packed_rows, bits)):
        view |= id_groups[:, lane].astype(np.uint64) << shift
    return packed_rows[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack bit-packed token ids, including any padding."""
    packed_rows = np.pad(
        np.frombuffer(data, np.uint8).reshape(-1, bits), [(0, 0), (0, 8)]
    )
    id_groups = np.empty((len(packed_rows), 8), "<u4")
    for lane, (view, shift) in enumerate(_lanes(packed_rows, bits)):
        id_groups[:, lane] = view >> shift & (1 << bits) - 1
    return id_groups.ravel()


def _lanes(packed_rows: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield a 64-bit view across all rows and a bit shift for each of the eight id positions."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        yield packed_rows[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift


class TokenShard:
    """Random-access reader for an open shard file. Reads only the index and requested bytes."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_size = struct.calcsize(_TRAILER)
        trailer = file.read_at(trailer_size, max(file.size() - trailer_size, 0))
        if len(trailer) < trailer_size or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        self.bits, n_documents, n_blocks, _ = struct.unpack(_TRAILER, trailer)
        index_size = 16 * (n_documents + n_blocks)
        index = file.read_at(index_size, file.size() - trailer_size - index_size)
        self.doc_ids, document_ends, block_ends, self._block_offsets = np.split(
            np.frombuffer(index, "<i8"), np.cumsum([n_documents, n_documents, n_blocks])
        )
        self.document_bounds = np.append(0, document_ends)
        self.block_bounds = np.append(0, block_ends)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.block_bounds[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block_idx = np.searchsorted(self.block_bounds, start, "right") - 1
            count = min(stop, self.block_bounds[block_idx + 1]) - start
            group_idx, skip = divmod(start - self.block_bounds[block_idx], 8)
            n_bytes = (skip + count + 7) // 8 * self.bits
            data = self._file.read_at(
                n_bytes, self._block_offsets[block_idx] + group_idx * self.bits
            )
            chunks.append(unpack(data, self.bits)[skip : skip + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, using the first match if ``doc_id`` is duplicated."""
        doc_idx = np.searchsorted(self.doc_ids, doc_id)
        if doc_idx == len(self.doc_ids) or self.doc_ids[doc_idx] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self.document_bounds[doc_idx : doc_idx + 2])


def write_shards(
    folder: str,
    shipped: Broadcast,
    bits: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write sorted (shard, doc_id, text) rows as one file per shard and yield each file's metadata.

    Files are written to a temporary path and renamed when complete, and retries are idempotent.
    """
    fs, path = FileSystem.from_uri(folder)
    for (shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
        file_name = f"shard-{shard:06d}.bin"
        temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path) as file:
            summary = _write_shard(
                file, shard_batches, Encoder.of_worker(shipped), bits, end_id
            )
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist([{"file": file_name, **summary}])


def _write_shard(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    bits: int,
    end_id: int,
) -> dict[str, int]:
    doc_ids = []
    document_ends = []
    block_ends = []
    block_offsets = []
    n_tokens = 0
    for block in iter_text_slices(batches):
        ids, end_offsets = encoder.encode(block["text"])
        block_offsets.append(file.tell())
        file.write(pack(np.insert(ids, end_offsets, end_id), bits))
        doc_ids.append(block["doc_id"].to_numpy().copy())
        document_ends.append(
            np.arange(1, len(end_offsets) + 1) + end_offsets + n_tokens
        )
        n_tokens += len(ids) + len(end_offsets)
        block_ends.append(n_tokens)
    n_documents = sum(map(len, doc_ids))
    index = np.concatenate(
        [*doc_ids, *document_ends, block_ends, block_offsets], dtype="<i8"
    )
    file.write(
        index.tobytes()
        + struct.pack(_TRAILER, bits, n_documents, len(block_ends), MAGIC)
    )
    return {
        "first_doc_id": int(doc_ids[0][0]),
        "last_doc_id": int(doc_ids[-1][-1]),
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def read_shards(
    folder: str, as_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each (file, start) manifest entry into (doc_id, start, n_tokens, ids) document rows."""
    fs, path = FileSystem.from_uri(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            shard = TokenShard(file)
            for doc_start, doc_stop in pairwise(
                np.searchsorted(shard.document_bounds, shard.block_bounds)
            ):
                bounds = shard.document_bounds[doc_start : doc_stop + 1]
                ids = _id_column(
                    shard.tokens(bounds[0], bounds[-1]), bounds - bounds[0], as_bytes
                )
                yield pa.record_batch(
                    [
                        shard.doc_ids[doc_start:doc_stop],
                        entry["start"] + bounds[:-1],
                        np.diff(bounds),
                        ids,
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )


def _id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
