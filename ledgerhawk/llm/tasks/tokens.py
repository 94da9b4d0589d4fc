"""Tokenization with a pre-token cache, so the library encodes each distinct pre-token only once."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerhawk.llm.tasks.batches import to_bytes_list, iter_text_slices

# SentencePiece represents spaces with this character, and treats it as a space in the input.
SPACE_MARK = "▁"

# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model
# overrides only that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

MEMO_BYTES = 32 << 20
_PRE_TOKENS_PER_CALL = 4096

BPEEncoder = Callable[[list[bytes]], list[list[int]]]


def load_bpe_encoder(kind: str, model: bytes) -> BPEEncoder:
    """Load a library-backed pre-token encoder that adds no dummy prefix or special tokens."""
    if kind == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)
        return lambda pre_tokens: processor.encode(pre_tokens, num_threads=1)

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pre_tokens: [
        tokenizer.encode(
            pre_token.decode(errors="replace"), add_special_tokens=False
        ).ids
        for pre_token in pre_tokens
    ]


class Encoder:
    """Encodes binary texts or counts their tokens, given the fields of a ``PreparedTokenizer``."""

    def __init__(self, tokenizer: dict[str, Any]):
        self._marks_spaces = tokenizer["kind"] == "sentencepiece"
        self._can_cut = tokenizer["can_cut"].ravel()
        self._whole_tokens = pa.array(tokenizer["whole_tokens"], pa.binary())
        self._merge = load_bpe_encoder(tokenizer["kind"], tokenizer["model"])
        self._seen = pa.array([], pa.binary())
        self._seen_ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def of_worker(cls, shipped: Broadcast) -> "Encoder":
        """Return this Python worker's encoder, cached across tasks in the broadcast value."""
        if "encoder" not in shipped.value:
            shipped.value["encoder"] = cls(shipped.value)
        return shipped.value["encoder"]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text counts of all tokens and of pre-tokens that needed no BPE merging."""
        unique_pre_tokens, indices, offsets = self._pre_tokens(texts)
        is_whole = pc.is_in(unique_pre_tokens, self._whole_tokens).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(unique_pre_tokens), np.int32)
        lengths[~is_whole] = pc.list_value_length(
            self._merged(unique_pre_tokens.filter(~is_whole))
        )
        return _segment_sums(lengths[indices], offsets), _segment_sums(
            is_whole[indices], offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        unique_pre_tokens, indices, offsets = self._pre_tokens(texts)
        ids = self._merged(unique_pre_tokens).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets[1:]]

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokenize and dictionary-encode texts as (dictionary, indices, per-text offsets)."""
        strings = to_bytes_list(texts)
        if self._marks_spaces:
            space_mark = SPACE_MARK.encode()
            strings = [
                text and b" " + text.replace(space_mark, b" ") for text in strings
            ]
        data = np.frombuffer(b"".join(strings), np.uint8)
        text_starts = np.cumsum([0, *map(len, strings)])

        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_starts),
        )

    def _merged(self, unique_pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, calling the library only on cache misses."""
        while self._seen.nbytes + self._seen_ids.nbytes > MEMO_BYTES:
            # Frequent pre-tokens tend to be cached first, so evict the newer half.
            half = len(self._seen) // 2
            self._seen, self._seen_ids = self._seen[:half], self._seen_ids[:half]

        cache_indices = np.full(len(unique_pre_tokens), -1)
        input_indices = pc.index_in(self._seen, unique_pre_tokens)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = unique_pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(
            len(cache_misses)
        )
        new_ids = [
            pa.array(self._merge(to_bytes_list(chunk)), self._seen_ids.type)
            for start in range(0, len(cache_misses), _PRE_TOKENS_PER_CALL)
            for chunk in [cache_misses.slice(start, _PRE_TOKENS_PER_CALL)]
        ]
        self._seen = pa.concat_arrays([self._seen, cache_misses])
        self._seen_ids = pa.concat_arrays([self._seen_ids, *new_ids])
        return self._seen_ids.take(cache_indices)


def count_batches(
    shipped: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens in (kept, text) rows, yielding (kept, n_bytes, n_tokens, n_whole_tokens)."""
    for batch in iter_text_slices(batches):
        n_tokens, n_whole_tokens = Encoder.of_worker(shipped).count(batch["text"])
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            [batch["kept"], n_bytes, n_tokens, n_whole_tokens],
            ["kept", "n_bytes", "n_tokens", "n_whole_tokens"],
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
