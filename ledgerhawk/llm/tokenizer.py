"""One-time analysis of a tokenizer file, run before any text is read.

Two properties are derived from the file alone: where text can be split into pre-tokens without
changing its encoding, and which vocabulary strings encode as exactly one token in isolation.
Vocabulary membership is not sufficient, since an entry may be unreachable through BPE merges.
"""

import json
import os
import string
import sys
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from ledgerhawk.errors import ConfigurationError, MissingInputError
from ledgerhawk.llm.corpus import WHITESPACE
from ledgerhawk.llm.tasks.tokens import SPACE_MARK, load_bpe_encoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Split pattern of word-level BPE tokenizers: contractions, words, digits and runs of symbols.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps of a ``tokenizers`` pipeline that never operate across word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_SPLIT},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}


@dataclass(frozen=True, eq=False)
class PreparedTokenizer:
    """A serialized tokenizer and its precomputed lookup tables.

    ``can_cut[a, b]`` is true if no token can span the boundary between bytes ``a`` and ``b``.
    ``whole_tokens`` lists the strings verified to encode as a single token.
    """

    kind: str
    model: bytes
    n_ids: int
    can_cut: np.ndarray
    whole_tokens: list[bytes]

    def ship(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tokenizer (a few megabytes), so executors need no copy of the file."""
        return spark.sparkContext.broadcast(dict(vars(self)))


def prepare_tokenizer(file: str) -> PreparedTokenizer:
    """Load a SentencePiece ``.model`` or a tokenizers ``.json`` file from the driver's disk.

    Relative paths are resolved against ``TOKENIZER_DIR`` if it is set.
    """
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / file
    if not path.is_file():
        raise MissingInputError(
            f"tokenizer not found at {path}; is {TOKENIZER_DIR_ENV_VAR} set?"
        )
    if path.suffix not in (".model", ".json"):
        raise ConfigurationError(
            f"{path.name} is neither a .model nor a .json tokenizer"
        )
    kind = "sentencepiece" if path.suffix == ".model" else "tokenizers"
    return _build_prepared_tokenizer(kind, path.read_bytes())


@lru_cache(maxsize=4)
def _build_prepared_tokenizer(kind: str, model: bytes) -> PreparedTokenizer:
    analyze_fn = (
        _analyze_sentencepiece if kind == "sentencepiece" else _analyze_tokenizer_json
    )
    n_ids, can_cut, vocab_strings = analyze_fn(model)
    encoded = zip(
        vocab_strings, load_bpe_encoder(kind, model)(vocab_strings), strict=True
    )
    whole_tokens = [text for text, ids in encoded if len(ids) == 1]
    return PreparedTokenizer(kind, model, n_ids, can_cut, whole_tokens)


def _analyze_sentencepiece(model: bytes) -> tuple[int, np.ndarray, list[bytes]]:
    """Return the model's vocabulary size, safe split points and vocabulary strings.

    Every merge produces a piece, so bytes that are not adjacent in any piece are never merged.
    """
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    probe = "  " + "".join(map(chr, range(1, 0xD800))) + "ﬁＡ  "
    is_verbatim = processor.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    if not is_verbatim or not any(map(processor.is_byte, ids)):
        raise ConfigurationError(
            "a SentencePiece model needs byte fallback, a dummy prefix and no normalization"
        )
    regular_ids = (
        i for i in ids if not (processor.is_byte(i) or processor.is_control(i))
    )
    vocab_strings = [
        processor.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in regular_ids
    ]
    can_cut = ~_adjacent_bytes(vocab_strings)
    can_cut[:, 0x80:0xC0] = False
    return len(ids), can_cut, vocab_strings


def _analyze_tokenizer_json(model: bytes) -> tuple[int, np.ndarray, list[bytes]]:
    config = json.loads(model)
    vocabulary = Tokenizer.from_buffer(model).get_vocab()
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    decoder = decoders.ByteLevel()
    words = {
        decoder.decode([token.removesuffix(word_suffix)]).encode()
        for token in vocabulary
    }
    vocab_strings = words | {b" " + word for word in words} if word_suffix else words
    return (
        max(vocabulary.values()) + 1,
        _find_word_boundaries(config),
        sorted(vocab_strings),
    )


def _find_word_boundaries(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs that the configured pre-tokenizer always splits.

    If the config has an unsupported step, the mask is all false and texts are encoded unsplit.
    """
    can_cut = np.zeros((256, 256), bool)
    first_step, *remaining_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    drops_whitespace = first_step == _SPLIT_PRE_TOKENIZER
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    added_tokens = config["added_tokens"]
    flags = ("lstrip", "rstrip", "single_word", "normalized")
    if (
        (
            drops_whitespace
            or first_step.items()
            >= (_BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}).items()
        )
        and all(
            step.items() >= _BYTE_LEVEL_PRE_TOKENIZER.items()
            for step in remaining_steps
        )
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not any(token[flag] for token in added_tokens for flag in flags)
    ):
        can_cut[:, list(WHITESPACE.encode())] = True
        if not drops_whitespace:
            spaces = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
            can_cut[[space.encode()[-1] for space in spaces]] = False
        alphanumerics = (string.ascii_letters + string.digits).encode()
        can_cut[np.ix_(list(alphanumerics), list(string.punctuation.encode()))] = True
    return can_cut & ~_adjacent_bytes(
        [token["content"].encode() for token in added_tokens]
    )


def _get_stage_steps(stage: dict | None, sequence_field: str) -> list[dict]:
    return stage.get(sequence_field, [stage]) if stage else []


def _adjacent_bytes(strings: list[bytes]) -> np.ndarray:
    adjacent = np.zeros((256, 256), bool)
    for pair in set(chain.from_iterable(map(pairwise, strings))):
        adjacent[pair] = True
    return adjacent
