"""Tests for token counts and token files, using the tokenizer libraries as the reference."""

import json
import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerhawk.errors import ConfigurationError, MissingInputError
from ledgerhawk.llm import jobs
from ledgerhawk.llm.tasks import tokens
from ledgerhawk.llm.tasks.token_shards import TokenShard, pack, unpack
from ledgerhawk.llm.token_counts import count_tokens
from ledgerhawk.llm.token_files import read_token_files, write_token_files
from ledgerhawk.llm.tokenizer import prepare_tokenizer
from ledgerhawk.location import Location
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, make_documents, prose
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def library_encoder(file):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / file)
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_random_texts(count):
    """Generate random texts that cover transitions between all character classes."""
    rng = random.Random(1)
    fragments = [*" \t\n\r\x0b\x1c\x85\xa0 　▁'.,;<|>=_-aZ7éßàİΣ日🙂̸́\x00", "  "]
    fragments += [
        "the",
        "'s",
        "'ll",
        "ing",
        "42",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "J̌",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def assert_matches_reference_encoder(file, texts):
    encoder = tokens.Encoder(vars(prepare_tokenizer(file)))
    for start in range(0, len(texts), 1_000):
        expected = [
            library_encoder(file)(text) for text in texts[start : start + 1_000]
        ]
        batch = pa.array(
            [text.encode() for text in texts[start : start + 1_000]], pa.binary()
        )
        ids, end_offsets = encoder.encode(batch)
        assert [
            encoding.tolist() for encoding in np.split(ids, end_offsets[:-1])
        ] == expected
        assert encoder.count(batch)[0].tolist() == [
            len(encoding) for encoding in expected
        ]


@pytest.mark.parametrize("file", [PIECES, WORDS, BYTES])
def test_pre_tokenization_preserves_encoding(file, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    assert_matches_reference_encoder(
        file, EDGE_CASE_TEXTS[1:] + generate_random_texts(20_000)
    )
    assert_matches_reference_encoder(file, ["", ""])


def test_unrecognized_tokenizer_config_disables_splitting(tmp_path):
    config = json.loads(prepare_tokenizer(BYTES).model)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (file := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert not prepare_tokenizer(str(file)).can_cut.any()
    assert_matches_reference_encoder(str(file), generate_random_texts(300))


def test_whole_tokens_are_counted_without_merging():
    encoder = tokens.Encoder(vars(prepare_tokenizer(PIECES)))
    encoder._merge = pytest.fail
    counts, whole_token_counts = encoder.count(pa.array([b"the house of the people"]))
    assert counts.tolist() == whole_token_counts.tolist() == [5]


def test_missing_tokenizer_error_includes_file_name():
    with pytest.raises(MissingInputError, match="absent.model"):
        prepare_tokenizer("absent.model")


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 200_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        make_documents(spark, rows, clashing=True), prepare_tokenizer(PIECES)
    )
    assert to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(library_encoder(PIECES)(text or "")))
        for doc_id, text in rows
    )
    assert count_tokens(make_documents(spark, []), prepare_tokenizer(PIECES)).isEmpty()


def test_count_tokens_does_not_shuffle(spark, small_tables):
    documents_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert "Exchange" not in get_physical_plan(
        count_tokens(documents_df, prepare_tokenizer(PIECES))
    )


def test_count_and_export_jobs_match_reference_on_sample_corpus(spark, small_tables):
    counts_by_id = collect_by_key(
        jobs.count_document_tokens(spark, small_tables), "doc_id"
    )
    exported_by_id = collect_by_key(
        jobs.export_token_ids(spark, small_tables), "doc_id"
    )
    offset = 0
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(small_tables, "documents")
    }
    assert counts_by_id.keys() == exported_by_id.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        n_tokens = len(library_encoder(PIECES)(text))
        ids = [*library_encoder(WORDS)(text), 1]
        assert counts_by_id[doc_id]["n_tokens"] == n_tokens
        assert counts_by_id[doc_id]["over_limit"] == (n_tokens > 4096)
        checksum = zlib.crc32(np.array(ids, "<u4"))
        assert list(exported_by_id[doc_id].values()) == [
            doc_id,
            offset,
            len(ids),
            checksum,
        ]
        offset += len(ids)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 36), 2**bits - 1)
    bitstream = sum(int(token_id) << index * bits for index, token_id in enumerate(ids))
    assert pack(ids, bits) == bitstream.to_bytes(5 * bits, "little")
    assert unpack(pack(ids, bits), bits)[:37].tolist() == ids.tolist()


def test_token_files_round_trip_edge_cases_and_support_random_access(spark, tmp_path):
    sentence, repeats = "word after word", 300_000
    rows = [(-3 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2**62, "b"),
        (2**62, "a"),
        (2**62, "a"),
        (2**62 - 1, " ".join([sentence] * repeats)),
    ]
    output_dir = Location(spark, tmp_path / "token files")
    documents_df = make_documents(spark, [*rows, (None, "no id")], clashing=True)
    write_token_files(documents_df, prepare_tokenizer(PIECES), output_dir, end_id=2)

    encode = library_encoder(PIECES)
    expected = [
        (doc_id, [*encode(text or ""), 2]) for doc_id, text in sorted(rows[:-1])
    ]
    expected.insert(-3, (2**62 - 1, [*encode(sentence) * repeats, 2]))
    actual = collect_sorted_rows(read_token_files(output_dir), "start")
    assert [(row["doc_id"], row["ids"]) for row in actual] == expected
    assert np.diff([row["start"] for row in actual]).tolist() == [
        len(ids) for _, ids in expected[:-1]
    ]

    with pa.OSFile(str(max((tmp_path / "token files").glob("*.bin")))) as file:
        shard = TokenShard(file)
        token_ids = [
            token_id
            for doc_id, ids in expected
            if doc_id in shard.doc_ids
            for token_id in ids
        ]
        assert shard.bits == 15 and len(shard.block_bounds) > 2
        assert file.size() < len(token_ids) * 15 / 8 + 300
        assert shard.document(2**62).tolist() == [*encode("a"), 2]
        for start, stop in [
            (0, 0),
            (1, 30),
            (500_003, 500_020),
            (len(token_ids) - 9, len(token_ids)),
        ]:
            assert shard.tokens(start, stop).tolist() == token_ids[start:stop]


def test_write_token_files_accepts_empty_corpus_and_rejects_invalid_end_id(spark, out):
    output_dir = Location(spark, out)
    tokenizer = prepare_tokenizer(WORDS)
    write_token_files(make_documents(spark, []), tokenizer, output_dir, end_id=1)
    assert read_token_files(output_dir).isEmpty()
    with pytest.raises(ConfigurationError):
        write_token_files(
            make_documents(spark, []), tokenizer, output_dir, end_id=tokenizer.n_ids
        )
