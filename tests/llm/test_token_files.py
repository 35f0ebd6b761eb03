"""Tests that encoding matches the tokenizer library and that token files round-trip exactly."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelspec.llm.token_files import (
    TokenLayout,
    TokenFile,
    estimate_file_count,
    read_tokens,
    write_tokens,
)
from parcelspec.llm.tokenizing import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpus import documents, make_edge_case_rows, prose

pytestmark = pytest.mark.together

LAYOUT = TokenLayout(end_id=2, sequence_length=16, sequences_per_batch=5)
FRAGMENTS = [
    *"aZ09.'-_ \n\t\r\0\x1c\x85  　é×ж漢😀",
    "  ",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(texts, name=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_words"), [(DEFAULT_VOCABULARY, True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_tokenizer_library(name, by_words):
    rng = Random(1)
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], name))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6000)]
    texts[3000] += " long" * 200_000
    encoded = encoder.encode(pa.array(["before", *texts, "after"])[1:-1])
    actual = [
        text_ids.tolist()
        for _, ids, offsets in encoded
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert encoder.by_words == by_words
    assert actual == reference_token_ids(texts, name)
    assert encoder.lengths(pa.array(texts, pa.large_string())).tolist() == list(
        map(len, actual)
    )
    assert encoder.lengths(pa.array(["", ""])).tolist() == [0, 0]


@pytest.mark.parametrize(
    "layout", [LAYOUT, TokenLayout(end_id=70_000)], ids=["16 bits", "32 bits"]
)
def test_round_trip_preserves_tokens_and_document_order(spark, tmp_path, layout):
    rng = Random(2)
    output_dir = str(tmp_path / "token files")
    rows = [
        (n, prose(rng, rng.randrange(40)) + "#") for n in range(-20, 150)
    ] + make_edge_case_rows(long_words=20_000)
    write_tokens(documents(spark, rows), output_dir, Encoder(), layout)
    expected, start = [], 0
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                np.array([*ids, layout.end_id], "<u4").tobytes(),
            )
        )
        start += len(ids) + 1
    assert (
        read_tokens(spark, output_dir).drop("file").orderBy("start").collect()
        == expected
    )


def test_memory_mapped_file_supports_random_access(spark, tmp_path):
    text = prose(Random(3), 100)
    (shard,) = write_tokens(
        documents(spark, [(1, text)]), str(tmp_path), Encoder(), LAYOUT
    ).collect()
    ids = [*reference_token_ids([text])[0], LAYOUT.end_id]
    with TokenFile(str(tmp_path / shard.file)) as token_file:
        assert len(token_file) == shard.n_sequences > LAYOUT.sequences_per_batch
        for index in reversed(range(len(token_file))):
            (sequence, mask), unpadded_ids = (
                token_file[index],
                ids[16 * index : 16 * index + 16],
            )
            assert sequence.to_pylist() == unpadded_ids + [0] * (16 - len(unpadded_ids))
            assert mask.to_pylist() == [
                position < len(unpadded_ids) for position in range(16)
            ]
        assert np.shares_memory(
            token_file[7][0].to_numpy(), token_file[7][0].to_numpy()
        )
        with pytest.raises(IndexError):
            token_file[len(token_file)]
    stream_bytes = (tmp_path / shard.file).read_bytes()[8:]
    assert pa.ipc.open_stream(stream_bytes).read_all().num_rows == shard.n_sequences


def test_file_count_can_exceed_shuffle_partition_count(spark, tmp_path):
    docs_df = documents(spark, [(n, "né " * 25) for n in range(400)] + [(400, None)])
    assert [estimate_file_count(docs_df, size) for size in (2000, 1999, 40_000)] == [
        20,
        21,
        1,
    ]
    shards = write_tokens(
        docs_df,
        str(tmp_path),
        Encoder(),
        LAYOUT,
        n_files=estimate_file_count(docs_df, 2000),
    ).collect()
    assert len(shards) == 20 and max(shard.n_documents for shard in shards) <= 21
    assert [
        row.doc_id
        for row in read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    ] == list(range(401))


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    (tmp_path / "tokens-000000-0123456789ab.arrow").write_bytes(
        b"ARROW1 cut off, made up for the test"
    )
    write_tokens(documents(spark, [(1, None)]), str(tmp_path), Encoder(), LAYOUT)
    assert [row[:3] for row in read_tokens(spark, str(tmp_path)).collect()] == [
        (1, 0, 1)
    ]
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, [(2, "again")]), str(tmp_path), Encoder(), LAYOUT)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), Encoder(), LAYOUT).collect()
        == []
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
