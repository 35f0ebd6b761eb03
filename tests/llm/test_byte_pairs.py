"""Test the backtracking BPE encoder against a reference implementation and tiktoken. All texts are synthetic."""

import os
from base64 import b64decode
from functools import cache
from itertools import batched, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from parcelspec.llm.byte_pairs import DEFAULT_RANKS, BytePairCodec, pack_little_endian
from parcelspec.llm.pieces import WORD_PATTERN
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_adversarial_texts, make_edge_case_rows
from tests.making import make_df

pytestmark = pytest.mark.together

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def library(name=DEFAULT_RANKS, pattern=WORD_PATTERN):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def encode_texts(codec, texts):
    return codec.encode_array(pa.array(texts, pa.string())).to_pylist()


def test_backtracks_when_longest_match_conflicts_with_merge_order():
    codec = BytePairCodec(
        SINGLE_BYTES
        | {b"ab": 256, b"cb": 257, b"ac": 258, b"bb": 259, b"cbb": 260, b"acbb": 261}
    )
    assert encode_texts(codec, ["abac", "abacb", "abacbb"]) == [
        [256, 258],
        [256, 97, 257],
        [256, 261],
    ]


@pytest.mark.parametrize("alphabet", ["ab", "abc"])
def test_encoding_matches_reference_bpe_for_random_ranks(alphabet):
    """Random ranks include tokens unreachable by merging and tokens ranked before their constituent parts."""
    rng = Random(alphabet)
    for _ in range(60):
        tokens = dict.fromkeys(
            "".join(rng.choices(alphabet, k=rng.randint(2, 6))).encode()
            for _ in range(40)
        )
        ranks = SINGLE_BYTES | {token: 300 + 2 * i for i, token in enumerate(tokens)}
        words = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(60)]
        assert encode_texts(BytePairCodec(ranks), words) == [
            reference_bpe_encode(word.encode(), ranks) for word in words
        ]


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_50k.tiktoken"])
@pytest.mark.parametrize(
    "pattern", [WORD_PATTERN, r"(\p{L}+ ?)|\p{N}{1,3}|[^\p{L}\p{N}]+"]
)
def test_token_ids_match_tiktoken_for_public_vocabularies(name, pattern):
    codec = BytePairCodec.from_file(Path(os.environ["TOKENIZER_DIR"], name), pattern)
    texts = make_adversarial_texts(1500)
    assert encode_texts(codec, texts) == list(
        map(library(name, pattern).encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    """Any byte can merge with a preceding "a" or "1", so the token IDs reveal where the pattern splits the text."""
    pairs = (prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256))
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(pairs, 256)}
    # Higher Unicode planes contain no letters or digits.
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [
        "".join(f"a{char} 1{char} " for char in batch) for batch in batched(chars, 512)
    ]
    reference = tiktoken.Encoding(
        "cuts", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = encode_texts(BytePairCodec(ranks), texts)
    assert [
        text[1]
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_encodes_very_long_words_without_splitting():
    texts = [
        "a" * 100_001,
        "-" * 50_003,
        " " * 20_000 + "x",
        "".join(Random(1).choices("theranéß語", k=100_000)),
    ]
    assert encode_texts(BytePairCodec.from_file(), texts) == list(
        map(library().encode_ordinary, texts)
    )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    codec = BytePairCodec.from_file()
    rows = make_edge_case_rows()
    result_df = documents(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    result_df = result_df.withColumn("text", codec.decode("ids"))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows_equal(
        result_df,
        [
            (doc_id, library().encode_ordinary(text), text.encode())
            for doc_id, text in texts
        ],
    )
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_invalid_token_ids_decode_to_null(spark):
    codec = BytePairCodec(SINGLE_BYTES | {b"ab": 300})
    cases = [
        ([300, 0xC3], b"ab\xc3"),
        ([], b""),
        (None, None),
        ([97, None], None),
        ([299], None),
        ([], b""),
    ]
    cases += [([-1], None), ([301, 97], None), ([98], b"b")]
    ids_df = make_df(spark, "ids array<int>", [(ids,) for ids, _ in cases]).coalesce(1)
    results = ids_df.select(codec.decode("ids"), pack_little_endian("ids")).collect()
    assert [row[0] for row in results] == [expected for _, expected in cases]
    assert [row[1].hex() for row in results[:4]] == [
        "2c010000c3000000",
        "",
        "",
        "61000000ffffffff",
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 97}, SINGLE_BYTES | {b"ab": -1}]
)
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError):
        BytePairCodec(ranks)
