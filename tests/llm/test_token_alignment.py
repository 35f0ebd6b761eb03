"""Tests for token alignment on synthetic texts, checked against a brute-force comparison of byte ranges."""

import os
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from parcelspec.llm import jobs
from parcelspec.llm.segmenters import ByteLevelSegmenter, PieceSegmenter
from parcelspec.llm.token_alignment import Aligner
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_adversarial_texts, make_edge_case_rows
from tests.llm.test_byte_pairs import library
from tests.llm.test_token_files import reference_token_ids

pytestmark = pytest.mark.together

TEXTS = make_adversarial_texts(600, ["▁", "\u0081"])


@cache
def pieces():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


def piece_bytes(token):
    piece = pieces().id_to_piece(token)
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def reference_tokens(texts):
    """Yield both tokenizers' token IDs and end byte offsets for each text, using the libraries directly."""
    for text, a_ids in zip(
        texts, reference_token_ids(f" {text or ''}" for text in texts)
    ):
        b_ids = pieces().encode(text or "")
        a_bytes = library("byte_bpe_50k.tiktoken").decode_tokens_bytes(a_ids)
        b_bytes = list(map(piece_bytes, b_ids))
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            yield a_ids, list(accumulate(map(len, a_bytes))), b_ids, list(
                accumulate(map(len, b_bytes))
            )
        else:
            yield [], [], [], []


def reference_groups(a_ids, a_ends, b_ids, b_ends):
    a_index, b_index = (
        {end: index for index, end in enumerate([0, *ends])}
        for ends in (a_ends, b_ends)
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def reference_agreement(rows):
    tokens = list(reference_tokens([text for _, text in rows]))
    groups_by_doc = [reference_groups(*doc_tokens) for doc_tokens in tokens]
    counts = Counter((a[-1], b[-1]) for groups in groups_by_doc for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a_ids, _, b_ids, _), groups in zip(rows, tokens, groups_by_doc):
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        totals = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        digest = sha256(serialized.encode()).hexdigest() if serialized else ""
        yield doc_id, len(a_ids), len(b_ids), len(link_counts), len(
            link_counts
        ), *totals, digest


@pytest.mark.parametrize("swapped", [False, True])
def test_overlaps_and_links_match_brute_force(spark, swapped):
    aligner = Aligner(PieceSegmenter(), ByteLevelSegmenter()) if swapped else Aligner()
    expected = []
    for doc_id, doc_tokens in enumerate(reference_tokens(TEXTS)):
        doc_tokens = (*doc_tokens[2:], *doc_tokens[:2]) if swapped else doc_tokens
        a, b = (list(enumerate(pairwise([0, *ends]))) for ends in doc_tokens[1::2])
        overlaps = [
            (i, j)
            for i, a_span in a
            for j, b_span in b
            if a_span[0] < b_span[1] and b_span[0] < a_span[1]
        ]
        links = [(i, j) for i, a_span in a for j, b_span in b if a_span[1] == b_span[1]]
        expected.append((doc_id, *doc_tokens, overlaps, links))
    assert_rows_equal(aligner.align(documents(spark, enumerate(TEXTS))), expected)
    assert 300 < sum(bool(row[1]) for row in expected) < 550


def test_links_are_counted_over_the_whole_corpus(spark):
    actual = Aligner().link_counts(documents(spark, enumerate(TEXTS))).collect()
    counts = Counter(
        (a[-1], b[-1])
        for doc_tokens in reference_tokens(TEXTS)
        for a, b in reference_groups(*doc_tokens)
    )
    is_best = {
        pair: count == max(n for (_, b), n in counts.items() if b == pair[1])
        for pair, count in counts.items()
    }
    assert_rows_equal(
        actual, [(*pair, count, is_best[pair]) for pair, count in counts.items()]
    )
    assert not all(is_best.values())


@pytest.mark.parametrize(
    "rows",
    [
        [*enumerate(TEXTS), *make_edge_case_rows(long_words=60_000)],
        [(1, None), (2, "▁")],
        [],
    ],
    ids=["odd", "bare", "none"],
)
def test_agreement_matches_reference_implementation(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        jobs.tokenizer_agreement(spark, tmp_path), reference_agreement(rows)
    )
