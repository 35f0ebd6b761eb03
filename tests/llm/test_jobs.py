"""Test the corpus jobs on the sample tables against reference implementations or ground-truth labels."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelspec.llm import jobs, production
from parcelspec.llm.__main__ import main
from parcelspec.llm.spelling import SPELLING_VARIANTS_SQL
from parcelspec.session import configured
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.test_byte_pairs import library
from tests.llm.test_secret_scan import reference_discoveries
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_token_alignment import reference_agreement
from tests.llm.test_token_files import reference_token_ids
from tests.llm.test_wrappers import extract_sample_article


@pytest.fixture(scope="module")
def source(samples):
    return samples / "sf0.01"


def read_rows(source, table):
    return pq.read_table(source / f"{table}.parquet").to_pylist()


@pytest.mark.together
def test_exact_duplicate_groups_match_reference_sql(spark, source):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, source),
        jobs.EXACT_DUPLICATE_GROUPS_SQL,
        source,
    )


@pytest.mark.together
def test_quality_scores_predict_held_out_labels(spark, source):
    predictions = {
        row.doc_id: row for row in jobs.quality_scores(spark, source).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in read_rows(source, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )


@pytest.mark.together
def test_document_languages_match_held_out_labels(spark, source):
    predictions = {
        row.doc_id: row for row in jobs.document_languages(spark, source).collect()
    }
    held_out = [
        doc
        for doc in read_rows(source, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )


@pytest.mark.together
@pytest.mark.parametrize(
    ("job", "table", "column", "folds", "fold"),
    [
        (jobs.quality_scores, "labels", "quality", 4, 2),
        (jobs.document_languages, "documents", "lang", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, source, tmp_path, job, table, column, folds, fold
):
    for name in ("documents", "labels"):
        rows = read_rows(source, name)
        for row in rows if name == table else ():
            if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
                row[column] = 1 - row[column] if column == "quality" else "xx"
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_rows_equal(job(spark, tmp_path), job(spark, source).collect())


@pytest.mark.together
def test_chat_digests_match_reference_sql(spark, source):
    sql = f"WITH turns AS (FROM conversations) FROM ({jobs.CHAT_ROUND_TRIP_SQL})"
    assert_matches_sql(jobs.chat_digests(spark, source), sql, source)


@pytest.mark.together
def test_byte_pair_digests_match_tiktoken(spark, source):
    def build_expected_row(doc):
        ids = np.array(library().encode_ordinary(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )

    assert_rows_equal(
        jobs.byte_pair_round_trip(spark, source),
        map(build_expected_row, read_rows(source, "documents")),
    )


@pytest.mark.together
def test_tokenizer_agreement_matches_reference(spark, source):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(source, "documents")]
    assert_rows_equal(
        jobs.tokenizer_agreement(spark, source), reference_agreement(rows)
    )


@pytest.mark.together
def test_spelling_groups_match_reference_sql(spark, source, tmp_path):
    raw_words = (
        word
        for doc in read_rows(source, "documents")
        for word in re.findall("[A-Za-zÀ-ÿ]+", doc["text"])
    )
    words = [word.encode().lower().decode() for word in raw_words]
    pq.write_table(pa.table({"word": words}), tmp_path / "occurrences.parquet")
    assert_matches_sql(
        jobs.spelling_groups(spark, source), SPELLING_VARIANTS_SQL, tmp_path
    )


@pytest.mark.together
def test_secret_spans_and_digests_match_reference(spark, source):
    results = {row.doc_id: row for row in jobs.secret_spans(spark, source).collect()}
    rules = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for doc in read_rows(source, "documents"):
        spans = [
            (*match.span(), kind)
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, doc["text"], re.ASCII)
            if len(match[group]) >= min_length
        ]
        expected = [
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(spans, key=lambda span: span[0])
        ]
        row = results[doc["doc_id"]]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(expected) and set(
            expected
        ) <= set(row.spans.split(","))
    discovered_spans = [
        (doc_id, span)
        for doc_id, row in results.items()
        for span in row.spans.split(",")
        if "random" in span
    ]
    texts = [(doc["doc_id"], doc["text"]) for doc in read_rows(source, "documents")]
    assert_rows_equal(
        discovered_spans,
        [
            (doc_id, f"random:{start}:{end}")
            for doc_id, start, end in reference_discoveries(texts)
        ],
    )
    assert discovered_spans


@pytest.mark.together
def test_benchmark_contamination_flags_documents_containing_an_item(spark, source):
    items = [item["text"].lower() for item in read_rows(source, "benchmark")]
    expected = [
        (doc["doc_id"], any(i in doc["text"].lower() for i in items))
        for doc in read_rows(source, "documents")
    ]
    assert_rows_equal(
        jobs.benchmark_contamination(spark, source).select("doc_id", "contaminated"),
        expected,
    )


@pytest.mark.together
def test_page_texts_match_article_content(spark, source):
    def build_expected_row(page):
        text = extract_sample_article(page["html"])
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        jobs.page_texts(spark, source),
        map(build_expected_row, read_rows(source, "pages")),
    )


@pytest.mark.together
def test_cli_writes_mixture_matching_domain_weights(spark, samples, tmp_path):
    main(["source_mixture", str(samples / "sf0.1"), str(tmp_path / "mixture")])
    token_counts = dict(
        spark.read.parquet(str(tmp_path / "mixture"))
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(production.DOMAIN_WEIGHTS, abs=0.005)


@pytest.mark.together
def test_near_duplicate_groups_format_fingerprints_as_16_hex_digits(spark, source):
    docs = read_rows(source, "documents")
    expected = [
        (doc["doc_id"], f"{reference_fingerprint(doc['text']) % 2**64:016x}")
        for doc in docs
    ]
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, source).drop("component_id"), expected
    )


def test_token_files_from_multiple_tasks_form_contiguous_stream(spark, source):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results = jobs.token_file_contents(spark, source).orderBy("doc_id").collect()
    docs = sorted(read_rows(source, "documents"), key=lambda doc: doc["doc_id"])
    encoded_docs = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(doc["text"] for doc in docs)
    ]
    offsets = np.cumsum([0, *map(len, encoded_docs)])
    assert [row[:4] for row in results] == [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, encoded_docs)
    ]
    assert len({row.file for row in results}) > 1
