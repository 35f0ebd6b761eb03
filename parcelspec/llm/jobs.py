"""Jobs that run each corpus operator on a full table with the production parameters.

`source` is a directory with the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `conversations`.
Where an operator's output is large, the job returns digests of it so that two runs can be compared.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.llm import chat, language, mixing, production
from parcelspec.llm.byte_pairs import BytePairCodec, pack_little_endian
from parcelspec.llm.characters import strings
from parcelspec.llm.decontamination import detect_contamination
from parcelspec.llm.exact_dedup import find_exact_duplicates
from parcelspec.llm.quality import classify_quality
from parcelspec.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from parcelspec.llm.simhash import near_duplicates
from parcelspec.llm.spelling import extract_words, find_spelling_variants
from parcelspec.llm.token_alignment import (
    LINKED_IDS_SCHEMA,
    Aligner,
    Alignment,
    GroupWriter,
    with_link_support,
)
from parcelspec.llm.token_files import read_tokens, write_tokens
from parcelspec.llm.tokenizing import Encoder
from parcelspec.llm.wrappers import extract_main_text
from parcelspec.storage.files import escape_glob
from parcelspec.storage.scratch import new_scratch_folder

# DuckDB equivalent of `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""

# DuckDB equivalent of `chat_round_trip`, reading from a `turns` table.
CHAT_ROUND_TRIP_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS words,
           regexp_replace(words, '<(\\*\|)', '<\\\1', 'g') AS escaped
    FROM turns
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || words || chr(10), '' ORDER BY turn NULLS LAST, speaker, escaped) AS said,
           string_agg(if(speaker = 'assistant', words, ''), '' ORDER BY turn NULLS LAST, speaker, escaped) AS trained,
           sum(length('<|im_start|><|im_end|>' || url_encode(speaker) || escaped) + 2) AS chars
    FROM filled GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
       CAST(chars AS BIGINT) AS formatted_chars
FROM joined
"""


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{source}/{name}.parquet"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    is_held_out = in_fold(4, 2)
    train_labels_df = table(spark, source, "labels").filter(~is_held_out)
    scored_df = classify_quality(
        table(spark, source, "documents"), train_labels_df, production.QUALITY_THRESHOLD
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample the production mixture: one row per sampled document and epoch, with its leaf path and token count."""
    config = production.build_mixture_config()
    sizes_df = mixing.compute_document_sizes(
        table(spark, source, "documents"), config, Encoder().count("text")
    )
    level_cols = (
        F.col("path")[depth].alias(level.name)
        for depth, level in enumerate(config.levels)
    )
    return mixing.sample_by_plan(
        sizes_df, mixing.build_sampling_plan(sizes_df, config), config
    ).select("doc_id", "epoch", *level_cols, "n_tokens")


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, after normalising whitespace."""
    return find_exact_duplicates(table(spark, source, "documents"))


def token_file_contents(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to token files and read back a summary of each document."""
    return round_trip_tokens(table(spark, source, "documents"))


def round_trip_tokens(
    docs_df: DataFrame,
    output: str | None = None,
    order_by: str = "doc_id",
    n_files: int | None = None,
) -> DataFrame:
    """Write token files to `output` and read back each document's location, length and checksum.

    Without `output`, the files go to a scratch directory that lasts only as long as the application.
    """
    spark = docs_df.sparkSession
    output = output or new_scratch_folder(spark, "tokens")
    write_tokens(docs_df, output, Encoder(), production.TOKEN_LAYOUT, order_by, n_files)
    return read_tokens(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts by kind and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(table(spark, source, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups_df = near_duplicates(
        table(spark, source, "documents"),
        production.SHINGLE_WORDS,
        production.MAX_HAMMING_DISTANCE,
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`), parse them back and hash the result.

    Null roles and texts become empty strings. Nulls, ties and duplicates are ordered and retained as in
    `format_conversations`. Empty input gives empty output. Records are formatted and parsed in parallel, but
    SHA-256 cannot be partially aggregated, so a multi-record conversation is collected in one task and limited to 2 GB.
    """
    records_df = chat.format_conversations(
        turns_df.withColumn("parts", chat.text_parts("text"))
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed_df = records_df.withColumn(
        "turns", chat.parse_turns("formatted")
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "formatted_chars": F.length("formatted").cast("long"),
            "said": F.array_join(turn_texts, ""),
            "trained": chat.extract_trained_text("formatted", "loss_spans"),
        }
    )
    sorted_records = F.sort_array(
        F.collect_list(F.struct("record_no", "said", "trained"))
    )
    merged_df = (
        parsed_df.filter("n_records > 1")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(
                F.array_join(sorted_records[name], "").alias(name)
                for name in ("said", "trained")
            ),
        )
    )
    return (
        parsed_df.filter("n_records = 1")
        .select(*merged_df.columns)
        .union(merged_df)
        .select(
            "conv_id",
            "n_turns",
            F.sha2("said", 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def chat_digests(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation for training and return digests of its turns and of the text included in the loss."""
    return chat_round_trip(table(spark, source, "conversations"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and language spans, holding a third of the documents out of training."""
    docs_df = table(spark, source, "documents")
    is_held_out = in_fold(3, 1)
    predictions_df = language.identify(
        docs_df, language.train(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the match locations."""
    contamination_df = detect_contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_matches"),
        F.to_json("matches").alias("matches"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(table(spark, source, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def byte_pair_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file()
    return (
        table(spark, source, "documents")
        .select("doc_id", codec.encode("text").alias("ids"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(pack_little_endian("ids"), 256).alias("ids_sha256"),
            F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def tokenizer_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the alignment of two tokenizers on each document and the corpus frequency of its linked tokens."""
    aligner = Aligner()
    group_writer = GroupWriter(aligner)

    def summarise_alignment(alignment: Alignment) -> list:
        counts = map(
            np.diff,
            (
                alignment.a.bounds,
                alignment.b.bounds,
                alignment.bounds_of(alignment.links),
            ),
        )
        digests = [
            sha256(groups).hexdigest() if groups else ""
            for groups in strings(group_writer(alignment))
        ]
        return [*counts, digests, alignment.linked_ids()]

    schema = (
        f"n_a long, n_b long, n_groups long, groups_sha256 string, {LINKED_IDS_SCHEMA}"
    )
    summary_df = with_link_support(
        aligner.summarise(
            table(spark, source, "documents"), summarise_alignment, schema
        )
    )
    return summary_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1, if one exists."""
    return find_spelling_variants(extract_words(table(spark, source, "documents")))
