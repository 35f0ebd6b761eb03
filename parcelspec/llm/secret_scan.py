"""Detect secrets in text, using regexes for known formats and randomness tests for unknown ones.

Every token, of any length, is tested against the null hypothesis that it is ordinary text; see `ordinary_tokens`.
It remains a candidate only if it also passes the tests in `randomness` for its encoding, which rules out
sequential, repeated and similar strings. The Benjamini-Hochberg procedure then controls the false discovery rate
over the whole corpus. Evidence grows with length and most tokens are short, so the procedure is stratified
by token length to keep common words from shifting the threshold for keys.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.llm.batches import select_document_fields, map_text_batches
from parcelspec.llm.characters import CodePointBatch, offsets_to_segment_ids
from parcelspec.llm.ordinary_tokens import LEVELS_PER_BIT, TokenScorer
from parcelspec.llm.randomness import infer_encoding, p_value
from parcelspec.storage.scratch import stage

# Known secret formats, in tie-break order for spans with the same start. A span covers the whole match, so an
# assignment's span includes the key name. A match counts only if its capture group has at least the given length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Cap evidence at 64 bits, which is enough for any corpus.
_MAX_LEVEL = 64 * LEVELS_PER_BIT

_FINDINGS_SCHEMA = "findings array<struct<start: int, kind: int, end: int, stratum: int, level: int>>, tested array<int>"


def find_secrets(
    docs_df: DataFrame, false_discovery_rate: float = 0.01, significance: float = 0.005
) -> DataFrame:
    """Return `doc_id` and secret `spans` (`kind`, `start`, `end`) per row, with spans ordered by start, then `KINDS`.

    Offsets are in code points and ends are exclusive. Matches of one pattern are leftmost and non-overlapping;
    other spans may overlap. The randomness tests wrongly reject at most a fraction `significance` of random tokens,
    and no test ever removes a regex match. Null and empty texts have no spans, duplicate rows and null ids are kept,
    and empty input yields empty output. Texts are read once, in full, and never shuffled.
    """
    scan = partial(
        _scan,
        evidence=TokenScorer(),
        rate=false_discovery_rate,
        significance=significance,
    )
    scanned_df = stage(
        select_document_fields(
            docs_df, map_text_batches("text", scan, _FINDINGS_SCHEMA)
        ),
        "findings",
    )
    thresholds = _compute_fdr_thresholds(scanned_df, false_discovery_rate)

    def should_report(finding: Column) -> Column:
        return finding.stratum.isNull() | (
            finding.level >= F.try_element_at(thresholds, finding.stratum)
        )

    def to_span(finding: Column) -> Column:
        kind = F.lit(list(KINDS))[finding.kind]
        return F.struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    return scanned_df.select(
        "doc_id",
        F.transform(F.sort_array(F.filter("findings", should_report)), to_span).alias(
            "spans"
        ),
    )


def _compute_fdr_thresholds(scanned_df: DataFrame, rate: float) -> Column:
    """Return a map from length stratum to the lowest level (largest p-value) significant under Benjamini-Hochberg."""
    test_counts_df = (
        scanned_df.select(F.posexplode("tested").alias("stratum", "tests"))
        .groupBy("stratum")
        .sum("tests")
    )
    level_counts_df = (
        scanned_df.select(F.inline("findings"))
        .groupBy("stratum", "level")
        .count()
        .join(test_counts_df, "stratum")
    )
    rank_fraction = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(F.desc("level"))
    ) / F.col("sum(tests)")
    flagged_df = level_counts_df.withColumn(
        "reported", F.pow(2.0, -F.col("level") / LEVELS_PER_BIT) <= rate * rank_fraction
    )
    thresholds = (
        flagged_df.filter("reported").groupBy("stratum").agg(F.min("level")).collect()
    )
    return F.create_map(*(F.lit(value) for row in thresholds for value in row)).cast(
        "map<int, int>"
    )


def _scan(
    texts: pa.Array, evidence: TokenScorer, rate: float, significance: float
) -> tuple[list, list]:
    """Return each text's findings and its token count per length stratum, defined as floor(2 * log2(length))."""
    findings = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for row, match in _iter_matches(texts, pattern):
            if len(match[1]) >= min_length:
                findings[row].append((match.start(), kind, match.end(), None, None))
    chars = CodePointBatch(texts)
    starts, ends, levels = evidence.of_tokens(chars.codes)
    rows = offsets_to_segment_ids(chars.bounds).take(starts)
    strata = (2 * np.log2(ends - starts)).astype(np.int64)
    # A p-value above the false discovery rate is never reported, so those tokens can skip the randomness tests.
    for index in np.flatnonzero(levels >= -math.log2(rate) * LEVELS_PER_BIT):
        token = chars.codes[starts[index] : ends[index]].tobytes().decode("utf-32-le")
        if p_value(token, infer_encoding(token)) > significance:
            start = starts[index] - chars.bounds[rows[index]]
            level = min(levels[index], _MAX_LEVEL)
            findings[rows[index]].append(
                (start, KINDS.index(RANDOM), start + len(token), strata[index], level)
            )
    num_strata = strata.max(initial=0) + 1
    return findings, list(
        np.bincount(
            rows * num_strata + strata, minlength=len(texts) * num_strata
        ).reshape(-1, num_strata)
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for every match, prefiltering texts with Arrow's much faster regex engine."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ):
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match
