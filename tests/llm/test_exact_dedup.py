"""Test exact deduplication against a pure-Python group-by."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelspec.llm.exact_dedup import find_exact_duplicates, flag_duplicate_candidates
from tests.brute_force import group_by_key
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows

pytestmark = pytest.mark.together


@pytest.mark.parametrize(
    "max_filter_blocks", [1, 1 << 22], ids=["saturated filter", "roomy filter"]
)
def test_duplicate_groups_are_exact_regardless_of_filter_size(spark, max_filter_blocks):
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices("abA \t\n\x0b\x0c\r\x1c ", k=rng.randrange(6))))
        for n in range(2000)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, "a"),
        *((n, "a  third of\nall rows") for n in range(3000, 4000)),
    ]
    expected = []
    for text, group in group_by_key(
        rows, lambda row: re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")
    ).items():
        ids = sorted(
            (row[0] for row in group), key=lambda doc_id: (doc_id is None, doc_id)
        )
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), max_filter_blocks), expected
    )


def test_filter_flags_all_duplicates_with_low_false_positive_rate(spark):
    digests_df = spark.range(21_000).selectExpr(
        "id % 20000 AS value", "unhex(sha2(string(value), 256)) AS digest"
    )
    grouped = flag_duplicate_candidates(digests_df, 1 << 22).groupBy(
        F.col("value") < 1000
    )
    flag_rates = dict(grouped.agg(F.avg(F.col("maybe_repeated").cast("int"))).collect())
    assert flag_rates[True] == 1 and flag_rates[False] < 0.01


def test_plan_avoids_python_udfs_and_shuffling_unique_rows(spark):
    plan = (
        find_exact_duplicates(documents(spark, [(1, "a"), (2, "a")]))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert not re.search("Python|Arrow|Pandas", plan.toString())
    unique_branch = plan.children().head().toString()
    assert "BroadcastHashJoin" in unique_branch and not re.search(
        "Aggregate|SortMerge|Window", unique_branch
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
