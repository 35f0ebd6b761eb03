"""Test token quotas against hand-computed values, and sampled rows against a full sort of every epoch."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelspec.llm import mixing
from parcelspec.llm.mixing import MixtureLevel, MixtureConfig
from tests.brute_force import group_by_key
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows
from tests.making import make_df

pytestmark = pytest.mark.together

MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1, "banned": 0}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]
AVAILABLE = {
    "web/en/a": 1000,
    "web/en/b": 30,
    "web/de/a": 1000,
    "books/en/c": 10,
    "books/de/c": 400,
    "banned/en/d": 99,
}


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "quotas"),
    [
        (16, 1, [3, 3, 2, 6, 2]),
        (400, 1, [120, 30, 50, 10, 190]),
        (1210, 1, [570, 30, 200, 10, 400]),
        (1200, 1.5, [405, 45, 150, 15, 585]),
        (10**15, 2, [2000, 60, 2000, 20, 800]),
    ],
    ids=[
        "no shortage",
        "siblings fill in",
        "ancestors fill in",
        "more epochs",
        "all is not enough",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, tokens, max_epochs, quotas
):
    leaves_df = make_df(
        spark,
        "path array<string>, available long",
        [(p.split("/"), n) for p, n in AVAILABLE.items()],
    )
    results = mixing.allocate_quotas(
        leaves_df, MixtureConfig(MIXTURE_LEVELS, tokens, max_epochs=max_epochs)
    ).collect()
    assert {"/".join(path): quota for path, quota in results} == dict(
        zip(AVAILABLE, quotas)
    )


@pytest.mark.parametrize("budget", [700, 5000])
def test_quotas_match_greedy_per_token_allocation(spark, budget):
    rng = Random(budget)
    capacity = {
        leaf: rng.choice([5, 40, 900])
        for leaf in product(["web", "books"], ["en", "de", "fr"], "abcd")
    }
    allocated = Counter()
    for _ in range(budget):
        path = ()
        for level in MIXTURE_LEVELS:
            nodes = {
                leaf[: len(path) + 1]
                for leaf in capacity
                if leaf[: len(path)] == path and allocated[leaf] < capacity[leaf]
            }
            path = min(
                sorted(nodes),
                key=lambda node: (allocated[node] + 0.5)
                / level.weights.get(node[-1], 1),
            )
            allocated[path] += 1
    leaves_df = make_df(
        spark,
        "path array<string>, available long",
        [(list(leaf), size) for leaf, size in capacity.items()],
    )
    quotas = {
        tuple(path): quota
        for path, quota in mixing.allocate_quotas(
            leaves_df, MixtureConfig(MIXTURE_LEVELS, budget)
        ).collect()
    }
    # The two algorithms round differently, by up to one token per level.
    assert (
        quotas == pytest.approx({leaf: allocated[leaf] for leaf in capacity}, abs=3)
        and sum(quotas.values()) == budget
    )


def test_training_order_spaces_duplicates_evenly_regardless_of_partitioning(spark):
    rows = [(n, "x") for n in range(300) for _ in range(1 + n % 3)] + [(None, None)] * 4
    results = mixing.assign_training_order(documents(spark, rows), seed=1).collect()
    assert_rows_equal([row[:2] for row in results], rows)
    for duplicates in group_by_key(results, lambda row: row.doc_id).values():
        assert np.diff(sorted(row.position for row in duplicates)) == pytest.approx(
            1 / len(duplicates)
        )
    assert np.histogram([row.position for row in results], 4, (0, 1))[
        0
    ] == pytest.approx(len(rows) / 4, rel=0.15)
    assert_rows_equal(
        mixing.assign_training_order(documents(spark, rows).repartition(7), seed=1),
        results,
    )
    assert set(results).isdisjoint(
        mixing.assign_training_order(documents(spark, rows), seed=2).collect()
    )


def test_unevenly_weighted_quotas_sum_exactly_to_large_budget(spark):
    leaves_df = make_df(
        spark,
        "path array<string>, available long",
        [([name], 10**14) for name in "abcdefg"],
    )
    results = mixing.allocate_quotas(
        leaves_df, MixtureConfig([MixtureLevel("source", {"a": 0.3})], 10**14 + 1)
    ).collect()
    quotas = {name: quota for (name,), quota in results}
    assert sum(quotas.values()) == 10**14 + 1
    assert abs(quotas["a"] - (10**14 + 1) / 21) < 1


def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(spark):
    rng = Random(1)
    leaves = [("en", "hot")] * 30 + [
        ("en", "a"),
        ("en", None),
        (None, "a"),
        ("de", "a"),
        ("de", "a"),
    ]
    rows = [(n, "x" * rng.randrange(30), *rng.choice(leaves)) for n in range(6000)]
    config = MixtureConfig(
        [MixtureLevel("lang", {"en": 5}), MixtureLevel("source")],
        share=0.7,
        max_epochs=3,
        seed=4,
    )
    sizes_df = mixing.compute_document_sizes(
        documents(spark, rows), config, F.length("text")
    )
    plan_df = mixing.build_sampling_plan(sizes_df, config)
    quotas = {tuple(row.path): row.quota for row in plan_df.collect()}
    epochs_df = sizes_df.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]).cast("array<long>"))
    )
    sorted_rows = (
        epochs_df.orderBy("epoch", config.rank("doc_id", "epoch"))
        .filter("n_tokens > 0")
        .collect()
    )
    expected = []
    for path, leaf_rows in group_by_key(
        sorted_rows, lambda row: tuple(row.path)
    ).items():
        remaining_tokens = quotas[path]
        for row in leaf_rows:
            expected += [(row.doc_id, row.epoch)] * (remaining_tokens > 0)
            remaining_tokens -= row.n_tokens
    assert sum(quotas.values()) == 7 * sum(len(row[1]) for row in rows) // 10
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_rows_equal(
        mixing.sample_by_plan(sizes_df, plan_df, config)
        .filter("n_tokens > 0")
        .select("doc_id", "epoch"),
        expected,
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(n, "x") for n in range(200)])

    def sample_doc_ids(seed, n_partitions):
        sampled_df = mixing.mix(
            docs_df.repartition(n_partitions),
            MixtureConfig([MixtureLevel("source")], 50, seed=seed),
            F.length("text"),
        )
        return sorted(row.doc_id for row in sampled_df.collect())

    assert len(baseline := sample_doc_ids(1, 1)) == 50
    assert baseline == sample_doc_ids(1, 5) != sample_doc_ids(2, 5)


def test_upsampling_preserves_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    config = MixtureConfig(
        [MixtureLevel("path"), MixtureLevel("lang")], share=2, max_epochs=2
    )
    assert_rows_equal(
        mixing.mix(docs_df, config, F.length("text")), docs_df.collect() * 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, ""), (2, None)]], ids=["no rows", "no tokens"]
)
def test_sample_is_empty_when_input_has_no_tokens(spark, rows):
    assert (
        mixing.mix(
            documents(spark, rows),
            MixtureConfig([MixtureLevel("source")], 10),
            F.length("text"),
        ).collect()
        == []
    )
