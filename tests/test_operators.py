"""Test the relational operators against brute-force reference implementations on random data."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelspec.operators import distributions, joins, ranking, sequences
from parcelspec.operators.components import connected_components
from parcelspec.operators.proximity import with_cluster
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.making import make_df

pytestmark = pytest.mark.together


@pytest.fixture(scope="module")
def measured():
    """Return groups of 1 to 24 rows with two measure columns containing ties, nulls and outliers."""
    rng = Random(5)
    values = [
        None,
        *map(
            Decimal,
            ["1", "1", "1.01", "1.02", "1.25", "2", "2.5", "4", "-30", "9999999.99"],
        ),
    ]
    return [
        (size, rng.choice(values), rng.choice(values))
        for size in range(1, 25)
        for _ in range(size)
    ]


MEASUREMENT_SCHEMA = "key int, a decimal(18,2), b decimal(18,2)"


def non_null_values_for_key(rows, key, index):
    return [row[index] for row in rows if row[0] == key and row[index] is not None]


def test_medians(spark, measured):
    def expected_median(key, index):
        values = non_null_values_for_key(measured, key, index)
        return brute_force.quantile(values, "0.5") if values else None

    result_df = distributions.compute_medians(
        make_df(spark, MEASUREMENT_SCHEMA, measured), ["key"], ["a", "b"]
    )
    assert_rows_equal(
        result_df,
        [
            (key, expected_median(key, 1), expected_median(key, 2))
            for key in range(1, 25)
        ],
    )


@pytest.mark.parametrize("factor", [Decimal("0.5"), Decimal("1.5"), Decimal(3)])
def test_outliers_are_replaced_with_inlier_median(spark, measured, factor):
    def expected_value(row, index):
        if row[index] is None:
            return None
        inliers = brute_force.filter_outliers(
            non_null_values_for_key(measured, row[0], index), factor
        )
        return (
            row[index]
            if row[index] in inliers
            else brute_force.quantile(inliers, "0.5")
        )

    result_df = distributions.replace_outliers(
        make_df(spark, MEASUREMENT_SCHEMA, measured), ["key"], ["a", "b"], factor
    )
    assert_rows_equal(
        result_df,
        [(row[0], expected_value(row, 1), expected_value(row, 2)) for row in measured],
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    rows = [
        (key, value, 1)
        for key, last in enumerate(["0.7", "0.71"])
        for value in ["0.1", "0.2", "0.3", "0.4", last]
    ]
    result_df = distributions.with_replacements(
        make_df(spark, MEASUREMENT_SCHEMA, rows), ["key"], ["a"], Decimal("1.5")
    )
    assert_rows_equal(result_df.dropna(), [(1, Decimal("0.71"), 1, Decimal("0.25"))])


def test_fill_with_mode_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark,
        "key int, a int",
        [(1, value) for value in (2, 1, 1, 2, 3, None)] + [(2, None)],
    )
    result_df = distributions.fill_with_mode(df, ["key"], "a")
    assert_rows_equal(
        result_df, [(1, value) for value in (2, 1, 1, 2, 3, 1)] + [(2, None)]
    )


def test_histogram_bins_are_right_closed(spark):
    df = make_df(
        spark,
        "a decimal(18,2)",
        [(value,) for value in (0.05, 0.06, 0.15, -0.05, -0.04)],
    )
    result_df = df.select(distributions.bin_center("a", Decimal("0.1")))
    assert [float(row[0]) for row in result_df.collect()] == [0, 0.1, 0.1, -0.1, 0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = make_df(
        spark, "key string, a int", [("x", 1), ("x", 1), ("y", 2), (None, 3)]
    )
    right_df = make_df(
        spark, "key string, b int", [("x", 4), ("x", 5), ("z", 6), (None, 7)]
    )
    expected = left_df.join(right_df, "key", how).collect()
    assert_rows_equal(joins.skew_join(left_df, right_df, ["key"], how), expected)
    if how == "left":
        assert_rows_equal(joins.fan_out_join(left_df, right_df, ["key"]), expected)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        joins.skew_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key bigint", [(1,)]),
            ["key"],
        )


def test_as_of_join_matches_latest_strictly_earlier_version(spark):
    df = make_df(
        spark, "key int, day int", [(1, 5), (1, 6), (1, 6), (1, 9), (1, 20), (2, 9)]
    )
    versions_df = make_df(
        spark,
        "key int, since int, label string",
        [(1, 5, "old"), (1, 9, None), (3, 1, "other")],
    )
    result_df = joins.as_of_join(
        df, versions_df, ["key"], "day", "since", "version"
    ).select("key", "day", "version.*")
    expected = [
        (1, 5, None, None),
        (1, 6, 5, "old"),
        (1, 6, 5, "old"),
        (1, 9, 5, "old"),
        (1, 20, 9, None),
    ]
    assert_rows_equal(result_df, [*expected, (2, 9, None, None)])


@pytest.mark.parametrize(
    ("size", "number", "places"),
    [
        (10, 2, range(11, 21)),
        (500, 3, range(1001, 1201)),
        (500, 4, []),
        (None, 1, range(1, 1201)),
    ],
)
def test_pagination(spark, size, number, places):
    page_df = ranking.paginate(
        spark.range(1200, numPartitions=3), [F.desc("id")], size, number
    )
    assert page_df.collect() == [(rank, 1200 - rank) for rank in places]


@pytest.mark.parametrize(
    "sizes", [[3, 2, 2], [1], [4, 4], [2, 2, 2, 1], [1, 1, 1], [3334, 3334, 3333]]
)
def test_ntile_buckets_are_contiguous_and_balanced(spark, sizes):
    result_df = spark.range(1, sum(sizes) + 1).select(
        ranking.ntile_bucket("id", sum(sizes), len(sizes))
    )
    assert [row[0] for row in result_df.collect()] == [
        bucket for bucket, size in enumerate(sizes, 1) for _ in range(size)
    ]


def test_backfill_uses_only_lower_ranked_rows(spark):
    df = make_df(
        spark,
        "key int, day int, a int",
        [(1, 9, None), (1, 9, None), (1, 7, 70), (1, 5, 50), (1, 3, None)],
    )
    result_df = sequences.backfill(df, ["key"], ["day", "a"], ["a"], "place")
    assert_rows_equal(
        result_df,
        [(1, 9, 70, 1), (1, 9, 70, 2), (1, 7, 70, 3), (1, 5, 50, 4), (1, 3, None, 5)],
    )


def test_backfill_propagates_across_chunks_of_skewed_key(spark):
    rng = Random(4)
    rows = [
        (key, rng.randrange(9), rng.randrange(1, 30))
        for key in (1, 2, 3)
        for _ in range(2 * key**3)
    ]
    rows = [(key, day, value if value < 4 else None) for key, day, value in rows]
    expected = []
    for group in brute_force.group_by_key(rows, lambda row: row[0]).values():
        group.sort(key=lambda row: (row[1], row[2] or 0), reverse=True)
        for index, (key, day, _) in enumerate(group):
            expected.append(
                (
                    key,
                    day,
                    next((row[2] for row in group[index:] if row[2]), None),
                    index + 1,
                )
            )
    df = make_df(spark, "key int, day int, a int", rows)
    assert_rows_equal(
        sequences.backfill(df, ["key"], ["day", "a"], ["a"], "place", longest=3),
        expected,
    )


def test_pro_rata_allocation_is_exact_to_the_cent_for_skewed_key(spark):
    df = spark.range(30_003).selectExpr(
        "id < 3 AS key",
        "id",
        "CAST(IF(key, -1, 100.01) AS DECIMAL(18, 2)) AS amount",
        "1 / IF(key, 3, 30000) AS share",
    )
    allocated_df = sequences.allocate_pro_rata(df, ["key"], "amount", "share", "part")
    totals_df = allocated_df.groupBy("key").agg(
        *(100 * agg_fn("part") for agg_fn in (F.sum, F.min, F.max))
    )
    assert_rows_equal(totals_df, [(True, -100, -34, -33), (False, 10_001, 0, 1)])


def test_precomputed_group_sizes_do_not_change_allocation(spark):
    sizes = [1, 2, 3, 7, sequences.MAX_WINDOW_ROWS, sequences.MAX_WINDOW_ROWS + 1]
    rows = [
        (size, row_id, "100.01", 1 / size, size)
        for size in sizes
        for row_id in range(size)
    ]
    # A share that rounds to 1 does not imply that the key has only one row.
    rows += [(0, 0, "-5.55", 1.0, 2), (0, 1, "-5.55", 1e-18, 2)]
    df = make_df(
        spark, "key int, id int, amount decimal(18, 2), share double, size int", rows
    )
    expected_df = sequences.allocate_pro_rata(
        df.drop("size"), ["key"], "amount", "share", "part"
    )
    assert_rows_equal(
        sequences.allocate_pro_rata(
            df, ["key"], "amount", "share", "part", size="size"
        ),
        expected_df.collect(),
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
        (400, 999),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(make_df(spark, "one int, other int", edges))
    assert_rows_equal(
        result_df,
        [
            (node, min(nodes))
            for nodes in components
            if len(nodes) > 1
            for node in nodes
        ],
    )


@pytest.mark.parametrize(
    ("reach", "grain"), [(Decimal(2), 1), (Decimal(2), 50), (Decimal("0.75"), 1)]
)
def test_proximity_clustering_matches_pairwise_reference(spark, reach, grain):
    rng, span = Random(7), int(reach * 150)

    def random_point():
        return tuple(Decimal(rng.randrange(-span, span, grain)) / 100 for _ in range(3))

    points_by_key = {key: {random_point() for _ in range(7)} for key in range(150)}
    rows = [(key, *point) for key, points in points_by_key.items() for point in points]
    points_df = make_df(
        spark, "key int, a decimal(9,2), b decimal(9,2), c decimal(9,2)", rows
    )
    results = with_cluster(points_df, ["key"], ["a", "b", "c"], reach).collect()
    clusters = brute_force.group_by_key(
        results, lambda row: row.cluster, lambda row: row[:4]
    )
    expected = [
        sorted((key, *point) for point in cluster)
        for key, points in points_by_key.items()
        for cluster in brute_force.cluster_by_distance(points, reach)
    ]
    assert sorted(map(sorted, clusters.values())) == sorted(expected)
