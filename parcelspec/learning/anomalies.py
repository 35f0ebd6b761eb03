"""Multivariate anomaly detection on a parcel's weight, dimensions and charge, given its contents.

Outlier fences check one measure at a time. This model also flags values that are plausible individually
but not in combination, such as a high charge on a small, light parcel. The expected values depend
on the parcel's `basis`:

- `peers`: it contains one unit, and is compared with the medians of that unit's other single-unit parcels.
- `contents`: it contains several units, and should weigh the sum of their medians. It is never used as a peer.
- `tariff`: it is its unit's only parcel.

Without peers, the charge is compared with a regression on weight and volume, and weight and dimensions
with the packing station's record. That record can also explain an unusual measurement: a parcel
that was actually packed in a larger carton is not mis-billed.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import (
    MEASURE_COLS,
    NORMALISED_UNIT_KEY,
    PARCEL_KEY,
    SHIPMENT_KEY,
    DIMENSION_COLS,
)
from parcelspec.functions.arithmetic import AMOUNT, sum_or_null
from parcelspec.functions.boxes import sort_dimensions
from parcelspec.functions.units import normalise_uom
from parcelspec.learning.regression import fit_huber_regression
from parcelspec.operators.distributions import (
    quartile,
    count_values,
    with_cumulative_counts,
)
from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

METRICS = (*MEASURE_COLS, "charge")
BASES = ("peers", "contents", "tariff")

# A deviation is log(actual / expected). Deviations beyond this limit are treated as errors
# and clipped when estimating variance.
DEVIATION_CLIP = 0.5
MIN_STDDEV = 0.02
# Noise scale of log(charge) at a given weight and volume, mostly due to shipping distance.
TARIFF_NOISE = 0.4

# Strength of the prior, in parcels, when shrinking a unit's variance towards the pooled variance.
PRIOR_PARCELS = 10

# Mahalanobis distance above which a parcel is flagged as suspect.
ANOMALY_THRESHOLD = 5.6


def get_billed_parcels(shipments_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Join each shipment's cleaned measures to its parcel's total charge."""
    parcel_charges_df = (
        charges_df.groupBy(*PARCEL_KEY)
        .agg(sum_or_null("charge").alias("charge"))
        .filter("charge > 0")
    )
    return skew_join(
        _clean_measures(shipments_df), parcel_charges_df, PARCEL_KEY, "left"
    ).select(*SHIPMENT_KEY, "inv_date", *METRICS)


def get_packed_parcels(boxes_df: DataFrame) -> DataFrame:
    """Return the maximum weight and dimensions that the packing station recorded for each parcel."""
    return (
        _clean_measures(boxes_df)
        .groupBy(*PARCEL_KEY)
        .agg(*(F.max(c).alias(f"packed_{c}") for c in MEASURE_COLS))
    )


def get_multi_unit_parcel_lines(
    packed_lines_df: DataFrame, parcels_df: DataFrame
) -> DataFrame:
    """Return all lines of the parcels in `parcels_df` with multiple lines or a multi-unit line. Runs eagerly.

    Only these parcels can contain more than one unit, so only their contents affect scores.
    """
    counts_df = packed_lines_df.groupBy(*PARCEL_KEY).agg(
        F.expr("sum(IF(units > 1, 2, 1)) AS fill")
    )
    multi_unit_df = (
        counts_df.filter("fill > 1")
        .join(parcels_df.select(*PARCEL_KEY).distinct(), list(PARCEL_KEY))
        .select(*PARCEL_KEY)
    )
    return skew_join(
        packed_lines_df, stage(multi_unit_df, "fuller-parcels"), PARCEL_KEY, "left_semi"
    )


def get_parcel_contents(packed_lines_df: DataFrame) -> DataFrame:
    """Deduplicate the packed lines and sum `units` per parcel and product."""
    lines_df = packed_lines_df.select(
        *PARCEL_KEY, "order_number", "sku", normalise_uom().alias("uom_norm"), "units"
    ).distinct()
    return lines_df.groupBy(*SHIPMENT_KEY).agg(F.sum("units").alias("units"))


def score(
    parcels_df: DataFrame, contents_df: DataFrame, packed_df: DataFrame
) -> DataFrame:
    """Score each parcel by its Mahalanobis distance from its expected values.

    Variances are estimated per unit, and correlations are pooled across all parcels of a basis.
    A null metric counts as zero deviation. `main_cause` is the metric with the largest absolute z-score.
    `parcels_df` is scanned repeatedly, so stage it first.
    """
    deviations_df = stage(
        _with_deviations(parcels_df, stage(contents_df, "contents"), packed_df),
        "deviations",
    )
    covariances = _compute_pooled_covariances(deviations_df)
    cause_exprs = (
        f"struct(abs(z_{metric}) AS size, '{metric}' AS figure)" for metric in METRICS
    )
    scored_df = _with_z_scores(deviations_df, covariances).select(
        *parcels_df.columns,
        F.round("usual_charge", 2).try_cast(AMOUNT).alias("usual_charge"),
        "basis",
        "peers",
        F.round(
            F.expr(
                _case_by_basis(
                    {basis: _distance_sql(cov) for basis, cov in covariances.items()}
                )
            ),
            4,
        ).alias("score"),
        F.expr(f"greatest({', '.join(cause_exprs)}).figure AS main_cause"),
    )
    return scored_df.withColumns(
        {
            "main_cause": F.expr("IF(score > 0, main_cause, NULL)"),
            "suspect": F.col("score") > ANOMALY_THRESHOLD,
        }
    )


def _clean_measures(df: DataFrame) -> DataFrame:
    """Sort the dimensions, or set them to null unless all are positive. Set non-positive weights to null."""
    has_valid_size = F.expr(" AND ".join(f"{dim} > 0" for dim in DIMENSION_COLS))
    dimensions = {
        dim: F.when(has_valid_size, sorted_col)
        for dim, sorted_col in sort_dimensions().items()
    }
    return df.withColumns(
        dimensions | {"weight": F.expr("IF(weight > 0, weight, NULL)")}
    )


def _case_by_basis(expressions: dict[str, str]) -> str:
    return f"CASE basis {' '.join(f'WHEN {basis!r} THEN {expr}' for basis, expr in expressions.items())} END"


def _distance_sql(covariance: np.ndarray) -> str:
    """Build SQL for the smaller of the Mahalanobis distances with and without the packing record adjustment.

    Taking the minimum prevents an adjusted weight from making the corresponding charge look anomalous.
    """
    stddevs = np.sqrt(np.diag(covariance))
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance / np.outer(stddevs, stddevs))
    )

    def squared_distance_sql(prefix: str) -> str:
        components = (
            " + ".join(
                f"{coef:.12f}D * {prefix}{metric}" for coef, metric in zip(row, METRICS)
            )
            for row in whitening
        )
        return " + ".join(f"pow({component}, 2)" for component in components)

    return f"sqrt(least({squared_distance_sql('z_')}, {squared_distance_sql('unexcused_')}))"


def _clipped_deviation_sql(metric: str) -> str:
    return f"sign(off_{metric}) * least(abs(off_{metric}), {DEVIATION_CLIP})"


def _compute_unit_median_stats(parcels_df: DataFrame) -> DataFrame:
    """Compute each unit's `median_weight`, `count_<metric>` and `middle_<metric>` (the three middle values, sorted)."""
    agg_exprs = [
        quartile(2, "FILTER (WHERE measure = 'weight')").alias("median_weight")
    ]
    for metric in METRICS:
        metric_filter = f"measure = '{metric}'"
        middle_values = (
            f"max(double(value)) FILTER (WHERE {metric_filter} AND group_size DIV 2 + {offset} BETWEEN below + 1 AND up_to)"
            for offset in range(3)
        )
        agg_exprs += [
            F.expr(f"array({', '.join(middle_values)}) AS middle_{metric}"),
            F.expr(f"max(group_size) FILTER (WHERE {metric_filter}) AS count_{metric}"),
        ]
    cumulative_df = with_cumulative_counts(
        count_values(parcels_df, NORMALISED_UNIT_KEY, METRICS),
        [*NORMALISED_UNIT_KEY, "measure"],
    )
    return cumulative_df.groupBy(*NORMALISED_UNIT_KEY).agg(*agg_exprs)


def _leave_one_out_median_sql(metric: str) -> str:
    """Build SQL for the unit's median excluding the current parcel.

    Any value between two middle values is a valid median, so the one closest to the parcel's value is used.
    """
    low, high = (
        f"IF({metric} > middle_{metric}[{i}], middle_{metric}[{i}], middle_{metric}[{i + 1}])"
        for i in (0, 1)
    )
    return f"""CASE WHEN {metric} IS NULL THEN middle_{metric}[1] WHEN count_{metric} % 2 = 0 THEN {low}
        WHEN count_{metric} > 1 THEN least(greatest({metric}, {low}), {high}) END"""


def _fit_tariff(parcels_df: DataFrame) -> Column:
    """Regress log charge on weight and volume, and return the predicted charge (null if weight is null)."""
    log_volume = F.log("height") + F.log("length") + F.log("width")
    features = [
        F.log("weight"),
        F.log1p("weight"),
        F.zeroifnull(log_volume),
        F.isnull(log_volume),
    ]
    return F.exp(
        fit_huber_regression(
            parcels_df.dropna(subset=["weight", "charge"]),
            features,
            F.log("charge"),
            TARIFF_NOISE,
        )
    )


def _with_deviations(
    parcels_df: DataFrame, contents_df: DataFrame, packed_df: DataFrame
) -> DataFrame:
    """Add log deviations: `off_<metric>` from the expected value, `own_<metric>` from the tariff or packing record."""
    multi_unit_df = (
        contents_df.groupBy(*PARCEL_KEY)
        .agg((F.sum("units") > 1).alias("shared"))
        .filter("shared")
    )
    unit_stats_df = stage(
        _compute_unit_median_stats(
            skew_join(parcels_df, multi_unit_df, PARCEL_KEY, "left_anti")
        ),
        "unit-middles",
    )
    contents_by_parcel = skew_join(
        skew_join(contents_df, multi_unit_df, PARCEL_KEY),
        unit_stats_df,
        NORMALISED_UNIT_KEY,
        "left",
    ).groupBy(*PARCEL_KEY, "shared")
    weight_sums_df = contents_by_parcel.agg(
        F.expr(
            "IF(count(median_weight) = count(*), sum(units * median_weight), NULL) AS summed_weight"
        )
    )
    joined_df = skew_join(
        parcels_df,
        packed_df.join(weight_sums_df, list(PARCEL_KEY), "full"),
        PARCEL_KEY,
        "left",
    )

    baseline = {metric: F.col(f"packed_{metric}") for metric in MEASURE_COLS} | {
        "charge": _fit_tariff(parcels_df)
    }
    expected = {
        metric: F.expr(f"IF(shared, NULL, {_leave_one_out_median_sql(metric)})")
        for metric in METRICS
    }
    expected["weight"] = F.coalesce(expected["weight"], "summed_weight")
    expected = {
        metric: F.coalesce(expected[metric], baseline[metric]) for metric in METRICS
    }
    peer_counts_sql = ", ".join(
        f"count_{metric} - IF({metric} IS NULL, 0, 1)" for metric in METRICS
    )
    return skew_join(joined_df, unit_stats_df, NORMALISED_UNIT_KEY, "left").select(
        *parcels_df.columns,
        expected["charge"].alias("usual_charge"),
        F.expr(f"IF(shared, 0, greatest(0, {peer_counts_sql})) AS peers"),
        F.expr(
            "CASE WHEN shared THEN 'contents' WHEN peers > 0 THEN 'peers' ELSE 'tariff' END AS basis"
        ),
        *(
            (F.log(metric) - F.log(expected[metric])).alias(f"off_{metric}")
            for metric in METRICS
        ),
        *(
            (F.log(metric) - F.log(baseline[metric])).alias(f"own_{metric}")
            for metric in METRICS
        ),
    )


def _compute_pooled_covariances(deviations_df: DataFrame) -> dict[str, np.ndarray]:
    """Compute a covariance matrix per basis. Correlations treat nulls as 0 to keep each matrix positive definite."""
    index_pairs = list(combinations_with_replacement(range(len(METRICS)), 2))
    product_exprs = (
        f"sum(coalesce({_clipped_deviation_sql(METRICS[i])} * {_clipped_deviation_sql(METRICS[j])}, 0))"
        for i, j in index_pairs
    )
    count_exprs = (f"count(off_{metric})" for metric in METRICS)
    # Deviations from the tariff and packing record apply to every basis, so estimate the tariff matrix from all parcels.
    tariff_df = deviations_df.selectExpr(
        "'tariff' AS basis", *(f"own_{metric} AS off_{metric}" for metric in METRICS)
    )
    samples_df = deviations_df.filter("basis <> 'tariff'").unionByName(
        tariff_df, allowMissingColumns=True
    )
    totals_df = samples_df.groupBy("basis").agg(
        *(
            F.expr(f"array({', '.join(exprs)})")
            for exprs in (product_exprs, count_exprs)
        )
    )
    covariances = {basis: MIN_STDDEV**2 * np.eye(len(METRICS)) for basis in BASES}
    for basis, sums, non_null_counts in totals_df.collect():
        for (i, j), total in zip(index_pairs, sums):
            covariances[basis][i, j] += (
                total / max(non_null_counts[i] * non_null_counts[j], 1) ** 0.5
            )
            covariances[basis][j, i] = covariances[basis][i, j]
    return covariances


def _with_z_scores(
    deviations_df: DataFrame, covariances: dict[str, np.ndarray]
) -> DataFrame:
    """Add `z_<metric>` scores, using each unit's leave-one-out variance shrunk towards the pooled variance."""
    group_cols = [*NORMALISED_UNIT_KEY, "basis"]
    agg_exprs, z_score_exprs = [], []
    for i, metric in enumerate(METRICS):
        squared_deviation = f"pow({_clipped_deviation_sql(metric)}, 2)"
        prior = _case_by_basis(
            {
                basis: f"{PRIOR_PARCELS * cov[i, i]:.12f}D"
                for basis, cov in covariances.items()
            }
        )
        agg_exprs += [
            f"sum({squared_deviation}) AS squares_{metric}",
            f"count(off_{metric}) AS known_{metric}",
        ]
        stddev = f"sqrt((squares_{metric} - {squared_deviation} + {prior}) / (known_{metric} - 1 + {PRIOR_PARCELS}))"
        adjusted_deviation = f"IF({metric in MEASURE_COLS} AND abs(own_{metric}) < abs(off_{metric}), own_{metric}, off_{metric})"
        z_score_exprs.append(
            f"coalesce({adjusted_deviation} / {stddev}, 0) AS z_{metric}"
        )
        z_score_exprs.append(
            f"coalesce(off_{metric} / {stddev}, 0) AS unexcused_{metric}"
        )
    return skew_join(
        deviations_df,
        deviations_df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs)),
        group_cols,
    ).selectExpr("*", *z_score_exprs)
