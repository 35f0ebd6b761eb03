"""Linear regression that is robust to data entry errors, and the evaluation metric shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the normal equations well conditioned when features are nearly collinear, as in a small sample.
RIDGE_PENALTY = 1e-5
# The fit has converged once an iteration changes the predictions by less than this fraction of the noise scale.
CONVERGENCE_TOLERANCE = 0.002


def fit_huber_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, noise: float
) -> Column:
    """Regress `label` on non-null features and return the prediction expression, which is 0 for empty input.

    Uses iteratively reweighted least squares (IRLS) until convergence, starting from an unweighted fit. Huber
    weights proportionally downweight rows whose absolute residual exceeds `noise`. Each iteration runs one
    aggregation over `train_df` to compute the weighted sums of products.
    """
    terms = [F.lit(1.0), *(feature.cast("double") for feature in features)]
    term_names = [f"x{i}" for i in range(len(terms))]
    design_df = train_df.select(*terms, label.cast("double")).toDF(*term_names, "y")
    sample_weight_sql, coefs = "1D", None
    while True:
        product_exprs = (
            f"coalesce(sum(trust * {left} * {right}), 0D)"
            for left in term_names
            for right in (*term_names, "y")
        )
        sums = np.reshape(
            design_df.selectExpr("*", f"{sample_weight_sql} AS trust")
            .selectExpr(*product_exprs)
            .first(),
            (len(term_names), -1),
        )
        moments = sums / (sums[0, 0] or 1)
        gram, prev_coefs = moments[:, :-1], coefs
        scale = np.sqrt(np.diag(gram)) + (np.diag(gram) == 0)
        regularised_gram = gram + RIDGE_PENALTY * np.diag(np.diag(gram) - gram[0] ** 2)
        coefs = (
            np.linalg.lstsq(
                regularised_gram / np.outer(scale, scale), moments[:, -1] / scale, 1e-12
            )[0]
            / scale
        )
        if (
            prev_coefs is not None
            and not (coefs - prev_coefs) @ gram @ (coefs - prev_coefs)
            > (CONVERGENCE_TOLERANCE * noise) ** 2
        ):
            return sum(
                (term * coef for term, coef in zip(terms, coefs.tolist())), F.lit(0.0)
            )
        prediction_sql = " + ".join(
            f"{name} * {coef!r}D" for name, coef in zip(term_names, coefs.tolist())
        )
        sample_weight_sql = (
            f"{noise!r}D / greatest(abs(y - ({prediction_sql})), {noise!r}D)"
        )


def mean_absolute_error(
    holdout_df: DataFrame, predicted: Column, actual: Column
) -> dict[str, float | None]:
    """Return the holdout row count as `rows`, and `mean_absolute_error`, which is None for empty input."""
    mae = F.avg(F.abs(predicted - actual))
    return (
        holdout_df.agg(F.count("*").alias("rows"), mae.alias("mean_absolute_error"))
        .first()
        .asDict()
    )
