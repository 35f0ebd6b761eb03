"""Add expensive columns without evaluating their expressions repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression once per row regardless of later steps.

    Predicate pushdown inlines a projected expression into every reference to it in a filter, so a date
    that is parsed and then compared is parsed three or four times. The optimizer cannot push a filter
    below the generator that produces its column. Filters on other columns are still pushed down.
    """
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
