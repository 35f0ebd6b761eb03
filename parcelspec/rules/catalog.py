"""Product catalog rules for supplier specs (the unpackaged product) and published shipping specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import (
    MEASURE_COLS,
    PUBLISHED_MEASURE_COLS,
    SUPPLIER_MEASURE_COLS,
    SUPPLIER_DIMENSION_COLS,
    UNIT_KEY,
)
from parcelspec.functions.boxes import sort_dimensions
from parcelspec.functions.text import normalise_key, parse_boolean, read_number
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import first_per_key, descending

# Join key for supplier specs, normalized because orders and the catalog differ in case and trailing spaces.
NORMALIZED_UNIT = ("folded_sku", "folded_uom")
# The same key as a single struct. Null struct fields compare equal, which makes the join null-safe.
_UNIT_KEY = f"struct({', '.join(NORMALIZED_UNIT)}) AS unit"

SUPPLIER_COLUMNS = ("base_unit", *SUPPLIER_MEASURE_COLS)


def _cast_spec_columns(sku_specs: DataFrame, *numeric_cols: str) -> DataFrame:
    casts = {
        "base_unit": parse_boolean("base_unit"),
        **{name: read_number(name) for name in numeric_cols},
    }
    return sku_specs.withColumns(casts)


def typed_specs(sku_specs: DataFrame) -> DataFrame:
    """Parse the catalog's numeric columns and base unit flag. Malformed numbers become null."""
    return _cast_spec_columns(
        sku_specs, "uom_quantity", *SUPPLIER_MEASURE_COLS, *PUBLISHED_MEASURE_COLS
    )


def with_normalized_unit(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {key: normalise_key(column) for key, column in zip(NORMALIZED_UNIT, UNIT_KEY)}
    )


def join_on_normalized_unit(
    df: DataFrame, specs: DataFrame, how: str = "left"
) -> DataFrame:
    """Normalize the unit key of `df` and join it to `specs`, which is already keyed by normalized unit."""
    return skew_join(with_normalized_unit(df), specs, NORMALIZED_UNIT, how).drop(
        *NORMALIZED_UNIT
    )


def get_supplier_specs(sku_specs: DataFrame) -> DataFrame:
    """Return supplier specs keyed by normalized unit, including duplicate and conflicting rows."""
    specs = _cast_spec_columns(
        sku_specs.dropna(subset=list(UNIT_KEY)), *SUPPLIER_MEASURE_COLS
    )
    return with_normalized_unit(specs).select(*NORMALIZED_UNIT, *SUPPLIER_COLUMNS)


def get_unit_versions(specs: DataFrame, shipping_lines: DataFrame) -> DataFrame:
    """Return the distinct specs per normalized `unit`, plus a row of nulls for each ordered unit without specs."""
    ordered_units = with_normalized_unit(shipping_lines).select(
        *NORMALIZED_UNIT, F.lit(False).alias("listed")
    )
    all_units = ordered_units.union(specs.select(*NORMALIZED_UNIT, F.lit(True)))
    unmatched = (
        all_units.groupBy(*NORMALIZED_UNIT)
        .agg(F.bool_or("listed").alias("listed"))
        .filter("NOT listed")
    )
    return (
        specs.distinct()
        .unionByName(unmatched, allowMissingColumns=True)
        .selectExpr(_UNIT_KEY, *SUPPLIER_COLUMNS)
    )


def join_unit_versions(shipments: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each shipment to all of its unit's spec versions from `get_unit_versions`.

    Every ordered unit has a version, so an inner join is safe and skewed partitions can be split on either side.
    """
    with_join_key = with_normalized_unit(shipments).selectExpr(
        *shipments.columns, _UNIT_KEY
    )
    return skew_join(with_join_key, versions, ["unit"]).drop("unit")


def preferred_figures(specs: DataFrame) -> DataFrame:
    """Deduplicate specs by normalized unit, preferring base units, then the largest measures."""
    return first_per_key(specs, NORMALIZED_UNIT, descending(*SUPPLIER_COLUMNS))


def with_comparable_specs(df: DataFrame, preferred_specs: DataFrame) -> DataFrame:
    """Join the preferred specs and prepare them for deriving limits: fill null measures with 0 and sort dimensions."""
    joined = join_on_normalized_unit(df, preferred_specs).fillna(
        0, list(SUPPLIER_MEASURE_COLS)
    )
    return joined.withColumns(sort_dimensions(SUPPLIER_DIMENSION_COLS))


def supplier_specs(shipments: DataFrame, preferred_specs: DataFrame) -> DataFrame:
    """Return one spec per shipped unit, with its minimum UOM quantity.

    A null `base_unit` defaults to true, so that the unit's prediction is uploaded.
    """
    units = shipments.groupBy(*UNIT_KEY).agg(
        F.min("uom_quantity").alias("uom_quantity")
    )
    return with_comparable_specs(units, preferred_specs).fillna(True, ["base_unit"])


def find_coverage_gaps(shipping_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Return ordered units whose supplier specs are missing, conflict or have no weight."""
    units = (
        shipping_lines.dropna(subset=list(UNIT_KEY))
        .groupBy(*UNIT_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    spec_stats = (
        specs.distinct()
        .groupBy(*NORMALIZED_UNIT)
        .agg(
            F.count("*").alias("versions"),
            F.max("supplier_weight").alias("supplier_weight"),
        )
    )
    version_count = F.zeroifnull("versions")
    problem = (
        F.when(version_count == 0, "missing")
        .when(version_count > 1, "conflicting")
        .when(F.zeroifnull("supplier_weight") == 0, "no_weight")
    )
    return (
        join_on_normalized_unit(units, spec_stats)
        .select(
            *UNIT_KEY,
            "line_count",
            version_count.alias("spec_versions"),
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def get_published_specs(sku_specs: DataFrame) -> DataFrame:
    """Return the currently published shipping specs for each catalog row."""
    return sku_specs.select(
        *UNIT_KEY, *(read_number(name).alias(name) for name in PUBLISHED_MEASURE_COLS)
    )


def build_initial_catalog(sku_specs: DataFrame) -> DataFrame:
    """Deduplicate published specs by exact unit key, keeping the row with the largest measures."""
    specs = (
        get_published_specs(sku_specs)
        .toDF(*UNIT_KEY, *MEASURE_COLS)
        .dropna(subset=list(UNIT_KEY))
    )
    return first_per_key(specs, UNIT_KEY, descending(*MEASURE_COLS)).withColumn(
        "outcome", F.lit("untouched")
    )


def upsert_predictions(catalog: DataFrame, predictions: DataFrame) -> DataFrame:
    """Upsert predictions into the catalog and record each unit's `outcome`. No rows are deleted."""
    existing = catalog.select(*UNIT_KEY, F.struct(*MEASURE_COLS).alias("old"))
    updates = predictions.select(*UNIT_KEY, F.struct(*MEASURE_COLS).alias("new"))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "untouched")
        .when(F.col("old") == F.col("new"), "confirmed")
        .otherwise("updated")
    )
    measures = F.coalesce("new", "old")
    return existing.join(updates, list(UNIT_KEY), "full").select(
        *UNIT_KEY,
        *(measures[name].alias(name) for name in MEASURE_COLS),
        outcome.alias("outcome"),
    )
