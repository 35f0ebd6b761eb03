"""Mix sources to target weights by allocating a token budget down a tree such as domain, language, source.

Capacities are summed bottom-up, and the budget is then allocated top-down by water-filling: a child that
cannot supply its weighted share contributes its full capacity, and its siblings make up the difference.
A node's shortfall is redistributed to its own siblings only when all its children are exhausted.
Each leaf then fills its quota with a prefix of an unbounded sequence of shuffled epochs.

The sampling plan has one row per leaf. If it is small enough for Spark to broadcast, no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

# Weights are stored as integer millionths so that all shares are exact.
_WEIGHT_SCALE = 1_000_000
# Rank prefix length, in bits, for each pass of the radix search for the cutoff in a leaf's last epoch.
_SEARCH_BITS = (10, 20, 64)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that identifies its nodes, and their weights relative to their siblings.

    Unlisted nodes default to the weight `otherwise`, as does null, which is treated as a separate node.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    otherwise: float = 1.0

    def __post_init__(self) -> None:
        if min([self.otherwise, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.name} must not be negative")

    def weight(self, node: Column) -> Column:
        weight = F.lit(round(self.otherwise * _WEIGHT_SCALE))
        for name, value in self.weights.items():
            weight = F.when(node == name, round(value * _WEIGHT_SCALE)).otherwise(
                weight
            )
        return weight.cast("long")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: a budget of `tokens` (or `share` of all tokens if unset), capped at `max_epochs` per leaf.

    Each level reads its nodes from the column of the same name, unless `derived` provides an expression for it.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    derived: Mapping[str, Column] = field(default_factory=dict)

    def path(self) -> Column:
        """Return a document's leaf path as an array of node names from the top level down."""
        return F.array(
            *(
                self.derived.get(level.name, F.col(level.name)).cast("string")
                for level in self.levels
            )
        )

    def rank(self, doc_id_col: str, epoch_col: str) -> Column:
        """Return the seeded hash that orders a document within an epoch."""
        return F.xxhash64(F.lit(self.seed).cast("long"), epoch_col, doc_id_col)


def mix(docs_df: DataFrame, config: MixtureConfig, token_count: Column) -> DataFrame:
    """Return the rows of `docs_df` in the mixture, unchanged, once for each epoch in which they are sampled.

    `token_count` is a row's size and is evaluated once. Documents are never truncated, so a leaf may exceed its
    quota by less than its last document. Null or negative sizes count as zero; such rows are still sampled by
    rank. Rows with the same id, or with null ids, share a rank and are sampled together. If the tree's
    total capacity is below the budget, all of it is sampled. Empty input gives empty output.
    """
    plan_df = build_sampling_plan(
        compute_document_sizes(docs_df, config, token_count), config
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), "doc_id", config.path().alias("path")
    )
    return sample_by_plan(keyed_df, plan_df, config).select("row.*")


def assign_training_order(docs_df: DataFrame, seed: int) -> DataFrame:
    """Return each row's `doc_id` and `text` with its `position` in the training order, from 0 to 1.

    Positions are uniform for every source, so any interval reflects the overall mixture weights. The n copies of
    a row are exactly 1 / n apart. Positions depend only on the seed and the rows, even with null ids or texts.
    """
    start = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "doc_id", "text"), 11)
        / 2**53
    )
    counts_df = docs_df.groupBy("doc_id", "text").count().withColumn("start", start)
    copies_df = counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    return copies_df.selectExpr("doc_id", "text", "(start + copy) / count AS position")


def compute_document_sizes(
    docs_df: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Eagerly compute each row's `doc_id`, `path` and `n_tokens`."""
    sizes_df = docs_df.select(
        "doc_id",
        config.path().alias("path"),
        token_count.cast("long").alias("n_tokens"),
    )
    return stage(
        sizes_df.withColumn("n_tokens", F.greatest("n_tokens", F.lit(0))),
        "document-sizes",
    )


def build_sampling_plan(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return `path`, `available`, `quota`, `full_epochs` and `last_rank` per leaf of `compute_document_sizes` output.

    `last_rank` is the inclusive cutoff of the partial epoch after the full ones, or null if there is none.
    """
    leaves_df = stage(
        sizes_df.groupBy("path").agg(F.sum("n_tokens").alias("available")), "leaves"
    )
    quotas_df = skew_join(
        leaves_df, allocate_quotas(leaves_df, config), ["path"], "left"
    ).fillna({"quota": 0})
    epoch_cols = {
        "full_epochs": F.expr("IF(quota = 0, 0, quota DIV available)"),
        "missing": F.expr("IF(quota = 0, 0, quota % available)"),
    }
    quotas_df = stage(quotas_df.withColumns(epoch_cols), "quotas")
    return stage(
        skew_join(
            quotas_df.drop("missing"),
            _find_cutoff_ranks(sizes_df, quotas_df, config),
            ["path"],
            "left",
        ),
        "mixture",
    )


def sample_by_plan(
    df: DataFrame, plan_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Emit each row once per zero-based `epoch` in which the plan samples it. Requires `doc_id` and `path`."""
    joined_df = skew_join(
        df, plan_df.select("path", "full_epochs", "last_rank"), ["path"]
    )
    in_partial_epoch = F.coalesce(
        config.rank("doc_id", "full_epochs") <= F.col("last_rank"), F.lit(False)
    )
    n_copies = F.col("full_epochs") + in_partial_epoch.cast("long")
    return joined_df.select(
        *df.columns,
        F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))).alias(
            "epoch"
        ),
    )


def allocate_quotas(leaves_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate a `quota` to each eligible leaf (`path`, `available`). Capacity permitting, they sum exactly to the budget."""
    budget = config.tokens
    if budget is None:
        budget = int(
            Decimal(str(config.share))
            * (leaves_df.agg(F.sum("available")).first()[0] or 0)
        )
    capacity = F.floor(
        F.col("available") * F.lit(Decimal(str(config.max_epochs)))
    ).cast("long")
    eligible_df = leaves_df.select("path", capacity.alias("capacity")).filter(
        "capacity > 0"
    )
    for depth, level in enumerate(config.levels):
        eligible_df = eligible_df.filter(level.weight(F.col("path")[depth]) > 0)
    quotas_df = None
    for depth, level in enumerate(config.levels):
        nodes_df = eligible_df.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes_df = nodes_df.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight(F.col("path")[depth]),
            }
        )
        if quotas_df is None:
            nodes_df = nodes_df.withColumn("budget", F.lit(budget).cast("long"))
        else:
            nodes_df = nodes_df.join(quotas_df.toDF("parent", "budget"), "parent")
        quotas_df = _fill(nodes_df)
    return quotas_df


def _fill(nodes_df: DataFrame) -> DataFrame:
    """Allocate each parent's `budget` to its children by `weight`, capping each at its `capacity`.

    Children are ordered by capacity per weight, and a child is exhausted if its share of the remaining budget
    reaches its capacity. The others split the remainder; rounding their running total keeps the sum exact.
    """
    decimal_df = nodes_df.withColumns(
        {
            name: F.col(name).cast("decimal(19)")
            for name in ("capacity", "weight", "budget")
        }
    )
    running_window = (
        "PARTITION BY parent ORDER BY capacity / weight, path ROWS UNBOUNDED PRECEDING"
    )
    flagged_df = decimal_df.selectExpr(
        "*",
        f"budget - sum(capacity) OVER ({running_window}) + capacity AS budget_left",
        f"sum(weight) OVER (PARTITION BY parent) - sum(weight) OVER ({running_window}) + weight AS weight_left",
    ).selectExpr("*", "capacity * weight_left <= budget_left * weight AS exhausted")
    totals_df = flagged_df.selectExpr(
        "*",
        "budget - sum(IF(exhausted, capacity, 0)) OVER (PARTITION BY parent) AS rest",
        "sum(IF(exhausted, 0, weight)) OVER (PARTITION BY parent) AS whole",
        f"sum(IF(exhausted, 0, weight)) OVER ({running_window}) AS so_far",
    )
    share_sql = "rest * so_far DIV whole - rest * (so_far - weight) DIV whole"
    return totals_df.selectExpr(
        "path", f"IF(exhausted, CAST(capacity AS long), {share_sql}) AS quota"
    )


def _find_cutoff_ranks(
    sizes_df: DataFrame, quotas_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """For each leaf with tokens `missing` after its full epochs, find the rank at which its quota is met.

    Uses a radix search: tokens are summed by rank prefix, and only the range in which the running
    sum reaches the target is refined in the next pass. This avoids a window over an entire leaf.
    """
    partial_epochs_df = quotas_df.filter("missing > 0").select(
        "path", "full_epochs", "missing"
    )
    rank = config.rank("doc_id", "full_epochs").alias("rank")
    candidates_df = skew_join(sizes_df, partial_epochs_df, ["path"]).select(
        "path", rank, "n_tokens", "missing"
    )
    for prefix_bits in _SEARCH_BITS:
        candidates_df = candidates_df.withColumn(
            "range", F.shiftright("rank", 64 - prefix_bits)
        )
        range_totals_df = candidates_df.groupBy("path", "range", "missing").agg(
            F.sum("n_tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("range")
        ) - F.col("tokens")
        cutoff_df = range_totals_df.withColumn(
            "missing", F.col("missing") - preceding_tokens
        ).filter("missing BETWEEN 1 AND tokens")
        if prefix_bits < 64:
            candidates_df = stage(
                skew_join(
                    candidates_df.drop("missing"),
                    cutoff_df.drop("tokens"),
                    ["path", "range"],
                ),
                "cut-off-range",
            )
    return cutoff_df.select("path", F.col("range").alias("last_rank"))
