"""Dashboard-style search, filtering, sorting and pagination for any table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.operators.ranking import paginate

ROW_NO = "row_no"


@dataclass(frozen=True)
class Between:
    """An inclusive range. A bound of None leaves that side unbounded."""

    low: object = None
    high: object = None


@dataclass(frozen=True)
class TableView:
    """Search, filter, sort and pagination options for a table. Omitted options apply no restriction.

    Attributes:
        search: Terms that must each occur in some column, matched literally and case-insensitively.
        filters: Maps column names to a `Between`, or to the value or values to keep. Nulls never match a filter.
        order: Columns to sort by, prefixed with `-` for descending; falls back to the table's default order.
            Nulls sort last, and the remaining columns break ties, so pages never overlap or skip rows.
        page_size: The number of rows per page; defaults to all rows.
        page: The 1-based number of the page to show.
    """

    search: str = ""
    filters: Mapping[str, object] = field(default_factory=dict)
    order: Sequence[str] = ()
    page_size: int | None = None
    page: int = 1

    def __post_init__(self) -> None:
        if self.page < 1 or (self.page_size is not None and self.page_size < 1):
            raise ValueError("page size and page number start at 1")

    def all_rows(self, df: DataFrame, default_order: Sequence[str] = ()) -> DataFrame:
        """Return all matching rows, sorted and numbered from 1 in `row_no`."""
        return paginate(
            self._passing(df), self._total_order(df, default_order), None, 1, ROW_NO
        )

    def one_page(self, df: DataFrame, default_order: Sequence[str] = ()) -> DataFrame:
        """Return the selected page of `all_rows`. Early pages do not require a full table sort."""
        return paginate(
            self._passing(df),
            self._total_order(df, default_order),
            self.page_size,
            self.page,
            ROW_NO,
        )

    def page_number(self) -> Column:
        """Return each row's page number, derived from `row_no`."""
        return F.expr(
            f"({ROW_NO} - 1) DIV {self.page_size} + 1" if self.page_size else "1L"
        )

    def _passing(self, df: DataFrame) -> DataFrame:
        # Search terms contain no spaces, so they cannot match across column boundaries.
        row_text = F.lower(
            F.concat_ws(" ", *(F.col(name).cast("string") for name in df.columns))
        )
        for term in filter(None, self.search.split(" ")):
            df = df.filter(row_text.contains(F.lower(F.lit(term))))
        for name, filter_value in self.filters.items():
            if not isinstance(filter_value, Between):
                values, data_type = (
                    normalize_filter_values(filter_value),
                    df.schema[name].dataType,
                )
                df = (
                    df.filter(
                        F.col(name).isin(
                            [F.lit(value).cast(data_type) for value in values]
                        )
                    )
                    if values
                    else df
                )
                continue
            if filter_value.low is not None:
                df = df.filter(F.col(name) >= filter_value.low)
            if filter_value.high is not None:
                df = df.filter(F.col(name) <= filter_value.high)
        return df

    def _total_order(self, df: DataFrame, default_order: Sequence[str]) -> list[Column]:
        sort_specs = {
            name.removeprefix("-"): name for name in self.order or default_order
        }
        return parse_sort_keys(
            [
                *sort_specs.values(),
                *(name for name in df.columns if name not in sort_specs),
            ]
        )


def normalize_filter_values(filter_value: object) -> list:
    """Convert a scalar or collection to a list. None and the empty string give an empty list; 0 and False are kept."""
    if isinstance(filter_value, Collection) and not isinstance(filter_value, str):
        return list(filter_value)
    return [] if filter_value in (None, "") else [filter_value]


def parse_sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert column names, prefixed with `-` for descending, to nulls-last sort expressions."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]
