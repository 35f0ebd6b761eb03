"""Run parameters and the lookback periods derived from the run date."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_before(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Period:
    """An inclusive date range, with no upper bound if `last` is None."""

    first: date
    last: date | None = None

    def covers(self, column: str) -> Column:
        """Build a date range filter, using plain literal comparisons to allow predicate pushdown."""
        upper_bound = f" AND {column} <= DATE '{self.last}'" if self.last else ""
        return F.expr(f"{column} >= DATE '{self.first}'{upper_bound}")


def enclosing_period(periods: Sequence[Period]) -> Period:
    """Return the shortest period that contains all the given periods."""
    end_dates = [period.last for period in periods]
    return Period(
        min(period.first for period in periods),
        None if None in end_dates else max(end_dates),
    )


def period_bitmask(periods: Sequence[Period], column: str) -> Column:
    """Return a bitmask of the periods containing the date in `column`. The first period is the lowest bit."""
    return sum(
        F.when(period.covers(column), 1 << index).otherwise(0)
        for index, period in enumerate(periods)
    )


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Jobs never read the system clock, so runs are reproducible.

    Attributes:
        run_date: Reference date for all lookback periods. The CLI defaults to today;
            the library defaults to the Monday on which the sample data was extracted.
        box_tolerance: Bin width in inches used to group dimensions into box types.
        outlier_factor: Interquartile range (IQR) multiplier for the outlier bounds.
        courier_months: Lookback for FedEx and UPS invoices.
        postal_monthly_months: Lookback for monthly postal statements, longer because they arrive late.
        postal_weekly_months: Lookback for weekly postal statements, used until the monthly ones arrive.
        order_months: Lookback for orders and their revenue.
        cost_days: Lookback for the cost report.
        upload_rows: Maximum rows per file accepted by the product catalog.
        ignore_later_invoices: Exclude invoices dated after the run date, to replay a past run.
    """

    run_date: date = date(2025, 6, 16)
    box_tolerance: Decimal = Decimal(2)
    outlier_factor: Decimal = Decimal("1.5")
    courier_months: int = 3
    postal_monthly_months: int = 4
    postal_weekly_months: int = 2
    order_months: int = 4
    cost_days: int = 14
    upload_rows: int = 5000
    ignore_later_invoices: bool = False

    def __post_init__(self) -> None:
        # Coerce to Decimal so that comparisons stay exact even if a float is passed.
        for name in ("box_tolerance", "outlier_factor"):
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))
        if self.box_tolerance <= 0:
            raise ValueError("box_tolerance must be above 0")
        if self.outlier_factor < 0:
            raise ValueError("outlier_factor must not be negative")
        if self.upload_rows < 1:
            raise ValueError("upload_rows must be at least 1")

    @property
    def courier_period(self) -> Period:
        return self._invoiced_after(months_before(self.run_date, self.courier_months))

    @property
    def postal_monthly_period(self) -> Period:
        return self._invoiced_after(
            months_before(self.run_date, self.postal_monthly_months)
        )

    @property
    def postal_weekly_period(self) -> Period:
        return self._invoiced_after(
            months_before(self.run_date, self.postal_weekly_months)
        )

    @property
    def cost_period(self) -> Period:
        return self._invoiced_after(self.run_date - timedelta(days=self.cost_days))

    @property
    def order_period(self) -> Period:
        return Period(months_before(self.run_date, self.order_months), self.run_date)

    @property
    def revenue_period(self) -> Period:
        return Period(months_before(self.run_date, self.order_months))

    @property
    def report_months(self) -> list[str]:
        """The run month and the three preceding months as yyyy-MM, oldest first."""
        return [
            f"{months_before(self.run_date, offset):%Y-%m}" for offset in (3, 2, 1, 0)
        ]

    def _invoiced_after(self, cutoff: date) -> Period:
        """Return the invoice lookback period. Unlike the order period, it excludes the cutoff date."""
        return Period(
            cutoff + timedelta(days=1),
            self.run_date if self.ignore_later_invoices else None,
        )


DEFAULTS = Settings()
