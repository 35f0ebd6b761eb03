"""Lookback periods and parameter validation."""

from datetime import date
from decimal import Decimal

import pytest

from parcelspec.settings import Period, Settings, months_before


def test_months_before_clamps_to_month_end():
    assert months_before(date(2025, 5, 31), 3) == date(2025, 2, 28)
    assert months_before(date(2024, 6, 30), 4) == date(2024, 2, 29)
    assert months_before(date(2025, 1, 15), 4) == date(2024, 9, 15)


def test_cutoff_date_is_inclusive_for_orders_and_exclusive_for_invoices():
    settings = Settings(run_date=date(2025, 6, 16))
    assert settings.order_period == Period(date(2025, 2, 16), date(2025, 6, 16))
    assert settings.revenue_period == Period(date(2025, 2, 16))
    assert settings.postal_monthly_period == Period(date(2025, 2, 17))
    assert settings.cost_period == Period(date(2025, 6, 3))


def test_ignore_later_invoices_ends_period_at_run_date():
    settings = Settings(run_date=date(2025, 6, 2), ignore_later_invoices=True)
    assert settings.courier_period == Period(date(2025, 3, 3), date(2025, 6, 2))


def test_report_months_span_year_boundary():
    assert Settings(run_date=date(2025, 2, 3)).report_months == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]


def test_floats_convert_to_decimals_without_representation_error():
    assert Settings(box_tolerance=0.1).box_tolerance == Decimal("0.1")


@pytest.mark.parametrize(
    "wrong", [{"box_tolerance": 0}, {"outlier_factor": -1}, {"upload_rows": 0}]
)
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
