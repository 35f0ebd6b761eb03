"""Generate source tables that are far messier than real data. All values, valid or malformed, are synthetic.

Values are sampled from small pools to force key collisions, ties, boundary values and rounding midpoints.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from random import Random

SKUS = ["HW-1000000"] * 8 + [
    "hw-1000000",
    "HW-1000000 ",
    "HW-2",
    "HW-2",
    " HW-2",
    "BAÑ-3",
    "bañ-3",
    "BAN-3",
]
SKUS += [
    '3/4" pipe, red',
    "back\\slash",
    "two\nlines",
    "carriage\r\nreturn",
    "#7",
    "",
    "Ω",
    "𝒳",
    "ｚ",
]
UNITS = ["EA"] * 8 + [
    "ea",
    " each",
    "EA ",
    "ACE-10",
    "CASE OF 12",
    "cs/12",
    "CS_12",
    "pa_6\t",
    "PACK 6",
    "",
]
WEIGHTS = ["1.02", "1.03"] * 4 + [
    "0.05",
    "0.25",
    "0.99",
    "1",
    "1.3",
    "1.31",
    "2.5",
    "4",
    "4.01",
    "90",
    "0",
    "-1.25",
]
DIMENSIONS = ["10", "9.5", "10.5", "12.5"] * 3 + [
    "2",
    "4",
    "7.99",
    "8",
    "11.99",
    "13.5",
    "20",
    "77",
    "0",
    "-3",
]
AMOUNTS = ["0", "8", "8", "8.04", "9", "8.2", "16", "-8", "0.01", "3", "200", "7.99"]

# Extreme values that still fit the columns' decimal precision.
WEIGHTS += ["9999999.99", "-9999999.99"]
DIMENSIONS += ["9999999.99"]
AMOUNTS += ["9999999999.99"]

MALFORMED_NUMBERS = [
    "N/A",
    "1,5",
    "$7.20",
    "1e3",
    "+4",
    "4.",
    ".5",
    "12345678",
    "5\n",
    "\t5",
    "٣",
    "",
    "  ",
]
MALFORMED_SIZES = [
    "ENV",
    "9x6",
    "9x6     ",
    "custom",
    "10x8x4x2",
    "11xx4",
    "9x?x3",
    "12×9×4",
    " 1x2",
    "",
    "   ",
    "x x x",
]
MALFORMED_DATES = [
    "2025-02-30",
    "45790",
    "13/1/2025",
    "2025-6-1",
    "2025-06-01T10:00",
    "pending",
    "",
    " ",
]

# Lookback window boundaries and adjacent dates, a few dates in between, and sentinel dates.
DATES = [
    "2025-02-02",
    "2025-02-15",
    "2025-02-16",
    "2025-02-17",
    "2025-03-09",
    "2025-03-16",
    "2025-03-17",
]
DATES += [
    "2025-04-16",
    "2025-04-17",
    "2025-05-20",
    "2025-06-17",
    "2025-07-01",
    "1900-01-01",
    "9999-12-31",
]
DATES += ["2025-05-01", "2025-06-02", "2025-06-03", "2025-06-09", "2025-06-16"] * 3
RUN_DATE = "2025-06-16"
RUN_DATES = [
    str(date(2024, 6, 10)),
    "2024-12-30",
    *(str(date(2025, 6, 16) - timedelta(weeks=n)) for n in range(16)),
]


def make_messy_tables(seed: int, num_parcels: int = 300) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def pick(values: list, null_rate: float = 0.08) -> object:
        return None if rng.random() < null_rate else rng.choice(values)

    def make_rows_with_duplicates(
        count: int, make_row: Callable[[], tuple]
    ) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def make_tracking_number() -> str | None:
        return (
            pick(["PICKUP", "", " ", "T1 ", "t1"])
            if rng.random() < 0.06
            else f"T{rng.randrange(num_parcels)}"
        )

    def make_numeric_str(values: list[str]) -> str | None:
        return (
            pick(MALFORMED_NUMBERS)
            if rng.random() < 0.2
            else pick([*values, " 2.005 ", "-0.125"])
        )

    def make_size_str() -> str | None:
        return (
            pick(MALFORMED_SIZES, 0.3)
            if rng.random() < 0.5
            else rng.choice("xX").join(rng.choices(DIMENSIONS, k=3))
        )

    def make_date_str() -> str | None:
        day = date.fromisoformat(rng.choice(DATES))
        formatted_dates = [
            f"{day}",
            f" {day} 25:61 ",
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y} 9:05",
        ]
        return (
            pick(MALFORMED_DATES) if rng.random() < 0.1 else rng.choice(formatted_dates)
        )

    def make_measures(null_rate: float = 0.12) -> tuple:
        return (
            pick(WEIGHTS, null_rate),
            pick(DIMENSIONS, null_rate),
            pick(DIMENSIONS, null_rate),
            pick(DIMENSIONS, null_rate),
        )

    def make_order_line_row() -> tuple:
        order_number = rng.randrange(2 * num_parcels)
        sku = pick(SKUS, 0.5) if rng.random() < 0.15 else SKUS[order_number % len(SKUS)]
        quantity = pick([1, 1, 1, 1, 6, 12, 0, -1], 0.03)
        ordered_quantity = pick([1, 2, 0]) if rng.random() < 0.15 else quantity
        ids = (
            pick([f"O{order_number}"] * 30 + ["", " "], 0.02),
            pick(DATES),
            pick(["F1", "F2", ""]),
            make_tracking_number(),
        )
        return (
            *ids,
            sku,
            pick(UNITS, 0.03),
            quantity,
            ordered_quantity,
            make_numeric_str(AMOUNTS),
        )

    def make_packed_box_row() -> tuple:
        return (
            make_tracking_number(),
            make_date_str(),
            pick(WEIGHTS),
            make_size_str(),
            pick(["O1", "O2", "O3"]),
        )

    def make_fedex_row() -> tuple:
        tracking_number = make_tracking_number()
        prefix_len = rng.randrange(2)
        parts = (
            (tracking_number[prefix_len:], pick([tracking_number[:prefix_len]], 0.03))
            if tracking_number is not None
            else (None, "T")
        )
        return (
            *parts,
            pick(DATES),
            pick(WEIGHTS),
            make_numeric_str(DIMENSIONS),
            make_numeric_str(DIMENSIONS),
            make_numeric_str(DIMENSIONS),
            pick(AMOUNTS),
        )

    def make_ups_row() -> tuple:
        weights = (pick([*WEIGHTS, *"0" * 20], 0.2) for _ in range(2))
        return (
            make_tracking_number(),
            pick(DATES[-5:]),
            pick(DATES),
            *weights,
            pick([make_size_str(), "", " "]),
            make_size_str(),
            pick(AMOUNTS),
        )

    def make_usps_row() -> tuple:
        tracking_number = make_tracking_number()
        return (
            tracking_number
            and pick([tracking_number, f"'{tracking_number}", f"'{tracking_number}'"]),
            make_date_str(),
            make_date_str(),
            *make_measures(0.25),
            pick(AMOUNTS),
        )

    def make_sku_spec_row() -> tuple:
        measures = (
            make_numeric_str(values)
            for values in (WEIGHTS, DIMENSIONS, DIMENSIONS, DIMENSIONS) * 2
        )
        base_flag = pick(["True", "True", "TRUE", "False", "false", "Y", "0", " true"])
        return (
            pick(SKUS),
            pick(UNITS),
            make_numeric_str(["1", "12"]),
            base_flag,
            *measures,
        )

    def make_revenue_row() -> tuple:
        timestamp = pick(
            [f"{day} {time}" for day in DATES for time in ("00:00", "23:59")]
        )
        return (
            make_tracking_number(),
            pick(SKUS),
            timestamp,
            pick(["Shipped", "Refund", ""]),
            pick(AMOUNTS),
            pick(AMOUNTS),
        )

    def make_archive_row() -> tuple:
        tracking_number = (
            pick(["A1", "A2", "A3", "A4", ""])
            if rng.random() < 0.5
            else make_tracking_number()
        )
        return (
            tracking_number,
            pick(DATES),
            pick(DATES),
            pick(SKUS),
            pick(UNITS),
            pick([1, 6]),
            *make_measures(),
        )

    def make_cost_log_row() -> tuple:
        line_fields = (
            rng.choice(DATES),
            pick(["F1", ""]),
            pick(SKUS[4:12]),
            pick(UNITS[4:9]),
            1,
        )
        return (
            f"T{rng.randrange(12)}",
            rng.choice(RUN_DATES[:5]),
            *line_fields,
            pick(AMOUNTS),
            pick(AMOUNTS),
        )

    def make_prediction_log_row() -> tuple:
        predicted = rng.choice(
            [("1.02", "10", "9.5", "8"), ("1.02", "10", "9.5", "8"), make_measures(0)]
        )
        return (
            rng.choice(SKUS),
            rng.choice(UNITS),
            rng.choice(RUN_DATES),
            1,
            *predicted,
            *make_measures(),
        )

    monthly_rows = make_rows_with_duplicates(num_parcels // 2, make_usps_row)
    return {
        "shipping_lines": make_rows_with_duplicates(
            4 * num_parcels, make_order_line_row
        ),
        "packed_boxes": make_rows_with_duplicates(2 * num_parcels, make_packed_box_row),
        "fedex_invoices": make_rows_with_duplicates(num_parcels // 2, make_fedex_row),
        "ups_invoices": make_rows_with_duplicates(num_parcels, make_ups_row),
        "usps_monthly": monthly_rows,
        "usps_weekly": make_rows_with_duplicates(num_parcels // 3, make_usps_row)
        + monthly_rows[:30]
        + [(*row[:-1], "5") for row in monthly_rows[30:40]],
        "sku_specs": make_rows_with_duplicates(90, make_sku_spec_row),
        "order_revenue": make_rows_with_duplicates(12 * num_parcels, make_revenue_row),
        "shipment_archive": make_rows_with_duplicates(
            5 * num_parcels, make_archive_row
        ),
        "cost_log": make_rows_with_duplicates(3 * num_parcels, make_cost_log_row),
        "prediction_log": make_rows_with_duplicates(
            num_parcels, make_prediction_log_row
        ),
    }


def exclude_run_date_logs(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables without the log rows for `RUN_DATE`, so that a run has new rows to append."""
    run_date_indexes = {"cost_log": 1, "prediction_log": 2}
    return tables | {
        log: [row for row in tables[log] if row[index] != RUN_DATE]
        for log, index in run_date_indexes.items()
    }
