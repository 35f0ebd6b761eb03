WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku, uom_code ORDER BY run_date)
        - row_number() OVER (PARTITION BY sku, uom_code, weight, height, length, width ORDER BY run_date) AS stretch
    FROM predictions_per_run
), versions AS (
    SELECT sku, uom_code, weight, height, length, width, stretch, min(run_date) AS valid_from, count(*) AS runs
    FROM runs GROUP BY ALL
)
SELECT sku, uom_code, (row_number() OVER by_date)::INT AS version_no, valid_from,
    lead(valid_from) OVER by_date AS valid_to, runs::INT AS runs, weight, height, length, width
FROM versions
WINDOW by_date AS (PARTITION BY sku, uom_code ORDER BY valid_from)
