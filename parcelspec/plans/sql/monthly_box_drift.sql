WITH types AS (
    SELECT sku, uom_code, strftime(tran_date, '%Y-%m') AS year_month,
        concat_ws('_', floor(height / 2)::INT, floor(length / 2)::INT, floor(width / 2)::INT) AS box_bin,
        count(*) AS members, max(height) + 2 * max(length) + 2 * max(width) AS girth
    FROM measured_records WHERE tran_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT sku, uom_code, year_month, sum(members)::BIGINT AS shipments,
        first(box_bin ORDER BY members DESC, girth DESC, box_bin) AS box_bin, max(members) AS modal_shipments
    FROM types GROUP BY ALL
)
SELECT *, lag(box_bin) OVER (PARTITION BY sku, uom_code ORDER BY year_month) AS previous_bin,
    coalesce(previous_bin <> box_bin, false) AS changed
FROM months
