SELECT sku, uom_code, box_bin, count(*) AS shipments, sum(weight) AS pounds,
    max(height) AS height, max(length) AS length, max(width) AS width,
    max(height) + 2 * max(length) + 2 * max(width) AS girth
FROM (
    SELECT *, concat_ws('_', floor(height / 2)::INT, floor(length / 2)::INT, floor(width / 2)::INT) AS box_bin
    FROM exact_cleaned_shipments
)
GROUP BY sku, uom_code, box_bin
