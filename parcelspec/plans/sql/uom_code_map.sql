SELECT uom_code, @uom(uom_code) AS uom_norm, count(*) AS line_count
FROM shipping_lines
WHERE uom_code IS NOT NULL
GROUP BY uom_code
