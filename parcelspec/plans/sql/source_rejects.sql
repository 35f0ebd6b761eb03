WITH cells (table_name, expected, column_name, text) AS (
    SELECT 'packed_boxes', 'date', name, text
        FROM packed_boxes UNPIVOT (text FOR name IN (order_date))
    UNION ALL SELECT 'packed_boxes', 'size', name, text
        FROM packed_boxes UNPIVOT (text FOR name IN (dimensions))
    UNION ALL SELECT 'usps_monthly', 'date', name, text
        FROM usps_monthly UNPIVOT (text FOR name IN (postmark_date, transaction_date))
    UNION ALL SELECT 'usps_weekly', 'date', name, text
        FROM usps_weekly UNPIVOT (text FOR name IN (postmark_date, transaction_date))
    UNION ALL SELECT 'fedex_invoices', 'number', name, text
        FROM fedex_invoices UNPIVOT (text FOR name IN (dim_height, dim_length, dim_width))
    UNION ALL SELECT 'shipping_lines', 'number', name, text
        FROM shipping_lines UNPIVOT (text FOR name IN (estimated_cost))
    UNION ALL SELECT 'ups_invoices', 'size', name, text
        FROM ups_invoices UNPIVOT (text FOR name IN (package_dimensions, keyed_dimensions))
    UNION ALL SELECT 'sku_specs', 'number', name, text
        FROM sku_specs UNPIVOT (text FOR name IN (COLUMNS('^(supplier|published)_')))
), cut AS (
    SELECT *, @side_text(text, 1) AS h, @side_text(text, 2) AS l, @side_text(text, 3) AS w FROM cells
)
SELECT table_name, column_name, text AS bad_text, expected, count(*) AS cell_count
FROM cut
WHERE NOT @blank(text) AND CASE expected
    WHEN 'date' THEN @date(text) IS NULL
    WHEN 'number' THEN @number(text) IS NULL
    ELSE @number(h) + @number(l) + @number(w) IS NULL END
GROUP BY ALL
