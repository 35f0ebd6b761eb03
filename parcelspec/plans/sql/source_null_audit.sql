WITH counted (table_name, column_name, counts) AS (
    SELECT 'fedex_invoices', * FROM (UNPIVOT (SELECT @gaps(*) FROM fedex_invoices) ON COLUMNS(*))
    UNION ALL SELECT 'ups_invoices', * FROM (UNPIVOT (SELECT @gaps(*) FROM ups_invoices) ON COLUMNS(*))
    UNION ALL SELECT 'usps_monthly', * FROM (UNPIVOT (SELECT @gaps(*) FROM usps_monthly) ON COLUMNS(*))
    UNION ALL SELECT 'usps_weekly', * FROM (UNPIVOT (SELECT @gaps(*) FROM usps_weekly) ON COLUMNS(*))
    UNION ALL SELECT 'packed_boxes', * FROM (UNPIVOT (SELECT @gaps(*) FROM packed_boxes) ON COLUMNS(*))
    UNION ALL SELECT 'shipping_lines', * FROM (UNPIVOT (SELECT @gaps(*) FROM shipping_lines) ON COLUMNS(*))
    UNION ALL SELECT 'sku_specs', * FROM (UNPIVOT (SELECT @gaps(*) FROM sku_specs) ON COLUMNS(*))
    UNION ALL SELECT 'order_revenue', * FROM (UNPIVOT (SELECT @gaps(*) FROM order_revenue) ON COLUMNS(*))
)
SELECT table_name, column_name, unnest(counts) FROM counted
