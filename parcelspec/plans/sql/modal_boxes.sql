SELECT DISTINCT ON (sku, uom_code) sku, uom_code, box_bin, shipments,
    @quotient(pounds, shipments, 2) AS weight,
    @quotient(height, 1, 0) AS height,
    @quotient(length, 1, 0) AS length,
    @quotient(width, 1, 0) AS width
FROM box_type_totals
ORDER BY shipments DESC, girth DESC, box_bin
