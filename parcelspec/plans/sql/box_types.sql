SELECT sku, uom_code, box_bin, shipments, pounds / shipments AS weight,
    height::DOUBLE AS height, length::DOUBLE AS length, width::DOUBLE AS width, girth::DOUBLE AS girth
FROM box_type_totals
