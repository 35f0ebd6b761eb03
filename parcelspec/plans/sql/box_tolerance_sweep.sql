WITH named AS (
    SELECT 'raw' AS unit_key, uom_code AS uom, * FROM exact_cleaned_shipments
    UNION ALL SELECT 'normalised', uom_norm, * FROM exact_cleaned_shipments
), types AS (
    SELECT box_tolerance, unit_key, sku, uom, count(*) AS shipments,
        max(count(*)) OVER (PARTITION BY box_tolerance, unit_key, sku, uom) AS most
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS box_tolerance FROM named)
    GROUP BY box_tolerance, unit_key, sku, uom,
        floor(height / box_tolerance), floor(length / box_tolerance), floor(width / box_tolerance)
), units AS (
    SELECT box_tolerance, unit_key, sku, uom, most, count(*) AS types, sum(shipments) AS shipments,
        count(*) FILTER (shipments = most) > 1 AS tied
    FROM types GROUP BY ALL
)
SELECT box_tolerance, unit_key, count(*) AS units, sum(types)::BIGINT AS box_type_count,
    sum(most)::BIGINT AS modal_shipments, sum(most) / sum(shipments) AS modal_share,
    count(*) FILTER (tied) AS tied_units
FROM units
GROUP BY ALL
