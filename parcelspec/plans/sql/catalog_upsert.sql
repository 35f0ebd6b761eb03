WITH stored AS (
    SELECT DISTINCT ON (sku, uom_code) sku, uom_code,
        published_weight AS weight,
        published_height AS height,
        published_length AS length,
        published_width AS width
    FROM typed_specs WHERE sku IS NOT NULL AND uom_code IS NOT NULL
    ORDER BY weight DESC, height DESC, length DESC, width DESC
)
SELECT sku, uom_code,
    coalesce(fresh.weight, stored.weight) AS weight,
    coalesce(fresh.height, stored.height) AS height,
    coalesce(fresh.length, stored.length) AS length,
    coalesce(fresh.width, stored.width) AS width,
    CASE WHEN stored.sku IS NULL THEN 'inserted' WHEN fresh.sku IS NULL THEN 'untouched'
         WHEN fresh.weight = stored.weight AND fresh.height = stored.height
          AND fresh.length = stored.length AND fresh.width = stored.width THEN 'confirmed'
         ELSE 'updated' END AS outcome
FROM stored FULL JOIN base_unit_predictions AS fresh USING (sku, uom_code)
