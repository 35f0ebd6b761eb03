SELECT DISTINCT tran_date, inv_date, tracking_number,
    coalesce(billed.weight, box.weight) AS weight,
    coalesce(billed.height, box.height) AS height,
    coalesce(billed.length, box.length) AS length,
    coalesce(billed.width, box.width) AS width,
    order_number
FROM usps_statements AS billed LEFT JOIN box_dimensions AS box USING (tracking_number)
