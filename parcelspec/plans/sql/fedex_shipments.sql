WITH pairs AS (
    SELECT invoice_date, tracking_prefix || tracking_id AS parcel, actual_weight, order_number,
        if(@blank(dim_height), box.height, @number(dim_height)) AS height,
        if(@blank(dim_length), box.length, @number(dim_length)) AS length,
        if(@blank(dim_width), box.width, @number(dim_width)) AS width
    FROM fedex_invoices
    LEFT JOIN box_dimensions AS box ON box.tracking_number = tracking_prefix || tracking_id
    WHERE invoice_date > @months_back(3)
)
SELECT invoice_date AS tran_date, invoice_date AS inv_date, parcel AS tracking_number,
    max(actual_weight) AS weight, height, length, width, max(order_number) AS order_number
FROM pairs
WHERE NOT @blank(parcel)
GROUP BY ALL
