WITH sourced AS (
    SELECT *,
        CASE WHEN NOT @blank(package_dimensions) THEN 1
             WHEN length(rtrim(keyed_dimensions, ' ')) >= 5 THEN 2 ELSE 3 END AS dims_source,
        if(dims_source = 1, package_dimensions, keyed_dimensions) AS size,
        @side_text(size, 1) AS height_text, @side_text(size, 2) AS length_text, @side_text(size, 3) AS width_text
    FROM ups_invoices
    WHERE invoice_date > @months_back(3) AND NOT @blank(tracking_number)
), pairs AS (
    SELECT transaction_date AS tran_date, invoice_date AS inv_date, tracking_number,
        coalesce(nullif(entered_weight, 0), nullif(billed_weight, 0), box.weight) AS weight,
        if(dims_source = 3, box.height, @number(height_text)) AS height,
        if(dims_source = 3, box.length, @number(length_text)) AS length,
        if(dims_source = 3, box.width, @number(width_text)) AS width,
        order_number, dims_source
    FROM sourced LEFT JOIN box_dimensions AS box USING (tracking_number)
)
SELECT DISTINCT ON (tracking_number) *
FROM pairs
ORDER BY dims_source, inv_date DESC, tran_date DESC,
    weight DESC, height DESC, length DESC, width DESC, order_number DESC
