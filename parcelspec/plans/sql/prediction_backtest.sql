WITH scored AS (
    SELECT tran_date, guess.weight - parcel.weight AS error,
        list_sort([guess.height, guess.length, guess.width]) AS sides,
        abs(sides[3] - parcel.height) <= 2 AND abs(sides[2] - parcel.length) <= 2
            AND abs(sides[1] - parcel.width) <= 2 AS hit
    FROM measured_records AS parcel
    ASOF LEFT JOIN predictions_per_run AS guess
        ON guess.sku = parcel.sku AND guess.uom_code = parcel.uom_code AND tran_date > run_date
    WHERE tran_date IS NOT NULL
)
SELECT date_trunc('week', tran_date)::DATE AS week_start, count(*) AS shipments, count(error) AS predicted,
    avg(abs(error)) AS weight_mae, avg(error) AS weight_bias, count(*) FILTER (hit) AS box_hits
FROM scored
GROUP BY ALL
