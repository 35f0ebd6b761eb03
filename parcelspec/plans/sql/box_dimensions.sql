WITH cut AS (
    SELECT *, coalesce(length(rtrim(dimensions, ' ')) >= 5, false) AS entered,
        @side_text(dimensions, 1) AS h, @side_text(dimensions, 2) AS l, @side_text(dimensions, 3) AS w,
        @date(order_date) AS day
    FROM packed_boxes
)
SELECT tracking_number, day AS order_date, weight,
    if(entered, @number(h), 0) AS height,
    if(entered, @number(l), 0) AS length,
    if(entered, @number(w), 0) AS width,
    order_number
FROM cut
WHERE day IS NOT NULL
