WITH weeks AS (
    SELECT day AS run_day, day - isodow(day)::INT - 6 AS week_start, week_start + 6 AS week_end FROM run_days
)
SELECT *,
    array_to_string(list_transform([week_start, week_end], lambda d: monthname(d) || ' ' || day(d) ||
        CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
             WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END), ' thru ') AS period_text,
    (SELECT coalesce(sum(loaded), 0) FROM weekly_feed_days
     WHERE day BETWEEN week_start AND week_end)::BIGINT AS loaded_rows
FROM weeks
