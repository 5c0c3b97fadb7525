WITH counts AS (SELECT merchant_id, created_at::DATE AS created_on, count(*) AS n FROM points_ledger GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(created_on), max(created_on), INTERVAL 1 DAY))::DATE AS created_on,
           max(created_on) AS last_day
    FROM counts
),
grid AS (
    SELECT merchant_id, created_on, created_on - last_day AS day_no, coalesce(n, 0) AS actual_rows
    FROM (SELECT DISTINCT merchant_id FROM counts WHERE merchant_id IS NOT NULL)
    JOIN calendar ON true
    LEFT JOIN counts USING (merchant_id, created_on)
),
lines AS (
    SELECT merchant_id, dayofweek(created_on) AS weekday,
           regr_slope(actual_rows, day_no) AS slope, regr_intercept(actual_rows, day_no) AS intercept
    FROM grid
    WHERE day_no <= -28
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT g.merchant_id, created_on, actual_rows, greatest(intercept + slope * day_no, 0.01) AS expected_rows,
       abs(actual_rows - expected_rows) > 2.5 + 4 * sqrt(expected_rows) AS unusual
FROM grid g JOIN lines l ON l.merchant_id = g.merchant_id AND l.weekday = dayofweek(created_on)
WHERE day_no > -28
