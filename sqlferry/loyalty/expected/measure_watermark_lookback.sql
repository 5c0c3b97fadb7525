WITH arrivals AS (
    SELECT created_at,
           max(created_at) OVER (ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM points_ledger
)
SELECT 3600 * hours::BIGINT AS lookback_seconds,
       (SELECT count(*) FROM arrivals WHERE created_at <= watermark - to_hours(hours)) AS rows_at_risk,
       (SELECT count(*) FROM arrivals) AS row_count
FROM unnest([0, 1, 6, 24, 72, 168, 720]) lookbacks(hours)
