SELECT sector, date_trunc('month', created_at)::DATE AS month_start, count(*) AS entry_count,
       count(DISTINCT user_id) AS user_count, sum(points)::BIGINT AS points_sum,
       sum(amount)::DECIMAL(28, 4) AS amount_sum
FROM points_ledger LEFT JOIN merchants USING (merchant_id)
GROUP BY ALL
