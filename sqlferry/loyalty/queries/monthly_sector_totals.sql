SELECT m.sector,
       trunc(CAST(l.created_at AS DATE), 'MONTH') AS month_start,
       count(*) AS entry_count,
       count(DISTINCT l.user_id) AS user_count,
       sum(l.points) AS points_sum,
       sum(l.amount) AS amount_sum
FROM points_ledger l
LEFT JOIN merchants m ON m.merchant_id = l.merchant_id
GROUP BY 1, 2;
