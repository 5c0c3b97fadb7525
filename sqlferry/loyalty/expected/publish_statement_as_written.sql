WITH members AS (
    SELECT user_id, date_trunc('month', joined_at)::DATE AS joined_month,
           count(*) OVER (PARTITION BY joined_month) AS cohort_accounts
    FROM user_accounts
)
SELECT joined_month, date_trunc('month', created_at)::DATE AS active_month, cohort_accounts,
       count(DISTINCT user_id) AS active_accounts, count(*) AS entry_count,
       sum(coalesce(points, 0))::BIGINT AS points_sum
FROM points_ledger JOIN members USING (user_id)
GROUP BY ALL
