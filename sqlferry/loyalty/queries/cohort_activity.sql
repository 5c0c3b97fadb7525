WITH members AS (
    SELECT user_id, trunc(CAST(joined_at AS DATE), 'MONTH') AS joined_month FROM user_accounts
),
cohorts AS (
    SELECT joined_month, count(*) AS cohort_accounts FROM members GROUP BY joined_month
),
-- Entries are totalled before the join, so a busy account costs no more there than a quiet one.
activity AS (
    SELECT user_id, trunc(CAST(created_at AS DATE), 'MONTH') AS active_month,
           count(*) AS entries, sum(coalesce(points, 0)) AS points
    FROM points_ledger
    GROUP BY 1, 2
),
pairs AS (
    SELECT joined_month, active_month, count(*) AS active_accounts, sum(entries) AS entry_count,
           sum(points) AS points_sum
    FROM activity JOIN members USING (user_id)
    GROUP BY joined_month, active_month
)
SELECT joined_month, active_month, cohort_accounts, active_accounts, entry_count, points_sum
FROM pairs JOIN cohorts USING (joined_month)
ORDER BY joined_month, active_month;
