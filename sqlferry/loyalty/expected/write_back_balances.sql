SELECT user_id, count(entry_id) AS entry_count,
       coalesce(sum(points) FILTER (settled), 0)::BIGINT AS settled_points,
       coalesce(sum(points) FILTER (settled IS NOT TRUE), 0)::BIGINT AS pending_points,
       coalesce(sum(amount), 0)::DECIMAL(28, 4) AS amount_sum, max(created_at) AS last_entry_at
FROM user_accounts LEFT JOIN points_ledger USING (user_id)
GROUP BY user_id
