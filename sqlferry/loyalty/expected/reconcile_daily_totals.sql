SELECT created_at::DATE AS created_on,
       count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS replica_rows,
       count(DISTINCT entry_id) FILTER (NOT is_source) AS replica_keys,
       coalesce(sum(points) FILTER (is_source), 0)::BIGINT AS source_points,
       coalesce(sum(points) FILTER (NOT is_source), 0)::BIGINT AS replica_points,
       coalesce(sum(amount) FILTER (is_source), 0)::DECIMAL(28, 4) AS source_amount,
       coalesce(sum(amount) FILTER (NOT is_source), 0)::DECIMAL(28, 4) AS replica_amount,
       source_rows = replica_rows AND source_rows = replica_keys
           AND source_points = replica_points AND source_amount = replica_amount AS agrees
FROM (
    SELECT true AS is_source, entry_id, points, amount, created_at FROM points_ledger
    UNION ALL
    SELECT false, entry_id, points, amount, created_at FROM ledger_replica
)
GROUP BY created_on
