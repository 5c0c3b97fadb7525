SELECT entry_id, user_id, created_at, points, row_number() OVER history AS entry_no,
       (sum(coalesce(points, 0)) OVER history)::BIGINT AS balance
FROM points_ledger
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY created_at, entry_id)
