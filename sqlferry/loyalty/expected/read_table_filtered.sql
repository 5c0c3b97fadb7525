SELECT entry_id, user_id, points, amount, created_at
FROM points_ledger
WHERE entry_type = 'earn' AND settled
  AND created_at >= TIMESTAMP '2024-04-01' AND created_at < TIMESTAMP '2024-10-01'
