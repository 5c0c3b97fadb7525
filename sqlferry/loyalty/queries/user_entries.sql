SELECT entry_id, user_id, created_at, points
FROM points_ledger
WHERE user_id IS NOT NULL;
