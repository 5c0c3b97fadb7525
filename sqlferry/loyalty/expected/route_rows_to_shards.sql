SELECT entry_id, coalesce(home_shard, 'unrouted') AS target, merchant_id, user_id, points, created_at
FROM points_ledger LEFT JOIN merchants USING (merchant_id)
