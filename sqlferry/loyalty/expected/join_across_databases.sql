SELECT entry_id, l.user_id, l.merchant_id, points, amount, created_at, tier, profile.city AS city,
       merchant_name, sector, a.user_id IS NOT NULL AS user_found, m.merchant_id IS NOT NULL AS merchant_found
FROM points_ledger l
LEFT JOIN user_accounts a ON a.user_id = l.user_id
LEFT JOIN merchants m ON m.merchant_id = l.merchant_id
