SELECT a.user_id, a.email, a.tier, a.joined_at
FROM user_accounts a
LEFT JOIN (SELECT DISTINCT user_id FROM points_ledger WHERE entry_type = 'redeem') r ON r.user_id = a.user_id
WHERE r.user_id IS NULL;
