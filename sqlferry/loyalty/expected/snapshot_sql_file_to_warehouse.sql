SELECT user_id, email, tier, joined_at
FROM user_accounts a
WHERE NOT EXISTS (SELECT 1 FROM points_ledger l WHERE l.user_id = a.user_id AND l.entry_type = 'redeem')
