SELECT 'user_accounts' AS table_name, 'referred_by' AS column_name, 'user_accounts' AS parent_table,
       count(*) AS row_count, count(*) - count(a.referred_by) AS null_rows,
       count(a.referred_by) FILTER (p.user_id IS NULL) AS orphan_rows,
       count(DISTINCT a.referred_by) FILTER (p.user_id IS NULL) AS orphan_keys
FROM user_accounts a LEFT JOIN user_accounts p ON p.user_id = a.referred_by
UNION ALL
SELECT 'points_ledger', 'user_id', 'user_accounts', count(*), count(*) - count(l.user_id),
       count(l.user_id) FILTER (p.user_id IS NULL), count(DISTINCT l.user_id) FILTER (p.user_id IS NULL)
FROM points_ledger l LEFT JOIN user_accounts p ON p.user_id = l.user_id
UNION ALL
SELECT 'points_ledger', 'merchant_id', 'merchants', count(*), count(*) - count(l.merchant_id),
       count(l.merchant_id) FILTER (p.merchant_id IS NULL), count(DISTINCT l.merchant_id) FILTER (p.merchant_id IS NULL)
FROM points_ledger l LEFT JOIN merchants p ON p.merchant_id = l.merchant_id
