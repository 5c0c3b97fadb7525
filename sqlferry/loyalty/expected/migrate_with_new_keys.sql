WITH accounts AS (
    SELECT user_id AS old_id, row_number() OVER (ORDER BY joined_at, user_id) AS new_id, referred_by AS old_reference
    FROM user_accounts
), numbered AS (
    SELECT 'user_accounts' AS table_name, * FROM accounts
    UNION ALL
    SELECT 'points_ledger', entry_id, row_number() OVER (ORDER BY created_at, entry_id), user_id FROM points_ledger
)
SELECT n.table_name, n.old_id, n.new_id, a.new_id AS new_reference,
       n.old_reference IS NOT NULL AND a.new_id IS NULL AS dangling
FROM numbered n
LEFT JOIN accounts a ON a.old_id = n.old_reference
