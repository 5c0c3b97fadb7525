SELECT table_name, row_id, reason IS NULL AS loaded, reason
FROM (
    SELECT 'merchants' AS table_name, merchant_id AS row_id, NULL::VARCHAR AS reason FROM merchants
    UNION ALL
    SELECT 'user_accounts', user_id, if(email IS NULL, 'null_email', NULL) FROM user_accounts
    UNION ALL
    SELECT 'points_ledger', entry_id,
           CASE WHEN l.user_id IS NOT NULL AND a.user_id IS NULL THEN 'unknown_user'
                WHEN a.user_id IS NOT NULL AND a.email IS NULL THEN 'rejected_user'
                WHEN l.merchant_id IS NOT NULL AND m.merchant_id IS NULL THEN 'unknown_merchant' END
    FROM points_ledger l
    LEFT JOIN user_accounts a ON a.user_id = l.user_id
    LEFT JOIN merchants m ON m.merchant_id = l.merchant_id
)
