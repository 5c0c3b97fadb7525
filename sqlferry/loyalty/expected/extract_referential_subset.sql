WITH RECURSIVE walks AS (
    SELECT user_id, referred_by, [user_id] AS visited FROM user_accounts WHERE tier = 'platinum'
    UNION ALL
    SELECT a.user_id, a.referred_by, list_append(w.visited, a.user_id)
    FROM walks w JOIN user_accounts a ON a.user_id = w.referred_by
    WHERE NOT list_contains(w.visited, a.user_id)
),
chosen AS (SELECT user_id, (min(len(visited)) - 1)::INT AS distance FROM walks GROUP BY user_id),
entries AS (SELECT * FROM points_ledger SEMI JOIN chosen USING (user_id))
SELECT 'user_accounts' AS table_name, user_id AS row_id, distance FROM chosen
UNION ALL SELECT 'points_ledger', entry_id, NULL FROM entries
UNION ALL SELECT 'merchants', merchant_id, NULL FROM merchants SEMI JOIN entries USING (merchant_id)
