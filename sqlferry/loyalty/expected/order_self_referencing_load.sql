WITH RECURSIVE ending AS (
    SELECT user_id, if(referred_by IS NULL, 'ready', 'orphan') AS status,
           if(referred_by IS NULL, 0, NULL) AS wave, if(referred_by IS NULL, user_id, NULL) AS root_id
    FROM user_accounts
    WHERE referred_by IS NULL OR referred_by NOT IN (SELECT user_id FROM user_accounts)
    UNION ALL
    SELECT a.user_id, e.status, e.wave + 1, e.root_id FROM user_accounts a JOIN ending e ON a.referred_by = e.user_id
)
SELECT user_id, coalesce(status, 'cycle') AS status, wave, root_id FROM user_accounts LEFT JOIN ending USING (user_id)
