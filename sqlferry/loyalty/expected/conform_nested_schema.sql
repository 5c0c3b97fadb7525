SELECT user_id,
       CASE WHEN a.profile IS NOT NULL THEN
           {'balance': a.profile.balance::DECIMAL(38, 9), 'full_name': a.profile.full_name, 'nickname': NULL::VARCHAR}
       END AS profile,
       email, joined_at,
       CASE WHEN a.profile IS NOT NULL AND a.profile.full_name IS NULL THEN 'profile.full_name'
            WHEN email IS NULL THEN 'email' END AS violation
FROM user_accounts a
