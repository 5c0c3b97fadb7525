SELECT user_id, email, folded_email, count(*) OVER same AS group_size,
       count(DISTINCT email) OVER same AS spellings, min(user_id) OVER same AS first_user_id
FROM (SELECT *, lower(rtrim(email, ' ')) AS folded_email FROM user_accounts WHERE email IS NOT NULL)
WINDOW same AS (PARTITION BY folded_email)
QUALIFY group_size > 1
