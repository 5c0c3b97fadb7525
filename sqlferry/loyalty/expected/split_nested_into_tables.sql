SELECT user_id, coalesce(tag_no, 0)::INT AS tag_no, tag,
       profile.full_name AS full_name, profile.city AS city, profile.balance AS balance
FROM user_accounts
LEFT JOIN (
    SELECT user_id, generate_subscripts(tags, 1) AS tag_no, unnest(tags) AS tag FROM user_accounts
) USING (user_id)
