SELECT user_id, profile, tags FROM user_accounts WHERE coalesce(isfinite(profile.score), true)
