SELECT * FROM user_accounts
