SELECT *, coalesce(updated_at, created_at) AS change_time
FROM points_ledger
WHERE coalesce(change_time > (SELECT max(coalesce(updated_at, created_at)) FROM ledger_replica), true)
