SELECT * FROM points_ledger
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM ledger_replica WHERE NOT EXISTS (SELECT 1 FROM points_ledger)
