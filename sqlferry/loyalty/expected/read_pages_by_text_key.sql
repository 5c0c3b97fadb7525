SELECT (rank() OVER (ORDER BY receipt_no NULLS FIRST) - 1) // 1000 AS page_no, receipt_no, entry_id, points, loaded_at
FROM ledger_replica
