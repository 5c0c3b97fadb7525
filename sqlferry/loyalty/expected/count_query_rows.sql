SELECT query_name, row_count, (row_count + 999) // 1000 AS split_count
FROM (
    SELECT 'ledger' AS query_name, count(*) AS row_count FROM points_ledger
    UNION ALL SELECT 'replica', count(*) FROM ledger_replica
    UNION ALL SELECT 'unsettled', count(*) FROM points_ledger WHERE settled = false
    UNION ALL SELECT 'receipts', count(*) FROM (SELECT DISTINCT receipt_no FROM points_ledger)
    UNION ALL SELECT 'keyless', count(*) FROM points_ledger WHERE entry_id IS NULL
)
