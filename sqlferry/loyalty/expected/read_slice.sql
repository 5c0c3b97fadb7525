SELECT *
FROM points_ledger
QUALIFY row_number() OVER (ORDER BY entry_id) - count(*) OVER () // 2 BETWEEN 1 AND 1000
