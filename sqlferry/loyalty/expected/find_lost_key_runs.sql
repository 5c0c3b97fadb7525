WITH numbered AS (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS position FROM points_ledger),
lost AS (
    SELECT entry_id, position - row_number() OVER (ORDER BY entry_id) AS run
    FROM numbered ANTI JOIN ledger_replica USING (entry_id)
)
SELECT min(entry_id) AS first_id, max(entry_id) AS last_id, count(*) AS lost_rows FROM lost GROUP BY run
