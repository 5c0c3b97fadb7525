WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(rate = 0, 0, rate) AS rate) FROM points_ledger)),
frequencies AS (
    SELECT column_name, count(*) AS n
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY column_name, cell
),
measured AS (
    SELECT column_name, (SELECT count(*) FROM points_ledger) AS row_count, coalesce(sum(n), 0)::BIGINT AS filled,
           count(n) AS distinct_count, coalesce(max(n), 0) AS top_count
    FROM (DESCRIBE points_ledger) LEFT JOIN frequencies USING (column_name)
    GROUP BY column_name
)
SELECT column_name, row_count, row_count - filled AS null_count, distinct_count, top_count,
       distinct_count = row_count AS is_key
FROM measured
