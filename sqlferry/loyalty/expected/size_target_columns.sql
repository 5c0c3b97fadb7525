WITH cells(table_name, column_name, cell) AS (
    SELECT 'points_ledger', unnest(['entry_type', 'receipt_no', 'note']), unnest([entry_type, receipt_no, note])
    FROM points_ledger FULL JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'user_accounts', unnest(['email', 'tier']), unnest([email, tier])
    FROM user_accounts FULL JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'point_messages', unnest(['topic', 'payload']), unnest([topic, payload])
    FROM point_messages FULL JOIN (SELECT 1) ON true
)
SELECT table_name, column_name, count(cell) AS filled_rows, coalesce(max(length(cell)), 0) AS max_chars,
       coalesce(max(strlen(cell)), 0) AS max_bytes, coalesce(sum(strlen(cell)), 0)::BIGINT AS total_bytes,
       count(*) FILTER (regexp_matches(cell, '[^\x00-\x7F]')) AS non_ascii_rows,
       count(*) FILTER (regexp_matches(cell, '[^\x00-\x{FFFF}]')) AS four_byte_rows
FROM cells
GROUP BY ALL
