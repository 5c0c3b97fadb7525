SELECT entry_id, earlier // 1000 AS page_no, (earlier % 1000)::INT AS row_in_page, user_id, points, created_at
FROM (SELECT *, rank() OVER (ORDER BY entry_id) - 1 AS earlier FROM points_ledger)
