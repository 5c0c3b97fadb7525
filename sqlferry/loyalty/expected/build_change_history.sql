WITH history AS (
    SELECT entry_id, NULL::BIGINT AS change_id, user_id, points, amount, settled,
           coalesce(updated_at, created_at) AS valid_from, false AS is_delete
    FROM points_ledger
    UNION
    SELECT entry_id, change_id, user_id, points, amount, settled, changed_at, change_type = 'delete'
    FROM ledger_changes
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY entry_id ORDER BY change_id NULLS FIRST) AS valid_to FROM history
)
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY change_id NULLS FIRST) AS version_no, change_id,
       user_id, points, amount, settled, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_delete
