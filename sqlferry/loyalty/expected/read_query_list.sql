SELECT entry_id, user_id, points, note, NULL::TIMESTAMP AS loaded_at, NULL::VARCHAR AS change_type FROM points_ledger
UNION ALL
SELECT entry_id, user_id, points, NULL, loaded_at, NULL FROM ledger_replica
UNION ALL
SELECT entry_id, user_id, points, NULL, NULL, change_type FROM ledger_changes
