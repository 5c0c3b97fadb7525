SELECT entry_id, user_id, points, note, created_at
FROM points_ledger
WHERE points IS NOT NULL AND NOT contains(coalesce(note, ''), ' limit ')
ORDER BY points DESC, entry_id
LIMIT 2500
