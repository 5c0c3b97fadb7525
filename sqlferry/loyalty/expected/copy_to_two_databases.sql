SELECT unnest(['first', 'second']) AS target, entry_id, sha256(user_id::VARCHAR) AS user_ref,
       entry_type, points, amount, note, created_at
FROM points_ledger
