SELECT entry_id, if(reason IS NULL, 'inserted', 'rejected') AS outcome, reason, user_id, points, amount, note
FROM (
    SELECT *, CASE WHEN user_id IS NULL THEN 'null_user'
                   WHEN points NOT BETWEEN -32768 AND 32767 THEN 'points_range'
                   WHEN abs(amount) >= 100000000 OR amount <> round(amount, 2) THEN 'amount_precision'
                   WHEN length(note) > 255 THEN 'note_length' END AS reason
    FROM points_ledger
)
