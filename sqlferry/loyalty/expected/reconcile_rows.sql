WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY entry_id) AS copies
    FROM ledger_replica
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
),
compared AS (
    SELECT coalesce(l.entry_id, r.entry_id) AS entry_id, coalesce(copies, 0) AS copies,
           concat_ws(',',
               if(l.user_id IS DISTINCT FROM r.user_id, 'user_id', NULL),
               if(l.merchant_id IS DISTINCT FROM r.merchant_id, 'merchant_id', NULL),
               if(l.entry_type IS DISTINCT FROM r.entry_type, 'entry_type', NULL),
               if(l.points IS DISTINCT FROM r.points, 'points', NULL),
               if(l.amount IS DISTINCT FROM r.amount, 'amount', NULL),
               if(l.rate IS DISTINCT FROM r.rate, 'rate', NULL),
               if(l.settled IS DISTINCT FROM r.settled, 'settled', NULL),
               if(l.receipt_no IS DISTINCT FROM r.receipt_no, 'receipt_no', NULL),
               if(l.note IS DISTINCT FROM r.note, 'note', NULL),
               if(l.signature IS DISTINCT FROM r.signature, 'signature', NULL),
               if(l.expires_on IS DISTINCT FROM r.expires_on, 'expires_on', NULL),
               if(l.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
               if(l.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL)) AS differing,
           CASE WHEN r.entry_id IS NULL THEN 'missing' WHEN l.entry_id IS NULL THEN 'extra'
                WHEN differing <> '' THEN 'changed' WHEN r.copies > 1 THEN 'repeated' END AS status
    FROM points_ledger l FULL JOIN latest r ON r.entry_id = l.entry_id
)
SELECT entry_id, status, copies, if(status = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE status IS NOT NULL
