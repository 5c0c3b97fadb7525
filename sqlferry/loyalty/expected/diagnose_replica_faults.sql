WITH latest AS (
    SELECT * FROM ledger_replica QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
),
pairs AS (
    SELECT l, r, ['', 'None', 'null', 'NULL', '\N'] AS null_spellings,
           coalesce(l.updated_at, l.created_at) >= coalesce(r.updated_at, r.created_at) + INTERVAL 1 SECOND AS is_stale,
           list_bool_or([r.amount % unit = 0 AND abs(l.amount::DECIMAL(19, 4) - r.amount) < unit
                         FOR unit IN [1, 0.1, 0.01, 0.001]]) AS is_amount_rounded
    FROM points_ledger l JOIN latest r ON r.entry_id = l.entry_id
),
cells (column_name, differs, is_stale, copied, is_null_as_text, is_cut, is_rounded) AS (
    SELECT 'user_id', l.user_id IS DISTINCT FROM r.user_id, is_stale, r, false, false, false FROM pairs
    UNION ALL
    SELECT 'merchant_id', l.merchant_id IS DISTINCT FROM r.merchant_id, is_stale, r, false, false, false FROM pairs
    UNION ALL
    SELECT 'entry_type', l.entry_type IS DISTINCT FROM r.entry_type, is_stale, r,
           l.entry_type IS NULL AND r.entry_type IN null_spellings, starts_with(l.entry_type, r.entry_type), false
    FROM pairs
    UNION ALL
    SELECT 'points', l.points IS DISTINCT FROM r.points, is_stale, r, false, false, false FROM pairs
    UNION ALL
    SELECT 'amount', l.amount IS DISTINCT FROM r.amount, is_stale, r,
           false, false, is_amount_rounded
    FROM pairs
    UNION ALL
    SELECT 'rate', l.rate IS DISTINCT FROM r.rate, is_stale, r, false, false, false FROM pairs
    UNION ALL
    SELECT 'settled', l.settled IS DISTINCT FROM r.settled, is_stale, r, false, false, false FROM pairs
    UNION ALL
    SELECT 'receipt_no', l.receipt_no IS DISTINCT FROM r.receipt_no, is_stale, r,
           l.receipt_no IS NULL AND r.receipt_no IN null_spellings, starts_with(l.receipt_no, r.receipt_no), false
    FROM pairs
    UNION ALL
    SELECT 'note', l.note IS DISTINCT FROM r.note, is_stale, r,
           l.note IS NULL AND r.note IN null_spellings, starts_with(l.note, r.note), false
    FROM pairs
    UNION ALL
    SELECT 'signature', l.signature IS DISTINCT FROM r.signature, is_stale, r,
           false, starts_with(hex(l.signature), hex(r.signature)), false
    FROM pairs
    UNION ALL
    SELECT 'expires_on', l.expires_on IS DISTINCT FROM r.expires_on, is_stale, r, false, false, false FROM pairs
    UNION ALL
    SELECT 'created_at', l.created_at IS DISTINCT FROM r.created_at, is_stale, r,
           false, false, abs(epoch_us(l.created_at) - epoch_us(r.created_at)) < 1000000
    FROM pairs
    UNION ALL
    SELECT 'updated_at', l.updated_at IS DISTINCT FROM r.updated_at, is_stale, r,
           false, false, abs(epoch_us(l.updated_at) - epoch_us(r.updated_at)) < 1000000
    FROM pairs
)
SELECT column_name,
       CASE WHEN is_null_as_text THEN 'null_as_text' WHEN is_stale THEN 'stale' WHEN is_cut THEN 'cut'
            WHEN is_rounded THEN 'rounded' WHEN json_type(to_json(copied), column_name) = 'NULL' THEN 'lost'
            ELSE 'other' END AS fault,
       count(*) AS row_count, min(copied.loaded_at) AS first_load, max(copied.loaded_at) AS last_load
FROM cells
WHERE differs
GROUP BY ALL
