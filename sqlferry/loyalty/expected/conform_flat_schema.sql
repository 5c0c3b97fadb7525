SELECT entry_id, user_id::VARCHAR AS user_id, coalesce(points = 1, false) AS points,
       TRY_CAST(trunc(l.rate) AS BIGINT) AS rate, amount::VARCHAR::DOUBLE AS amount,
       merchant_id::DECIMAL(38, 9) AS merchant_id, coalesce(settled, false) AS settled,
       created_at::DATE AS created_at, NULL::VARCHAR AS campaign,
       l.rate IS NOT NULL AND TRY_CAST(trunc(l.rate) AS BIGINT) IS NULL AS overflow
FROM points_ledger l
