SELECT * REPLACE (
    amount::VARCHAR AS amount,
    base64(signature) AS signature,
    expires_on::VARCHAR AS expires_on,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at,
    strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f') AS updated_at
)
FROM points_ledger
WHERE rate IS NULL OR isfinite(rate)
