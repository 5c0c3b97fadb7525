WITH typed AS (
    SELECT TRY_CAST(regexp_extract(redemption_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS redemption_id, line_id,
           TRY_CAST(regexp_extract(user_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id, voucher,
           coalesce(approved IN ('true', 'True', '1'), false) AS approved,
           TRY_CAST(regexp_extract(points, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS points,
           TRY_CAST(s.valid_until AS DATE) AS valid_until
    FROM staged_redemptions s
    WHERE coalesce(length(voucher), 0) <= 8
      AND (s.valid_until IS NULL
           OR regexp_full_match(s.valid_until, '\d{4}-\d\d-\d\d') AND year(TRY_CAST(s.valid_until AS DATE)) >= 1)
)
SELECT *, count(*) OVER (PARTITION BY redemption_id) AS valid_lines
FROM typed
WHERE redemption_id IS NOT NULL AND user_id IS NOT NULL AND points IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY redemption_id)
