WITH described AS (
    SELECT 'points_ledger' AS table_name, column_name AS field_path, row_number() OVER () AS field_no, column_type
    FROM (DESCRIBE points_ledger)
    UNION ALL
    SELECT 'user_accounts', column_name, row_number() OVER (), column_type FROM (DESCRIBE user_accounts)
    UNION ALL
    SELECT 'user_accounts', 'profile.' || column_name, row_number() OVER (), column_type
    FROM (DESCRIBE SELECT profile.* FROM user_accounts)
)
SELECT table_name, field_path, field_no::INT AS field_no,
       CASE regexp_extract(column_type, '^[A-Z]+')
           WHEN 'BIGINT' THEN 'INTEGER' WHEN 'DOUBLE' THEN 'FLOAT' WHEN 'DECIMAL' THEN 'NUMERIC'
           WHEN 'VARCHAR' THEN 'STRING' WHEN 'BLOB' THEN 'BYTES' WHEN 'TIMESTAMP' THEN 'DATETIME'
           WHEN 'STRUCT' THEN 'RECORD' ELSE column_type
       END AS field_type,
       column_type LIKE '%[]' AS is_repeated
FROM described
