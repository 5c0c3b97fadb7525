WITH batches AS (
    SELECT batch_id, shard, fetched_at,
           lag(batch_id) OVER (PARTITION BY shard ORDER BY fetched_at, batch_id) AS previous
    FROM fetch_batches
),
described AS (
    SELECT batch_id, entry.name AS column_name, entry.type_code AS type_code
    FROM (
        SELECT batch_id, unnest(cursor_columns) AS entry, generate_subscripts(cursor_columns, 1) AS position
        FROM fetch_batches
    )
    WHERE entry.name IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY batch_id, entry.name)
),
sides AS (
    SELECT b.*, column_name, false AS is_new, type_code FROM batches b JOIN described d ON d.batch_id = b.previous
    UNION ALL
    SELECT b.*, column_name, true, type_code FROM batches b JOIN described USING (batch_id) WHERE previous IS NOT NULL
)
SELECT batch_id, column_name, shard, fetched_at,
       CASE WHEN count(*) = 2 THEN 'retyped' WHEN bool_or(is_new) THEN 'added' ELSE 'dropped' END AS change_kind,
       max(type_code) FILTER (NOT is_new) AS old_type_code, max(type_code) FILTER (is_new) AS new_type_code
FROM sides
GROUP BY batch_id, column_name, shard, fetched_at
HAVING count(*) = 1 OR old_type_code IS DISTINCT FROM new_type_code
