WITH positions AS (
    SELECT batch_id, fetched_at, entry.name AS column_name, max(position) AS position
    FROM (
        SELECT batch_id, fetched_at, unnest(cursor_columns) AS entry, generate_subscripts(cursor_columns, 1) AS position
        FROM fetch_batches
    )
    WHERE entry.name IS NOT NULL
    GROUP BY ALL
),
usable AS (
    SELECT batch_id, record
    FROM (SELECT batch_id, len(cursor_columns) AS width, unnest(records) AS record FROM fetch_batches)
    WHERE len(record) >= width
)
SELECT column_name, min(fetched_at) AS first_fetched_at, count(record[position]) AS filled_rows,
       count(DISTINCT record[position]) AS distinct_values, (SELECT count(*) FROM usable) AS table_rows
FROM positions LEFT JOIN usable USING (batch_id)
GROUP BY column_name
