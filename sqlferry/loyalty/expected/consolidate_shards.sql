WITH fetched AS (
    SELECT batch_id, shard, fetched_at, list_reverse([entry.name FOR entry IN cursor_columns]) AS labels,
           unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM fetch_batches
),
named AS (
    SELECT *, list_reverse(record[1:len(labels)]) AS cells, cells[list_position(labels, 'user_id')] AS user_id
    FROM fetched
    WHERE len(record) >= len(labels)
)
SELECT user_id, cells[list_position(labels, 'tier')] AS tier, cells[list_position(labels, 'balance')] AS balance,
       shard, fetched_at, count(*) OVER same_user AS record_count, count(DISTINCT shard) OVER same_user AS shard_count
FROM named
WHERE user_id IS NOT NULL
WINDOW same_user AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, batch_id DESC, record_no DESC) = 1
