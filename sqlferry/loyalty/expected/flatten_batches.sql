WITH fetched AS (
    SELECT batch_id, shard, [entry.name FOR entry IN cursor_columns] AS names,
           unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
    FROM fetch_batches
),
backwards AS (
    SELECT batch_id, record_no, shard, if(len(record) >= len(names), 'ok', 'short') AS status,
           list_reverse(names) AS labels, if(status = 'ok', list_reverse(record[1:len(names)]), NULL) AS cells
    FROM fetched
)
SELECT batch_id, record_no, shard, status,
       cells[list_position(labels, 'user_id')] AS user_id, cells[list_position(labels, 'tier')] AS tier,
       cells[list_position(labels, 'balance')] AS balance, cells[list_position(labels, 'as_of')] AS as_of,
       cells[list_position(labels, 'city')] AS city
FROM backwards
