WITH keys(table_name, key) AS (
    SELECT 'region', r_regionkey FROM region
    UNION ALL SELECT 'nation', n_nationkey FROM nation
    UNION ALL SELECT 'customer', c_custkey FROM customer
    UNION ALL SELECT 'supplier', s_suppkey FROM supplier
    UNION ALL SELECT 'part', p_partkey FROM part
    UNION ALL SELECT 'orders', o_orderkey FROM orders
    UNION ALL SELECT 'lineitem', l_orderkey FROM lineitem
),
widths(table_name, column_count) AS (
    VALUES ('region', 2), ('nation', 3), ('customer', 5), ('supplier', 4), ('part', 6), ('orders', 6), ('lineitem', 11)
)
SELECT table_name, column_count, count(keys.table_name) AS row_count, count(DISTINCT key) AS distinct_keys,
       min(key) AS min_key, max(key) AS max_key
FROM widths LEFT JOIN keys USING (table_name)
GROUP BY ALL
