SELECT table_name, row_count FROM (
    SELECT 0 AS ordinal, 'REGION' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM wh_region
    UNION ALL SELECT 1, 'NATION', count(*) FROM wh_nation
    UNION ALL SELECT 2, 'SUPPLIER', count(*) FROM wh_supplier
    UNION ALL SELECT 3, 'PART', count(*) FROM wh_part
    UNION ALL SELECT 4, 'PARTSUPP', count(*) FROM wh_partsupp
    UNION ALL SELECT 5, 'CUSTOMER', count(*) FROM wh_customer
    UNION ALL SELECT 6, 'ORDERS', count(*) FROM wh_orders
    UNION ALL SELECT 7, 'LINEITEM', count(*) FROM wh_lineitem
) ORDER BY ordinal
