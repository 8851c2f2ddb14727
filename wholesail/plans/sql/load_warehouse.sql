SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_loaded AS BIGINT) AS rows_loaded,
       CAST(rows_read - rows_loaded AS BIGINT) AS duplicates_skipped
FROM (
    SELECT 0 AS ordinal, 'REGION' AS table_name, count(*) AS rows_read,
           count(DISTINCT r_regionkey) + count(*) FILTER (WHERE r_regionkey IS NULL) AS rows_loaded FROM wh_region
    UNION ALL SELECT 1, 'NATION', count(*), count(DISTINCT n_nationkey) + count(*) FILTER (WHERE n_nationkey IS NULL) FROM wh_nation
    UNION ALL SELECT 2, 'SUPPLIER', count(*), count(DISTINCT s_suppkey) + count(*) FILTER (WHERE s_suppkey IS NULL) FROM wh_supplier
    UNION ALL SELECT 3, 'PART', count(*), count(DISTINCT p_partkey) + count(*) FILTER (WHERE p_partkey IS NULL) FROM wh_part
    UNION ALL SELECT 4, 'PARTSUPP', count(*),
           count(DISTINCT (ps_partkey, ps_suppkey)) FILTER (WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL)
           + count(*) FILTER (WHERE ps_partkey IS NULL OR ps_suppkey IS NULL) FROM wh_partsupp
    UNION ALL SELECT 5, 'CUSTOMER', count(*), count(DISTINCT c_custkey) + count(*) FILTER (WHERE c_custkey IS NULL) FROM wh_customer
    UNION ALL SELECT 6, 'ORDERS', count(*), count(DISTINCT o_orderkey) + count(*) FILTER (WHERE o_orderkey IS NULL) FROM wh_orders
    UNION ALL SELECT 7, 'LINEITEM', count(*),
           count(DISTINCT (l_orderkey, l_linenumber)) FILTER (WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)
           + count(*) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL) FROM wh_lineitem
) ORDER BY ordinal
