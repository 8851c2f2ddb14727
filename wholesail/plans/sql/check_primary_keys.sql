SELECT 'wh_region' AS table_name, CAST(r_regionkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_region WHERE r_regionkey IS NOT NULL GROUP BY r_regionkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_region', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_region WHERE r_regionkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_nation' AS table_name, CAST(n_nationkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_nation WHERE n_nationkey IS NOT NULL GROUP BY n_nationkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_nation', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_nation WHERE n_nationkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_part' AS table_name, CAST(p_partkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_part WHERE p_partkey IS NOT NULL GROUP BY p_partkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_part', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_part WHERE p_partkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_supplier' AS table_name, CAST(s_suppkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_supplier WHERE s_suppkey IS NOT NULL GROUP BY s_suppkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_supplier', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_supplier WHERE s_suppkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_partsupp' AS table_name, CAST(ps_partkey AS VARCHAR) || '|' || CAST(ps_suppkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_partsupp WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL GROUP BY ps_partkey, ps_suppkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_partsupp', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_partsupp WHERE ps_partkey IS NULL OR ps_suppkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_customer' AS table_name, CAST(c_custkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_customer WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_customer', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_customer WHERE c_custkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_orders' AS table_name, CAST(o_orderkey AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL
SELECT 'wh_orders', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_orders WHERE o_orderkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'wh_lineitem' AS table_name, CAST(l_orderkey AS VARCHAR) || '|' || CAST(l_linenumber AS VARCHAR) AS key_value, 'duplicate' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
UNION ALL
SELECT 'wh_lineitem', NULL, 'null', CAST(count(*) AS BIGINT)
FROM wh_lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL HAVING count(*) > 0
