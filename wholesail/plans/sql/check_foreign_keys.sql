SELECT 'wh_nation.n_regionkey' AS relationship, CAST(c.n_regionkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_nation c WHERE c.n_regionkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_region p WHERE p.r_regionkey = c.n_regionkey)
GROUP BY c.n_regionkey
UNION ALL
SELECT 'wh_supplier.s_nationkey' AS relationship, CAST(c.s_nationkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_supplier c WHERE c.s_nationkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_nation p WHERE p.n_nationkey = c.s_nationkey)
GROUP BY c.s_nationkey
UNION ALL
SELECT 'wh_customer.c_nationkey' AS relationship, CAST(c.c_nationkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_customer c WHERE c.c_nationkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_nation p WHERE p.n_nationkey = c.c_nationkey)
GROUP BY c.c_nationkey
UNION ALL
SELECT 'wh_partsupp.ps_partkey' AS relationship, CAST(c.ps_partkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_partsupp c WHERE c.ps_partkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_part p WHERE p.p_partkey = c.ps_partkey)
GROUP BY c.ps_partkey
UNION ALL
SELECT 'wh_partsupp.ps_suppkey' AS relationship, CAST(c.ps_suppkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_partsupp c WHERE c.ps_suppkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_supplier p WHERE p.s_suppkey = c.ps_suppkey)
GROUP BY c.ps_suppkey
UNION ALL
SELECT 'wh_orders.o_custkey' AS relationship, CAST(c.o_custkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_orders c WHERE c.o_custkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_customer p WHERE p.c_custkey = c.o_custkey)
GROUP BY c.o_custkey
UNION ALL
SELECT 'wh_lineitem.l_orderkey' AS relationship, CAST(c.l_orderkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_lineitem c WHERE c.l_orderkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_orders p WHERE p.o_orderkey = c.l_orderkey)
GROUP BY c.l_orderkey
UNION ALL
SELECT 'wh_lineitem.l_partkey,l_suppkey' AS relationship, CAST(c.l_partkey AS VARCHAR) || '|' || CAST(c.l_suppkey AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM wh_lineitem c WHERE c.l_partkey IS NOT NULL AND c.l_suppkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_partsupp p WHERE p.ps_partkey = c.l_partkey AND p.ps_suppkey = c.l_suppkey)
GROUP BY c.l_partkey, c.l_suppkey
