SELECT table_name, duplicate_keys, null_keys, orphan_rows, null_violations, over_length FROM (
SELECT 0 AS ordinal, 'wh_region' AS table_name, CAST((SELECT count(*) FROM (SELECT r_regionkey FROM wh_region WHERE r_regionkey IS NOT NULL GROUP BY r_regionkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_region WHERE r_regionkey IS NULL) AS BIGINT) AS null_keys, CAST(0 AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE r_regionkey IS NULL) + count(*) FILTER (WHERE r_name IS NULL) FROM wh_region) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(r_name) > 25) + count(*) FILTER (WHERE length(r_comment) > 152) FROM wh_region) AS BIGINT) AS over_length
UNION ALL
SELECT 1 AS ordinal, 'wh_nation' AS table_name, CAST((SELECT count(*) FROM (SELECT n_nationkey FROM wh_nation WHERE n_nationkey IS NOT NULL GROUP BY n_nationkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_nation WHERE n_nationkey IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM wh_nation c WHERE (c.n_regionkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_region p WHERE p.r_regionkey = c.n_regionkey))) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE n_nationkey IS NULL) + count(*) FILTER (WHERE n_name IS NULL) + count(*) FILTER (WHERE n_regionkey IS NULL) FROM wh_nation) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(n_name) > 25) + count(*) FILTER (WHERE length(n_comment) > 152) FROM wh_nation) AS BIGINT) AS over_length
UNION ALL
SELECT 2 AS ordinal, 'wh_supplier' AS table_name, CAST((SELECT count(*) FROM (SELECT s_suppkey FROM wh_supplier WHERE s_suppkey IS NOT NULL GROUP BY s_suppkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_supplier WHERE s_suppkey IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM wh_supplier c WHERE (c.s_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_nation p WHERE p.n_nationkey = c.s_nationkey))) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE s_suppkey IS NULL) + count(*) FILTER (WHERE s_name IS NULL) + count(*) FILTER (WHERE s_address IS NULL) + count(*) FILTER (WHERE s_nationkey IS NULL) + count(*) FILTER (WHERE s_phone IS NULL) + count(*) FILTER (WHERE s_acctbal IS NULL) + count(*) FILTER (WHERE s_comment IS NULL) FROM wh_supplier) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(s_name) > 25) + count(*) FILTER (WHERE length(s_address) > 40) + count(*) FILTER (WHERE length(s_phone) > 15) + count(*) FILTER (WHERE length(s_comment) > 101) FROM wh_supplier) AS BIGINT) AS over_length
UNION ALL
SELECT 3 AS ordinal, 'wh_part' AS table_name, CAST((SELECT count(*) FROM (SELECT p_partkey FROM wh_part WHERE p_partkey IS NOT NULL GROUP BY p_partkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_part WHERE p_partkey IS NULL) AS BIGINT) AS null_keys, CAST(0 AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE p_partkey IS NULL) + count(*) FILTER (WHERE p_name IS NULL) + count(*) FILTER (WHERE p_mfgr IS NULL) + count(*) FILTER (WHERE p_brand IS NULL) + count(*) FILTER (WHERE p_type IS NULL) + count(*) FILTER (WHERE p_size IS NULL) + count(*) FILTER (WHERE p_container IS NULL) + count(*) FILTER (WHERE p_retailprice IS NULL) + count(*) FILTER (WHERE p_comment IS NULL) FROM wh_part) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(p_name) > 55) + count(*) FILTER (WHERE length(p_mfgr) > 25) + count(*) FILTER (WHERE length(p_brand) > 10) + count(*) FILTER (WHERE length(p_type) > 25) + count(*) FILTER (WHERE length(p_container) > 10) + count(*) FILTER (WHERE length(p_comment) > 23) FROM wh_part) AS BIGINT) AS over_length
UNION ALL
SELECT 4 AS ordinal, 'wh_partsupp' AS table_name, CAST((SELECT count(*) FROM (SELECT ps_partkey, ps_suppkey FROM wh_partsupp WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL GROUP BY ps_partkey, ps_suppkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_partsupp WHERE ps_partkey IS NULL OR ps_suppkey IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM wh_partsupp c WHERE (c.ps_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_part p WHERE p.p_partkey = c.ps_partkey)) OR (c.ps_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_supplier p WHERE p.s_suppkey = c.ps_suppkey))) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE ps_partkey IS NULL) + count(*) FILTER (WHERE ps_suppkey IS NULL) + count(*) FILTER (WHERE ps_availqty IS NULL) + count(*) FILTER (WHERE ps_supplycost IS NULL) + count(*) FILTER (WHERE ps_comment IS NULL) FROM wh_partsupp) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(ps_comment) > 199) FROM wh_partsupp) AS BIGINT) AS over_length
UNION ALL
SELECT 5 AS ordinal, 'wh_customer' AS table_name, CAST((SELECT count(*) FROM (SELECT c_custkey FROM wh_customer WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_customer WHERE c_custkey IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM wh_customer c WHERE (c.c_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_nation p WHERE p.n_nationkey = c.c_nationkey))) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE c_custkey IS NULL) + count(*) FILTER (WHERE c_name IS NULL) + count(*) FILTER (WHERE c_address IS NULL) + count(*) FILTER (WHERE c_nationkey IS NULL) + count(*) FILTER (WHERE c_phone IS NULL) + count(*) FILTER (WHERE c_acctbal IS NULL) + count(*) FILTER (WHERE c_mktsegment IS NULL) + count(*) FILTER (WHERE c_comment IS NULL) FROM wh_customer) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(c_name) > 25) + count(*) FILTER (WHERE length(c_address) > 40) + count(*) FILTER (WHERE length(c_phone) > 15) + count(*) FILTER (WHERE length(c_mktsegment) > 10) + count(*) FILTER (WHERE length(c_comment) > 117) FROM wh_customer) AS BIGINT) AS over_length
UNION ALL
SELECT 6 AS ordinal, 'wh_orders' AS table_name, CAST((SELECT count(*) FROM (SELECT o_orderkey FROM wh_orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_orders WHERE o_orderkey IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM wh_orders c WHERE (c.o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customer p WHERE p.c_custkey = c.o_custkey))) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE o_orderkey IS NULL) + count(*) FILTER (WHERE o_custkey IS NULL) + count(*) FILTER (WHERE o_orderstatus IS NULL) + count(*) FILTER (WHERE o_totalprice IS NULL) + count(*) FILTER (WHERE o_orderdate IS NULL) + count(*) FILTER (WHERE o_orderpriority IS NULL) + count(*) FILTER (WHERE o_clerk IS NULL) + count(*) FILTER (WHERE o_shippriority IS NULL) + count(*) FILTER (WHERE o_comment IS NULL) FROM wh_orders) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(o_orderstatus) > 1) + count(*) FILTER (WHERE length(o_orderpriority) > 15) + count(*) FILTER (WHERE length(o_clerk) > 15) + count(*) FILTER (WHERE length(o_comment) > 79) FROM wh_orders) AS BIGINT) AS over_length
UNION ALL
SELECT 7 AS ordinal, 'wh_lineitem' AS table_name, CAST((SELECT count(*) FROM (SELECT l_orderkey, l_linenumber FROM wh_lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM wh_lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM wh_lineitem c WHERE (c.l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_orders p WHERE p.o_orderkey = c.l_orderkey)) OR (c.l_partkey IS NOT NULL AND c.l_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_partsupp p WHERE p.ps_partkey = c.l_partkey AND p.ps_suppkey = c.l_suppkey))) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(*) FILTER (WHERE l_orderkey IS NULL) + count(*) FILTER (WHERE l_partkey IS NULL) + count(*) FILTER (WHERE l_suppkey IS NULL) + count(*) FILTER (WHERE l_linenumber IS NULL) + count(*) FILTER (WHERE l_quantity IS NULL) + count(*) FILTER (WHERE l_extendedprice IS NULL) + count(*) FILTER (WHERE l_discount IS NULL) + count(*) FILTER (WHERE l_tax IS NULL) + count(*) FILTER (WHERE l_returnflag IS NULL) + count(*) FILTER (WHERE l_linestatus IS NULL) + count(*) FILTER (WHERE l_shipdate IS NULL) + count(*) FILTER (WHERE l_commitdate IS NULL) + count(*) FILTER (WHERE l_receiptdate IS NULL) + count(*) FILTER (WHERE l_shipinstruct IS NULL) + count(*) FILTER (WHERE l_shipmode IS NULL) + count(*) FILTER (WHERE l_comment IS NULL) FROM wh_lineitem) AS BIGINT) AS null_violations,
       CAST((SELECT count(*) FILTER (WHERE length(l_returnflag) > 1) + count(*) FILTER (WHERE length(l_linestatus) > 1) + count(*) FILTER (WHERE length(l_shipinstruct) > 25) + count(*) FILTER (WHERE length(l_shipmode) > 10) + count(*) FILTER (WHERE length(l_comment) > 44) FROM wh_lineitem) AS BIGINT) AS over_length
) ORDER BY ordinal
