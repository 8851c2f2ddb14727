SELECT c_mktsegment, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(c_acctbal) AS DOUBLE) / count(c_acctbal) AS avg_balance
FROM wh_customer
JOIN wh_nation ON c_nationkey = n_nationkey
JOIN wh_region ON n_regionkey = r_regionkey
GROUP BY c_mktsegment
ORDER BY customer_count DESC, c_mktsegment
