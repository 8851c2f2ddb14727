SELECT o_orderstatus, CAST(order_count AS BIGINT) AS order_count,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) * 0.01 AS DECIMAL(38,2)) AS avg_price
FROM (
    SELECT o_orderstatus, count(*) AS order_count, CAST(sum(o_totalprice * 100) AS HUGEINT) AS s,
           CAST(count(o_totalprice) AS HUGEINT) AS n
    FROM wh_orders GROUP BY o_orderstatus
) AS g
ORDER BY o_orderstatus
